"""Completeness and plausibility checks for a monthly run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from garimpo.functions.sql import exprs, literal
from garimpo.operators import checks
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly import outputs, stages
from garimpo.plans.monthly.outputs import RunFolder
from garimpo.plans.monthly.refresh import refresh
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import Location, PathLike


def validation_report(
    spark: SparkSession,
    data_dir: PathLike,
    run_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare volumes with external estimates and validate the High Ticket share and lead list.

    Validates the outputs stored in ``run_dir`` and raises an error listing any that are missing.
    If ``run_dir`` is omitted, validates a dry run on the current registry in a scratch directory.
    """
    funnel = Funnel(spark, data_dir, rules)
    run = RunFolder(spark, run_dir)
    if run_dir is None:
        refresh(funnel, run, stages=stages.STAGES[:-1])
    stages.validate(funnel, run)
    return run.read(outputs.VALIDATION_REPORT)


def validate_outputs(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the pre-scoring stages in a scratch directory and report which outputs exist.

    This is a dry run for a new registry snapshot: it reports row counts without publishing.
    """
    funnel = Funnel(spark, data_dir, rules)
    run = RunFolder(spark)
    stages.extract(funnel, run)
    stages.count_sectors(funnel, run)
    stages.prepare(funnel, run)
    return inspect_outputs(run)


def inspect_outputs(run: RunFolder) -> DataFrame:
    """Report whether each required output exists, with its row count and size (null if missing)."""
    missing = run.missing_outputs()
    summaries = [
        _summarize_existing_output(
            output.name, run.read(output), run.export(output).location.size()
        )
        for output in outputs.REQUIRED_OUTPUTS
        if output.name not in missing
    ]
    if outputs.DASHBOARD_STORE not in missing:
        store = run.store()
        tables = outputs.DASHBOARD_TABLES
        records = reduce(
            DataFrame.union, (store.read(name).selectExpr("1") for name in tables)
        )
        folders = (
            Location(run.spark, path) for name in tables for path in store.folders(name)
        )
        size_bytes = sum(folder.size() for folder in folders)
        summaries.append(
            _summarize_existing_output(outputs.DASHBOARD_STORE, records, size_bytes)
        )
    summaries += [
        run.spark.sql("SELECT ?, false, bigint(NULL), bigint(NULL)", [name])
        for name in missing
    ]
    return reduce(DataFrame.union, summaries).toDF(
        "output_name", "present", "row_count", "size_bytes"
    )


def segment_share_by_municipality(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate the High Ticket share per municipality, since regional totals can mask outliers."""
    funnel = Funnel(spark, data_dir, rules)
    counts = (
        funnel.prepared.withColumnRenamed("municipio", "rf")
        .groupBy("rf")
        .agg(*exprs(*checks.SEGMENT_COUNTS))
    )
    lower, upper = map(literal, rules.high_ticket_share)
    status_expr = checks.range_status("share_pct", lower, upper, missing="active = 0")
    return (
        funnel.region.municipalities.select("rf", "municipio_nome")
        .join(funnel.region.join_side(counts), "rf", "left")
        .fillna(0)
        .selectExpr("*", f"{checks.HIGH_TICKET_SHARE} AS share_pct")
        .selectExpr("*", f"{status_expr} AS status")
    )


def _summarize_existing_output(name: str, df: DataFrame, size_bytes: int) -> DataFrame:
    return df.selectExpr(literal(name), "true", "count(*)", f"bigint({size_bytes})")
