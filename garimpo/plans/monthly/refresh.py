"""Run all stages of the monthly refresh, with support for resuming after a failure."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from garimpo.errors import GarimpoError
from garimpo.functions.sql import create_literal_df, literal
from garimpo.operators.checks import IS_WARNING
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly import outputs
from garimpo.plans.monthly.outputs import RunFolder
from garimpo.plans.monthly.stages import STAGES, Stage
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.session import run_concurrently
from garimpo.sources.files import PathLike
from garimpo.sources.journal import Journal

log = logging.getLogger(__name__)


class StageFailedError(GarimpoError):
    """Raised when a stage fails and aborts the run. ``statuses`` holds each stage's status."""

    def __init__(self, stage: str, cause: Exception, statuses: dict[str, str]):
        super().__init__(f"Stage {stage} failed: {cause}")
        self.stage = stage
        self.statuses = statuses


def refresh(
    funnel: Funnel,
    run: RunFolder,
    *,
    resume: bool = False,
    stages: Sequence[Stage] = STAGES,
) -> dict[str, str]:
    """Run the stages in order and return each stage's status, ``done`` or ``skipped``.

    Each completed stage is recorded in the run folder with fingerprints of its rules, input tables
    and output files. With ``resume``, stages are skipped while their fingerprints still match. The
    first stage with a mismatch and all later stages are rerun.
    """
    journal = Journal(run.root / "_progress")
    previous_stages = journal.state.get("finished", {}) if resume else {}
    finished_stages: dict[str, list] = {}
    statuses = {stage.name: "not_run" for stage in stages}

    def save_progress() -> None:
        state = {"finished": dict(finished_stages)}
        if journal.state != state:
            journal.record(state)

    with run.handing_over():
        for stage in stages:
            inputs = [
                repr(funnel.rules),
                *map(funnel.registry.fingerprint, stage.reads),
            ]
            if stage.name in previous_stages and previous_stages[
                stage.name
            ] == inputs + _get_stage_outputs(stage, run):
                finished_stages[stage.name] = previous_stages[stage.name]
                statuses[stage.name] = "skipped"
            else:
                # Invalidate saved progress for this and later stages before modifying their files.
                previous_stages = {}
                save_progress()
                try:
                    stage.run(funnel, run)
                except Exception as error:
                    statuses[stage.name] = "failed"
                    raise StageFailedError(stage.name, error, statuses) from error
                finished_stages[stage.name] = inputs + _get_stage_outputs(stage, run)
                statuses[stage.name] = "done"
                save_progress()
            log.info("Stage %s: %s", stage.name, statuses[stage.name])
    return statuses


def refresh_marts(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full monthly refresh and summarize the eight files and four tables it overwrites.

    Each row gives an output's row count and the number of companies it represents. ``warnings`` is
    the number of validation checks that did not pass; they do not fail the run.
    """
    run = RunFolder(spark, out_dir)
    refresh(Funnel(spark, data_dir, rules), run)
    store = run.store()
    files = [
        output
        for stage in STAGES
        for output in stage.stores
        if output != outputs.VALIDATION_REPORT
    ]
    summaries = [
        _summarize_output("csv", output.name, run.read(output)) for output in files
    ]
    summaries += [
        _summarize_output("table", name, store.read(name))
        for name in outputs.DASHBOARD_TABLES
    ]
    warning_count = (
        run.read(outputs.VALIDATION_REPORT)
        .selectExpr(f"count_if({IS_WARNING})")
        .scalar()
    )
    return reduce(DataFrame.union, summaries).withColumn("warnings", warning_count)


def refresh_restart(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    outage_in: str = "score",
) -> DataFrame:
    """Test recovery in a scratch directory by injecting a stage failure and resuming the run.

    Returns each stage's status and the row count of its primary output after each attempt.
    """

    def simulate_outage(_funnel: Funnel, _run: RunFolder) -> None:
        raise InterruptedError("outage staged by the recovery drill")

    funnel = Funnel(spark, data_dir, rules)
    run = RunFolder(spark)
    faulty_stages = [
        stage._replace(run=simulate_outage) if stage.name == outage_in else stage
        for stage in STAGES
    ]
    try:
        statuses = refresh(funnel, run, stages=faulty_stages)
    except StageFailedError as error:
        if error.stage != outage_in:
            raise
        statuses = error.statuses
    report = _build_attempt_report(1, statuses, run)
    report += _build_attempt_report(
        2, refresh(funnel, run, resume=True), run, earlier=report
    )
    return create_literal_df(
        spark, ["attempt", "stage", "status", "row_count"], report
    ).selectExpr("attempt", "stage", "status", "bigint(row_count) AS row_count")


def _get_stage_outputs(stage: Stage, run: RunFolder) -> list:
    fingerprints = [run.export(output).fingerprint() for output in stage.stores]
    if stage.publishes:
        fingerprints += map(run.store().fingerprint, outputs.DASHBOARD_TABLES)
    return fingerprints


def _summarize_output(store_type: str, name: str, df: DataFrame) -> DataFrame:
    count_column = next(
        (column for column in ("n_empresas", "quantidade") if column in df.columns),
        None,
    )
    company_count_sql = (
        f"sum({count_column})"
        if count_column
        else "count(DISTINCT nullif(cnpj_basico, ''))"
    )
    return df.selectExpr(
        f"{literal(store_type)} AS store",
        f"{literal(name)} AS output_name",
        "count(*) AS row_count",
        f"coalesce({company_count_sql}, 0) AS companies",
    )


def _build_attempt_report(
    attempt: int,
    statuses: dict[str, str],
    run: RunFolder,
    earlier: Sequence[tuple] = (),
) -> list[tuple]:
    previous_counts = {name: row_count for _, name, _, row_count in earlier}

    def count_output_rows(stage: Stage) -> int | None:
        if statuses[stage.name] == "skipped":
            # A skipped stage's files are unchanged, so reuse the previous attempt's count.
            return previous_counts[stage.name]
        output = stage.stores[0]
        return run.read(output).count() if run.has(output) else None

    counts = run_concurrently(
        run.spark, *(partial(count_output_rows, stage) for stage in STAGES)
    )
    return [
        (attempt, stage.name, statuses[stage.name], row_count)
        for stage, row_count in zip(STAGES, counts, strict=True)
    ]
