"""Incrementally maintained streaming aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.dates import utc_date
from garimpo.functions.sectors import ranking_label
from garimpo.functions.sql import exprs
from garimpo.operators import employment
from garimpo.operators.region import Region
from garimpo.plans.funnel import Funnel
from garimpo.plans.upkeep.running_totals import RunningTotals
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources import schemas
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.streaming.runner import StreamJob, once_per_id, read_table_stream

SECTOR_TABLE = "setores_ranking"
BALANCE_TABLE = "saldo_mensal"


def stream_sector_counts(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain company counts per municipality and sector as establishments change.

    Counts are initialized from the registry snapshot. Each establishment is counted in its latest
    state, even if its changes arrive out of order.
    """
    funnel = Funnel(spark, data_dir, rules)
    job = StreamJob(spark, out_dir, "sector_counts")
    counts = RunningTotals(
        job.store,
        SECTOR_TABLE,
        funnel,
        keys=["municipio_nome", "secao_nome"],
        sums=["n_empresas"],
        measure=lambda df: df.withColumns(
            {
                "secao_nome": ranking_label("cnae_fiscal_principal"),
                "n_empresas": F.lit(1),
            }
        ),
    )
    change_stream = read_table_stream(funnel.registry, schemas.CHANGES)
    return job.catch_up(change_stream, counts.apply).read(SECTOR_TABLE)


def stream_employment_balance(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    days_allowed: int = 30,
) -> DataFrame:
    """Maintain monthly hires, terminations and net balance per municipality as declarations arrive.

    Movements are deduplicated and grouped by event month, so a late declaration updates an earlier
    month. ``declared_late`` counts those declared more than ``days_allowed`` days after the event.
    """
    registry = Registry(spark, data_dir)
    movements = (
        read_table_stream(registry, schemas.JOB_MOVEMENTS)
        .where(f"{employment.IS_HIRE_OR_TERMINATION} AND data_movimento IS NOT NULL")
        .drop("cnae_fiscal")
        .transform(once_per_id, "movimento_id")
        .withColumn("delay", F.datediff(utc_date("declarado_em"), "data_movimento"))
    )
    monthly_balance = (
        Region(registry.municipalities)
        .crosswalk(movements)
        .groupBy(
            "municipio_nome", F.expr("trunc(data_movimento, 'month') AS month_start")
        )
        .agg(
            *exprs(
                *employment.BALANCE_AGGREGATES,
                f"count_if(delay > {days_allowed:d}) AS declared_late",
            )
        )
    )
    # With one row per municipality and month, the table is small enough to overwrite every batch.
    store = StreamJob(spark, out_dir, "employment_balance").catch_up(
        monthly_balance,
        lambda batch, commit: commit.replace(BALANCE_TABLE, batch),
        output_mode="complete",
    )
    return store.read(BALANCE_TABLE)
