"""Aggregate hires, terminations and net employment change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from garimpo.functions.sectors import section_letter, sector_name
from garimpo.functions.sql import exprs
from garimpo.operators.region import Region
from garimpo.rules import Rules

IS_HIRE_OR_TERMINATION = "movimento IN (1, -1)"

# Aggregate expressions for hires, terminations and net change.
BALANCE_AGGREGATES = (
    "count_if(movimento = 1) AS admissoes",
    "count_if(movimento = -1) AS demissoes",
    "sum(movimento) AS saldo",
)


def compute_sector_balance(
    movements: DataFrame, region: Region, rules: Rules
) -> DataFrame:
    """Compute net hires per municipality and section from the region's deduplicated movements."""
    return (
        region.crosswalk(movements.where(IS_HIRE_OR_TERMINATION), how="inner")
        .withColumn("secao_cnae", section_letter("cnae_fiscal"))
        .where("secao_cnae IS NOT NULL")
        .select("movimento_id", "movimento", "municipio_nome", "secao_cnae")
        .distinct()
        .groupBy("municipio_nome", "secao_cnae")
        .agg(
            sector_name("secao_cnae", rules.sections_of_interest).alias("setor_nome"),
            *exprs(*BALANCE_AGGREGATES),
        )
        .selectExpr("*", "saldo > 0 AS em_crescimento")
    )
