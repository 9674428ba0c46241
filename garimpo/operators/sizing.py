"""Market size and sector counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.scoring import IS_HOT
from garimpo.functions.sectors import ranking_label
from garimpo.functions.sql import exprs
from garimpo.operators.leads import with_value
from garimpo.operators.ordering import rank_summary
from garimpo.rules import Rules

# Per-row expressions for the additive measures. Unlike a mean, sums can be rolled up and adjusted.
MARKET_SUMS = {"quantidade": "1", "score_sum": "score", "hot_leads": f"int({IS_HOT})"}


def aggregate_market_sums(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the additive measures of scored rows by ``keys`` and segment."""
    sums = (f"sum({expression}) AS {name}" for name, expression in MARKET_SUMS.items())
    return scored.groupBy(*keys, "segmento").agg(*exprs(*sums))


def market_measures(sums: DataFrame, keys: Sequence[str], rules: Rules) -> DataFrame:
    """Derive the published count, mean score, Hot Leads and LTV from ``aggregate_market_sums``."""
    return with_value(sums, rules).selectExpr(
        *keys,
        "segmento",
        "quantidade",
        "bround(score_sum / quantidade, 1) AS score_medio",
        "hot_leads",
        "quantidade * ltv_estimado AS ltv_total_estimado",
        "hot_leads * ltv_estimado AS ltv_hot_leads_estimado",
    )


def compute_market_by_municipality(scored: DataFrame, rules: Rules) -> DataFrame:
    """Compute the ranked addressable market per municipality and segment, without deduplication."""
    keys = ["municipio_nome"]
    sums = aggregate_market_sums(scored.where("municipio_nome IS NOT NULL"), keys)
    return rank_by_municipality_total(market_measures(sums, keys, rules))


def rank_by_municipality_total(summary: DataFrame) -> DataFrame:
    """Rank municipality-segment rows by the municipality's total company count, descending."""
    # A single shuffle to one partition serves both the totals and the ranking.
    totals = summary.repartition(1).selectExpr(
        "*", "sum(quantidade) OVER (PARTITION BY municipio_nome) AS total"
    )
    return rank_summary(totals, "total DESC, municipio_nome, segmento").drop("total")


def count_sectors(extracted: DataFrame, rules: Rules) -> DataFrame:
    """Count extracted rows per municipality and ranking label, and add the snapshot year."""
    return (
        extracted.where("municipio_nome IS NOT NULL")
        .withColumn("secao_nome", ranking_label("cnae_fiscal_principal"))
        .groupBy("municipio_nome", "secao_nome")
        .agg(F.expr("count(*) AS n_empresas"))
        .withColumn("ano_referencia", F.lit(str(rules.as_of.year)))
    )


def rank_sectors(counts: DataFrame) -> DataFrame:
    """Rank all municipality-sector pairs by company count, descending."""
    return rank_summary(counts, "n_empresas DESC, municipio_nome, secao_nome")
