"""Nationwide market sizing and expansion analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.scoring import IS_HOT
from garimpo.functions.sql import exprs
from garimpo.operators import sizing
from garimpo.operators.leads import with_value
from garimpo.operators.ordering import rank_summary
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike


def national_tam_rollup(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute nationwide market size per municipality, with state and national subtotals.

    Groups by the establishments' own location codes. Missing codes become empty strings so that
    null always marks a subtotal. Subtotals roll up the municipality aggregates, not company rows.
    """
    funnel = Funnel(spark, data_dir, rules)
    scored = funnel.score(funnel.extract(funnel.registry.establishments))
    geo_columns = ["uf", "municipio"]
    geo_rollup = (
        sizing.aggregate_market_sums(scored.fillna("", geo_columns), geo_columns)
        .rollup("segmento", *geo_columns)
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in sizing.MARKET_SUMS)))
        .where("segmento IS NOT NULL")
        .selectExpr(
            "*",
            """CASE WHEN uf IS NULL THEN 'country'
                    WHEN municipio IS NULL THEN 'state'
                    ELSE 'municipality' END AS geo_level""",
        )
    )
    return sizing.market_measures(geo_rollup, ["geo_level", *geo_columns], rules)


def expansion_candidates(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the municipalities outside the region by the value of the leads each one would add.

    Companies that are already leads are excluded from every municipality. A single pass scores the
    whole country and identifies existing leads as the companies that also qualify in the region.
    """
    funnel = Funnel(spark, data_dir, rules)
    establishments = funnel.registry.establishments.where("municipio IS NOT NULL")
    scored = funnel.score(
        funnel.extract(funnel.region.named(establishments, how="left"))
    )
    # Deduplicate to one row per company and municipality, as a company may have many head offices.
    qualifying = (
        with_value(scored, rules)
        .groupBy(
            "cnpj_basico",
            "municipio",
            F.expr("municipio_nome IS NOT NULL AS in_region"),
        )
        .agg(
            *exprs("max(score) AS score", "max_by(ltv_estimado, score) AS ltv_estimado")
        )
        .where(f"score >= {rules.lead_cut:d}")
        .selectExpr(
            "*", "bool_or(in_region) OVER (PARTITION BY cnpj_basico) AS is_lead"
        )
    )
    agg_exprs = exprs(
        "count(*) AS new_leads",
        f"count_if({IS_HOT}) AS new_hot_leads",
        "sum(ltv_estimado) AS new_ltv",
    )
    candidates = qualifying.where("NOT is_lead").groupBy("municipio").agg(*agg_exprs)
    return rank_summary(candidates, "new_ltv DESC, municipio")
