"""Regional market summaries for the dashboard and the management report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions import scoring
from garimpo.functions.sql import create_literal_df, exprs, map_values
from garimpo.operators import sizing
from garimpo.operators.keyed import join_labels_to_summary
from garimpo.operators.leads import with_value
from garimpo.operators.ordering import rank_summary
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike

# The registry's company size classes, keyed by cleaned code.
SIZE_CLASSES = {"1": "micro", "3": "pequeno", "5": "médio/grande"}
UNKNOWN_SIZE = "desconhecido"

DASHBOARD_FILTERS = ("municipio_nome", "segmento", "setor_nome", "faixa_score")


def companies_by_municipality(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the region's municipalities by extracted row count, with distinct company counts."""
    counts = (
        Funnel(spark, data_dir, rules)
        .extracted.groupBy("municipio_nome")
        .agg(
            *exprs("count(*) AS quantidade", "count(DISTINCT cnpj_basico) AS companies")
        )
    )
    return rank_summary(counts, "quantidade DESC, municipio_nome")


def companies_by_size(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count companies per municipality and size class, with their share of the municipality."""
    size_class = map_values("porte_empresa", SIZE_CLASSES, UNKNOWN_SIZE)
    return (
        Funnel(spark, data_dir, rules)
        .prepared.groupBy("municipio_nome", F.expr(f"{size_class} AS porte"))
        .agg(F.expr("count(*) AS quantidade"))
        .selectExpr(
            "*",
            "quantidade / sum(quantidade) OVER (PARTITION BY municipio_nome) AS share",
        )
    )


def segment_summary(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active companies per municipality and segment, in total and per High Ticket rule."""
    by_capital = scoring.high_ticket_by_capital(rules)
    by_size = scoring.high_ticket_by_size(rules)
    agg_exprs = exprs(
        "count(*) AS quantidade",
        f"count_if({by_capital}) AS by_capital",
        f"count_if({by_size}) AS by_size",
        f"count_if({by_capital} AND {by_size}) AS by_both",
    )
    active_companies = Funnel(spark, data_dir, rules).scored
    summary = active_companies.groupBy("municipio_nome", "segmento").agg(*agg_exprs)
    return sizing.rank_by_municipality_total(summary)


def score_label_distribution(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count scored companies per score label, and flag the labels that qualify as leads."""
    labels = create_literal_df(
        spark,
        ["score_label", "score_ordem", "min_score", "max_score"],
        [
            (label.name, order, label.lowest, label.highest)
            for order, label in enumerate(scoring.SCORE_LABELS, start=1)
        ],
    )
    counts = Funnel(spark, data_dir, rules).scored.groupBy("score_label").count()
    return join_labels_to_summary(labels, counts).selectExpr(
        *labels.columns,
        "coalesce(count, 0) AS quantidade",
        f"min_score >= {rules.lead_cut:d} AS qualified",
    )


def executive_totals(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the region's KPIs per segment: companies, Hot Leads and their estimated LTV."""
    segments = create_literal_df(
        spark, ["segmento"], [[name] for name in rules.segment_values]
    )
    sums = sizing.aggregate_market_sums(Funnel(spark, data_dir, rules).scored, keys=[])
    segment_totals = join_labels_to_summary(segments, sums)
    return (
        sizing.market_measures(segment_totals, [], rules).drop("score_medio").fillna(0)
    )


def tam_by_sector(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank sectors by total estimated LTV, with each sector's share of the market."""
    sectors = (
        with_value(Funnel(spark, data_dir, rules).scored, rules)
        .groupBy("setor_nome")
        .agg(
            F.expr("count(*) AS quantidade"),
            F.expr(f"count_if({scoring.IS_HOT}) AS hot_leads"),
            F.expr("sum(ltv_estimado) AS ltv_total_estimado"),
            F.expr(
                f"sum(IF({scoring.IS_HOT}, ltv_estimado, 0)) AS ltv_hot_leads_estimado"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(ltv_total_estimado, sum(ltv_total_estimado) OVER ()) AS ltv_share",
        )
    )
    return rank_summary(sectors, "ltv_total_estimado DESC, setor_nome")


def score_dashboard_cube(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate scores for every combination of the dashboard's four filters.

    A null filter column marks a subtotal over all its values. A distinct count inside a cube would
    shuffle every company sixteen times. Nearly all companies fall in a single cell, where counts
    are additive, so only the few that span several cells keep their CNPJ root in the cube input.
    """
    sum_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in ("row_count", "points", "value"))
    )
    company_cells = (
        with_value(Funnel(spark, data_dir, rules).scored, rules)
        .groupBy("cnpj_basico", *DASHBOARD_FILTERS)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "sum(score) AS points",
                "sum(ltv_estimado) AS value",
            )
        )
        .selectExpr(
            "*",
            "IF(count(*) OVER (PARTITION BY cnpj_basico) > 1, cnpj_basico, NULL) AS spanning",
        )
    )
    cell_totals = company_cells.groupBy(*DASHBOARD_FILTERS, "spanning").agg(
        *sum_exprs, F.expr("count_if(spanning IS NULL) AS confined")
    )
    return cell_totals.cube(*DASHBOARD_FILTERS).agg(
        F.expr("sum(row_count) AS quantidade"),
        F.expr("sum(confined) + count(DISTINCT spanning) AS companies"),
        F.expr("sum(points) / sum(row_count) AS score_mean"),
        F.expr("sum(value) AS ltv_total_estimado"),
    )
