"""What-if analysis of the market and the lead list under alternative rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions import scoring
from garimpo.functions.sql import create_literal_df, exprs, format_literals
from garimpo.operators.keyed import join_labels_to_summary
from garimpo.operators.leads import with_value
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike

CAPITAL_THRESHOLDS = (100_000, 250_000, 500_000, 1_000_000, 5_000_000)


def capital_threshold_scenarios(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    thresholds: Sequence[int] = CAPITAL_THRESHOLDS,
) -> DataFrame:
    """Compute segments, leads and market value for each High Ticket capital threshold.

    The registry is joined and cleaned once; only segment and score are recomputed per threshold.
    """
    rescored = (
        Funnel(spark, data_dir, rules)
        .scored.selectExpr(
            "*", f"explode(array({format_literals(thresholds)})) AS threshold"
        )
        # Subtract the threshold from capital so that one rule set covers all scenarios.
        .withColumn("capital_social", F.expr("capital_social - threshold"))
        .withColumn("segmento", scoring.segment(replace(rules, high_ticket_capital=0)))
        .withColumn("score", scoring.propensity_score(rules))
    )
    companies = (
        with_value(rescored, rules)
        .groupBy("cnpj_basico", "threshold")
        .agg(
            F.expr(f"count_if({scoring.IS_HIGH_TICKET}) AS high_ticket"),
            F.expr(f"count_if({scoring.IS_HOT}) AS hot_leads"),
            F.expr(f"int(max(score) >= {rules.lead_cut:d}) AS leads"),
            F.expr("sum(ltv_estimado) AS ltv_total_estimado"),
        )
    )
    measures = ("high_ticket", "hot_leads", "leads", "ltv_total_estimado")
    totals = companies.groupBy("threshold").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    scenarios = create_literal_df(
        spark, ["threshold"], [[threshold] for threshold in thresholds]
    )
    scenario_totals = join_labels_to_summary(scenarios, totals).fillna(0)
    return scenario_totals.selectExpr("bigint(threshold) AS threshold", *measures)


def score_cut_sensitivity(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lead count and total LTV at every score cutoff from 0 to 100."""
    companies = with_value(
        Funnel(spark, data_dir, rules).best_rows(), rules
    ).selectExpr(
        "score AS cut",
        "1 AS at_cut",
        f"int({scoring.IS_HIGH_TICKET}) AS high",
        "ltv_estimado",
    )
    cutoffs = spark.range(scoring.MAX_SCORE + 1, numPartitions=1)
    cumulative_window = "OVER (ORDER BY cut DESC)"
    return (
        companies.union(cutoffs.selectExpr("int(id)", "0", "0", "0"))
        .groupBy("cut")
        .agg(
            *exprs(
                "sum(at_cut) AS at_cut",
                "sum(high) AS high",
                "sum(ltv_estimado) AS value",
            )
        )
        .selectExpr(
            "cut",
            f"sum(at_cut) {cumulative_window} AS leads",
            f"sum(high) {cumulative_window} AS high_ticket",
            f"sum(value) {cumulative_window} AS ltv",
            "at_cut",
        )
        .where(f"cut BETWEEN 0 AND {scoring.MAX_SCORE}")
    )
