"""Evaluate the rules' assumptions against actual sales outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.sql import create_literal_df, exprs
from garimpo.operators import contacts
from garimpo.operators.keyed import join_labels_to_summary
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike


def ltv_from_contracts(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each segment's LTV from signed contracts as mean monthly fee times mean term.

    Segments without contracts get a null LTV rather than 0.
    """
    funnel = Funnel(spark, data_dir, rules)
    signed_contracts = funnel.registry.contacts.where(
        "convertido AND ticket_mensal > 0 AND meses_contrato > 0"
    )
    contract_aggs = exprs(
        "count(*) AS contracts",
        "sum(ticket_mensal) AS fees",
        "sum(meses_contrato) AS months",
    )
    per_company = (
        contacts.deduplicate_contacts(
            signed_contracts, "ticket_mensal", "meses_contrato"
        )
        .groupBy("cnpj_basico")
        .agg(*contract_aggs)
    )
    per_segment = (
        funnel.scored.groupBy("cnpj_basico", "segmento")
        .count()
        .join(per_company, "cnpj_basico", "left")
        .groupBy("segmento")
        .agg(
            F.expr("sum(contracts) AS contracts"),
            F.expr("double(sum(fees)) / sum(contracts) AS mean_ticket"),
            F.expr("sum(months) / sum(contracts) AS mean_months"),
            F.expr("sum(count) AS quantidade"),
        )
    )
    segments = create_literal_df(
        spark, ["segmento"], [[name] for name in rules.segment_values]
    )
    return (
        join_labels_to_summary(segments, per_segment)
        .fillna(0, ["contracts", "quantidade"])
        .selectExpr(
            "* EXCEPT (quantidade)", "mean_ticket * mean_months AS ltv", "quantidade"
        )
        .selectExpr("*", "quantidade * ltv AS market_value")
    )


def score_conversion_lift(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the conversion rate per score among companies with a known contact outcome.

    ``lift`` is the ratio of that rate to the overall rate. ``captured`` is the share of all
    customers at or above the score, i.e. the recall at that threshold.
    """
    funnel = Funnel(spark, data_dir, rules)
    return (
        funnel.scored.groupBy("cnpj_basico")
        .agg(F.expr("max(score) AS score"))
        .join(
            contacts.get_contact_outcomes(funnel.registry.contacts),
            "cnpj_basico",
            "left",
        )
        .groupBy("score")
        .agg(
            *exprs(
                "count(*) AS companies", "count(won) AS decided", "count_if(won) AS won"
            )
        )
        .selectExpr("*", "try_divide(won, decided) AS rate")
        .selectExpr(
            "*",
            "try_divide(rate, try_divide(sum(won) OVER (), sum(decided) OVER ())) AS lift",
            "try_divide(sum(won) OVER (ORDER BY score DESC), sum(won) OVER ()) AS captured",
        )
    )
