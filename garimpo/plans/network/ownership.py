"""Analyze corporate ownership chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.sql import exprs
from garimpo.operators import graph
from garimpo.operators.keyed import join_aggregate
from garimpo.plans.funnel import Funnel
from garimpo.plans.network.links import CompanyLinks
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import materialize

_PORTFOLIO_METRICS = ("companies", "leads", "ltv")


def ultimate_owners(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find each company's ultimate parent companies, where buying decisions are made.

    Returns one row per company and ultimate parent, with the shortest path length between them.
    """
    edges = materialize(CompanyLinks(Registry(spark, data_dir)).ownership())
    subsidiaries = edges.selectExpr("child AS parent").distinct()
    chains = graph.find_descendants(
        edges, join_aggregate(edges, subsidiaries, "parent", "anti")
    ).selectExpr("vertex AS cnpj_basico", "ancestor AS top_owner", "depth")
    owner_counts = chains.groupBy("cnpj_basico").agg(F.expr("count(*) AS top_owners"))
    return join_aggregate(chains, owner_counts, "cnpj_basico")


def holding_portfolio_value(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the total value of the regional leads each company owns, directly or indirectly.

    Each portfolio member is counted once, even if multiple paths reach it. Most owned companies are
    leaves: they own nothing and are reachable only through their single owner. Leaves are
    pre-aggregated by owner, so only the remaining edges are traversed.
    """
    funnel = Funnel(spark, data_dir, rules)
    edges = materialize(CompanyLinks(funnel.registry).ownership())
    members = (
        edges.selectExpr(
            "stack(2, child, true, parent, false) AS (cnpj_basico, is_owned)"
        )
        .groupBy("cnpj_basico")
        .agg(F.expr("count(*) = 1 AND bool_and(is_owned) AS is_leaf"))
        .join(funnel.leads(), "cnpj_basico", "left")
        .selectExpr(
            "cnpj_basico AS child",
            "is_leaf",
            "1L AS companies",
            "bigint(score IS NOT NULL) AS leads",
            "coalesce(ltv_estimado, 0) AS ltv",
        )
    )
    holdings = materialize(join_aggregate(edges, members, "child"))
    sum_exprs = exprs(*(f"sum({metric}) AS {metric}" for metric in _PORTFOLIO_METRICS))

    internal_edges = holdings.where("NOT is_leaf")
    leaves = holdings.where("is_leaf").selectExpr(
        "parent AS vertex", *_PORTFOLIO_METRICS
    )
    vertex_weights = (
        leaves.union(internal_edges.select("child", *_PORTFOLIO_METRICS).distinct())
        .groupBy("vertex")
        .agg(*sum_exprs)
    )
    descendant_totals = graph.sum_descendant_weights(internal_edges, vertex_weights)
    portfolios = leaves.union(descendant_totals).groupBy("vertex").agg(*sum_exprs)
    direct_leads = holdings.groupBy(F.expr("parent AS vertex")).agg(
        F.expr("sum(leads) AS direct_leads")
    )
    return (
        portfolios.where("leads > 0")
        .join(direct_leads, "vertex")
        .selectExpr(
            "vertex AS cnpj_basico", "companies", "leads", "direct_leads", "ltv"
        )
    )
