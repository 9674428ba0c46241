"""Economic groups and referral paths from customers to leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garimpo.functions.scoring import IS_HOT
from garimpo.functions.sql import exprs
from garimpo.operators import contacts, graph
from garimpo.operators.keyed import join_aggregate
from garimpo.plans.funnel import Funnel
from garimpo.plans.network.identities import resolve_persons
from garimpo.plans.network.links import CompanyLinks
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import staged


def economic_groups(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Group companies into connected components based on shared partners and ownership.

    Sales can then treat a group as one account. The group ID is its smallest CNPJ root, and a
    company without links forms its own group.
    """
    registry = Registry(spark, data_dir)
    return _assign_all_groups(registry, CompanyLinks(registry))


def resolved_economic_groups(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Group companies as in ``economic_groups``, using resolved partner identities.

    A partner row with an abbreviated name, or a missing name or CPF, can then still link its
    company to that person's other companies.
    """
    registry = Registry(spark, data_dir)
    identities = resolve_persons(registry.partners, registry.establishments)
    with staged(
        identities.selectExpr("cnpj_basico", "person_id AS person")
    ) as affiliations:
        return _assign_all_groups(registry, CompanyLinks(registry, affiliations))


def group_market_value(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the value of each group with multiple leads and select the lead to contact first."""
    funnel = Funnel(spark, data_dir, rules)
    aggregations = exprs(
        "count(*) AS leads",
        f"count_if({IS_HOT}) AS hot_leads",
        "count(DISTINCT municipio) AS municipalities",
        "sum(ltv_estimado) AS ltv",
        "min(struct(-score, -ltv_estimado, cnpj_basico)).cnpj_basico AS first_lead",
    )
    return (
        funnel.leads("municipio")
        .join(_assign_linked_groups(CompanyLinks(funnel.registry)), "cnpj_basico")
        .groupBy("group_id", "group_size")
        .agg(*aggregations)
        .where("leads > 1")
    )


def referral_distance(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each lead's nearest customer by hop count, as a potential source of a referral.

    The path may pass through any company. ``distance`` and ``customer`` are null if no customer is
    reachable.
    """
    funnel = Funnel(spark, data_dir, rules)
    memberships = CompanyLinks(funnel.registry).memberships()
    customers = contacts.get_converted_companies(funnel.registry.contacts).toDF(
        "vertex"
    )
    leads = funnel.leads().selectExpr("cnpj_basico AS vertex")
    return (
        graph.find_nearest_sources(memberships, customers, leads)
        .where("distance IS DISTINCT FROM 0")
        .selectExpr("vertex AS cnpj_basico", "distance", "source AS customer")
    )


def _assign_all_groups(registry: Registry, links: CompanyLinks) -> DataFrame:
    cnpj_roots = registry.companies.select("cnpj_basico").distinct()
    return cnpj_roots.join(
        _assign_linked_groups(links), "cnpj_basico", "left"
    ).selectExpr(
        "cnpj_basico",
        "coalesce(group_id, cnpj_basico) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _assign_linked_groups(links: CompanyLinks) -> DataFrame:
    """Return ``group_id`` and ``group_size`` for every company with at least one link."""
    members = graph.connected_components(links.spanning_edges())
    groups = members.groupBy("component").agg(
        *exprs("min(vertex) AS group_id", "count(*) AS group_size")
    )
    return join_aggregate(members, groups, "component").selectExpr(
        "vertex AS cnpj_basico", "group_id", "group_size"
    )
