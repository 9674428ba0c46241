"""Lead shortlists for prioritizing sales outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.profile import (
    PROFILE_FEATURES,
    PROFILE_INPUTS,
    build_profile_features,
)
from garimpo.functions.scoring import IS_HOT
from garimpo.functions.sectors import OTHER_SECTOR, activity_codes, divisions_of
from garimpo.functions.sql import exprs, literal, is_in
from garimpo.functions.text import normalize_name
from garimpo.operators import contacts, employment
from garimpo.operators.extraction import IS_ACTIVE, IS_BRANCH
from garimpo.operators.keyed import join_aggregate
from garimpo.operators.nearest import join_nearest_neighbor
from garimpo.operators.ordering import top_n_per_group
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize


def top_hot_leads(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES, top: int = 20
) -> DataFrame:
    """Return the top Hot Leads per municipality, ranked by estimated LTV, score, then capital."""
    location_cols = ("municipio", "municipio_nome")
    company_cols = (
        "cnpj_basico",
        "razao_social",
        "setor_nome",
        "score",
        "capital_social",
    )
    hot_leads = (
        Funnel(spark, data_dir, rules)
        .leads(*location_cols, *company_cols)
        .where(IS_HOT)
    )
    order_by = "ltv_estimado DESC, score DESC, capital_social DESC, cnpj_basico"
    top_leads = top_n_per_group(hot_leads, "municipio", order_by, top)
    return top_leads.select(*location_cols, "posicao", *company_cols, "ltv_estimado")


def neighbourhood_hotspots(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES, top: int = 5
) -> DataFrame:
    """Return the top neighbourhoods per municipality by total lead LTV, for field sales.

    Names that differ only in case or whitespace are grouped together.
    """
    neighbourhoods = (
        Funnel(spark, data_dir, rules)
        .leads("municipio", "municipio_nome", "bairro")
        .where("trim(bairro) <> ''")
        .groupBy(
            "municipio", "municipio_nome", normalize_name("bairro").alias("bairro")
        )
        .agg(
            F.expr("count(*) AS leads"),
            F.expr(f"count_if({IS_HOT}) AS hot_leads"),
            F.expr("sum(ltv_estimado) AS ltv"),
        )
    )
    return top_n_per_group(neighbourhoods, "municipio", "ltv DESC, bairro", top)


def secondary_activity_leads(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find companies that would qualify as leads if secondary activities earned sector points."""
    in_target_sector = is_in("left(code, 2)", divisions_of(rules.sections_of_interest))
    return (
        Funnel(spark, data_dir, rules)
        .best_rows("municipio_nome", "setor_nome", "cnae_fiscal_secundaria")
        .selectExpr("*", f"score + {rules.weights.sector:d} AS potential_score")
        .where(f"setor_nome = {literal(OTHER_SECTOR)}")
        .where(f"score < {rules.lead_cut:d} AND potential_score >= {rules.lead_cut:d}")
        .withColumn("codes", activity_codes("cnae_fiscal_secundaria"))
        .withColumn("codes", F.expr(f"filter(codes, code -> {in_target_sector})"))
        .where("size(codes) > 0")
        .selectExpr(
            "cnpj_basico",
            "municipio_nome",
            "segmento",
            "score",
            "potential_score",
            "size(codes) AS relevant_codes",
            "array_min(codes) AS first_code",
        )
    )


def branch_footprint(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize branch networks active in the region, regardless of head office location."""
    funnel = Funnel(spark, data_dir, rules)
    registry = funnel.registry
    # Pre-aggregate by company and location to reduce the input to the two distinct counts.
    branch_counts = (
        registry.establishments.where(f"{IS_BRANCH} AND {IS_ACTIVE}")
        .groupBy("cnpj_basico", "uf", "municipio")
        .agg(F.expr("count(DISTINCT cnpj) AS branches"))
    )
    agg_exprs = exprs(
        "sum(branches) AS branches",
        "sum(branches) FILTER (WHERE municipio_nome IS NOT NULL) AS regional_branches",
        "count(DISTINCT municipio) AS municipalities",
        "count(DISTINCT uf) AS states",
    )
    networks = (
        funnel.region.named(branch_counts, how="left")
        .groupBy("cnpj_basico")
        .agg(*agg_exprs)
    )
    networks = materialize(networks.where("regional_branches > 0"))

    company_names = registry.companies.select("cnpj_basico", "razao_social").distinct()
    company_names = company_names.join(networks, "cnpj_basico", "semi")
    leads = funnel.leads().select("cnpj_basico", "score")
    return (
        networks.join(company_names, "cnpj_basico", "left")
        .join(leads, "cnpj_basico", "left")
        .selectExpr(
            "cnpj_basico",
            "razao_social",
            *networks.columns[1:],
            "score IS NOT NULL AS is_lead",
        )
    )


def leads_in_growing_sectors(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return leads whose CNAE section has more hires than separations in their municipality."""
    funnel = Funnel(spark, data_dir, rules)
    join_keys = ["municipio_nome", "secao_cnae"]
    balance = employment.compute_sector_balance(
        funnel.registry.job_movements, funnel.region, rules
    )
    return join_aggregate(
        funnel.leads(*join_keys), balance.where("em_crescimento"), join_keys, "inner"
    ).selectExpr(
        "cnpj_basico",
        *join_keys,
        "score",
        "ltv_estimado",
        "saldo",
        "saldo / (admissoes + demissoes) AS balance_rate",
    )


def lookalike_leads(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    tolerance: float = 0.05,
) -> DataFrame:
    """Match each lead to the most similar customer in its sector, for use as a sales reference.

    Distance is computed on log-transformed capital, age and partner count. The search is
    approximate: a match is at most ``tolerance`` further away than the true nearest neighbour.
    """
    funnel = Funnel(spark, data_dir, rules)
    companies = materialize(
        funnel.best_rows("setor_nome", *PROFILE_INPUTS)
        .join(
            contacts.get_contact_outcomes(funnel.registry.contacts),
            "cnpj_basico",
            "left",
        )
        .where(f"won OR score >= {rules.lead_cut:d}")
        .withColumns(build_profile_features())
        .select("cnpj_basico", "setor_nome", "won", *PROFILE_FEATURES)
    )
    customers = companies.where("won").withColumnRenamed("cnpj_basico", "customer")
    prospects = companies.where("won IS NOT TRUE")
    matched = join_nearest_neighbor(
        prospects, customers, "setor_nome", PROFILE_FEATURES, "customer", tolerance
    )
    return matched.select("cnpj_basico", "setor_nome", "customer", "distance")
