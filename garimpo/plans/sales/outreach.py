"""Build call queues and campaign samples from the lead list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.dates import utc_midnight_literal
from garimpo.functions.parsing import whole_number
from garimpo.functions.text import normalize_email, normalize_phone
from garimpo.operators.keyed import join_aggregate
from garimpo.operators.ordering import number_rows
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize


def lead_contact_quality(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the companies nationwide that use each lead's email address and phone number.

    A widely shared value usually belongs to an accountant. ``direct_contact`` flags leads with an
    email address or phone number that no other company uses.
    """
    funnel = Funnel(spark, data_dir, rules)
    contact_cols = {
        "email": normalize_email("correio_eletronico"),
        "phone": normalize_phone("ddd1", "telefone1"),
    }
    establishments = funnel.registry.establishments.withColumns(
        {column: whole_number(column) for column in ("ddd1", "telefone1")}
    ).withColumns(contact_cols)
    leads = funnel.leads("correio_eletronico", "ddd1", "telefone1").withColumns(
        contact_cols
    )
    leads = leads.select("cnpj_basico", *contact_cols)

    for column in contact_cols:
        # Join only the few shared values. Every lead is in the registry, so the rest default to 1.
        shared = (
            establishments.where(f"{column} IS NOT NULL")
            .groupBy(column)
            .agg(F.expr("count(DISTINCT cnpj_basico) AS sharers"))
            .where("sharers > 1")
        )
        count_expr = F.expr(f"IF({column} IS NULL, 0, coalesce(sharers, 1))")
        leads = join_aggregate(leads, shared, column).withColumn(
            f"{column}_companies", count_expr
        )
        leads = leads.drop("sharers")
    return leads.selectExpr(
        "cnpj_basico",
        *contact_cols,
        "email_companies",
        "phone_companies",
        "email_companies = 1 OR phone_companies = 1 AS direct_contact",
    )


def open_leads(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    quiet_since: date = date(2026, 11, 1),
) -> DataFrame:
    """Build the call queue, excluding customers and leads contacted on or after ``quiet_since``.

    ``posicao`` is the call order, by descending score and then descending estimated LTV.
    """
    funnel = Funnel(spark, data_dir, rules)
    contact_history = funnel.registry.contacts.groupBy("cnpj_basico").agg(
        F.expr("count(DISTINCT contato_id) AS contacts"),
        F.expr("max(contatado_em) AS last_contact"),
        F.expr("bool_or(convertido) AS won"),
    )
    call_queue = (
        funnel.leads("municipio_nome")
        .join(contact_history, "cnpj_basico", "left")
        .where(
            f"(won OR last_contact >= {utc_midnight_literal(quiet_since)}) IS NOT TRUE"
        )
        .selectExpr(
            "cnpj_basico",
            "municipio_nome",
            "score",
            "ltv_estimado",
            "coalesce(contacts, 0) AS contacts",
            "last_contact",
        )
    )
    return number_rows(call_queue, ["-score", "-ltv_estimado", "cnpj_basico"])


def campaign_sample(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    seed: int = 0,
    one_in: int = 10,
) -> DataFrame:
    """Split leads into campaign and control groups, stratified by municipality and segment.

    Each stratum holds out one in every ``one_in`` leads as controls, rounded down. Leads are ranked
    by a seeded hash of the CNPJ root, so the split is deterministic regardless of input order or
    partitioning.
    """
    strata_cols = ["municipio", "segmento"]
    leads = Funnel(spark, data_dir, rules).leads("municipio")
    leads = materialize(leads.select("cnpj_basico", *strata_cols, "score"))
    ranked = number_rows(
        leads, [f"xxhash64({seed:d}L, cnpj_basico)", "cnpj_basico"], strata_cols
    )
    return join_aggregate(
        ranked, leads.groupBy(*strata_cols).count(), strata_cols
    ).selectExpr(
        *leads.columns,
        f"IF(posicao <= count DIV {one_in:d}, 'control', 'campaign') AS arm",
    )
