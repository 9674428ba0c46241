"""Build the current state, version history and monthly snapshots of the establishment table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.dates import month_starts, utc_midnight_literal
from garimpo.functions.sql import literal, format_literals
from garimpo.operators import changes, leads
from garimpo.operators.extraction import IS_ACTIVE_HEAD_OFFICE
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.session import run_concurrently
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import resolve_output_folder
from garimpo.sources.store import TableStore

CURRENT_TABLE = "estabelecimento"
QUARANTINE_TABLE = "mudancas_rejeitadas"


def upsert_establishments(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Apply the change feed to the stored establishment table and return its current state.

    The table is initialized from the registry snapshot, and each run with the same ``out_dir``
    applies another batch. Deletes are kept as tombstones, so a late-arriving older change cannot
    restore a deleted row. Changes with a missing timestamp or unknown operation are quarantined.
    Subsequent batches read and write only the affected establishments.
    """
    registry = Registry(spark, data_dir)
    store = TableStore(resolve_output_folder(spark, out_dir, "establishments"))
    entries = changes.changes_to_entries(registry.changes)
    rejected = changes.get_rejected_changes(registry.changes).distinct()
    with store.commit() as commit:
        if CURRENT_TABLE in store:
            existing, write = store.read_matching(CURRENT_TABLE, entries), commit.upsert
        else:
            existing, write = (
                changes.snapshot_to_entries(registry.establishments),
                commit.replace,
            )
        run_concurrently(
            spark,
            partial(
                write,
                CURRENT_TABLE,
                changes.get_latest_entries(existing.unionByName(entries)),
                "cnpj",
            ),
            partial(write, QUARANTINE_TABLE, rejected, "mudanca_id"),
        )
    return changes.get_current_state(store.read(CURRENT_TABLE))


def establishment_history(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each establishment's status, municipality and activity.

    ``valid_from`` is null for the snapshot version, and ``valid_to`` is null for the current one.
    """
    registry = Registry(spark, data_dir)
    history = changes.build_version_history(
        changes.snapshot_to_entries(registry.establishments),
        changes.changes_to_entries(registry.changes),
    )
    with TableStore(
        resolve_output_folder(spark, out_dir, "history")
    ).commit() as commit:
        return commit.replace("estabelecimento_historico", history)


def monthly_active_snapshots(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    months: int = 7,
) -> DataFrame:
    """Count active head offices per municipality at each month start from the snapshot onward.

    Changes apply by event time, regardless of arrival time. A single aggregation computes each
    establishment's state at all cutoffs, so the registry is shuffled once instead of per month.
    """
    funnel = Funnel(spark, data_dir, rules)
    cutoffs = month_starts(rules.as_of, months)
    location_expr = (
        f"IF(NOT deleted AND {IS_ACTIVE_HEAD_OFFICE}, municipio, NULL) AS place"
    )
    location_by_cutoff_sql = ", ".join(
        f"""{literal(cutoff)}, (max(entry) FILTER (
            WHERE (entry.alterado_em >= {utc_midnight_literal(cutoff)}) IS NOT TRUE)).place"""
        for cutoff in cutoffs
    )
    counts = (
        _get_regional_snapshot_and_changes(funnel)
        .selectExpr(
            "cnpj",
            f"struct({', '.join(changes.CHANGE_ORDER)}, {location_expr}) AS entry",
        )
        .groupBy("cnpj")
        .agg(F.expr(f"map({location_by_cutoff_sql}) AS places"))
        .selectExpr("explode(places) AS (cutoff, rf)")
        .groupBy("rf", "cutoff")
        .agg(F.expr("count(*) AS active_head_offices"))
    )
    previous_count_expr = (
        "lag(active_head_offices) OVER (PARTITION BY rf ORDER BY cutoff)"
    )
    cutoff_expr = f"explode(array({format_literals(cutoffs)})) AS cutoff"
    return (
        funnel.region.municipalities.selectExpr("*", cutoff_expr)
        .join(counts, ["rf", "cutoff"], "left")
        .select("rf", "municipio_nome", "cutoff", "active_head_offices")
        .fillna(0)
        .selectExpr("*", f"active_head_offices - {previous_count_expr} AS net_change")
    )


def lead_changes(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    next_refresh: date = date(2026, 12, 1),
) -> DataFrame:
    """Report leads that are added, removed, relocated or scored differently at the next refresh.

    The new lead list applies all changes to the snapshot and computes ages as of ``next_refresh``.
    """
    funnel = Funnel(spark, data_dir, rules)
    updated = changes.get_current_state(
        changes.get_latest_entries(_get_regional_snapshot_and_changes(funnel))
    )
    extracted = funnel.extract(funnel.stored_if_large(funnel.region.named(updated)))
    next_refresh_rules = replace(rules, as_of=next_refresh)
    rescored = leads.prepare_and_score(
        leads.with_source_id(extracted), next_refresh_rules
    )

    def select_leads_with_suffix(scored: DataFrame, suffix: str) -> DataFrame:
        return leads.select_qualified_leads(
            leads.select_lead_columns(scored, "municipio_nome"), rules
        ).selectExpr(
            "cnpj_basico",
            f"score AS score_{suffix}",
            f"municipio_nome AS municipio_{suffix}",
            f"ltv_estimado AS ltv_{suffix}",
        )

    return (
        select_leads_with_suffix(funnel.scored, "before")
        .join(select_leads_with_suffix(rescored, "after"), "cnpj_basico", "full")
        .where(
            "NOT (score_before <=> score_after AND municipio_before <=> municipio_after)"
        )
        .selectExpr(
            "cnpj_basico",
            """CASE WHEN score_before IS NULL THEN 'entered'
                    WHEN score_after IS NULL THEN 'left'
                    ELSE 'changed' END AS change_type""",
            "score_before",
            "score_after",
            "municipio_before",
            "municipio_after",
            "coalesce(ltv_after, 0) - coalesce(ltv_before, 0) AS ltv_delta",
        )
    )


def _get_regional_snapshot_and_changes(funnel: Funnel) -> DataFrame:
    """Union the snapshot of the region's active head offices with the nationwide change feed.

    Each change contains the full row, so offices that move into the region need no snapshot row.
    """
    snapshot = changes.snapshot_to_entries(funnel.head_offices)
    return snapshot.unionByName(changes.changes_to_entries(funnel.registry.changes))
