"""Data quality checks on a completed run. Results are rows, so they can be stored and queried."""

from __future__ import annotations

from pyspark.sql import DataFrame

from garimpo.functions.scoring import IN_ACTIVE_SEGMENT, IS_HIGH_TICKET, MAX_SCORE
from garimpo.functions.sql import create_literal_df, exprs
from garimpo.rules import Rules

# Segment counts over prepared rows, and the High Ticket percentage derived from them.
SEGMENT_COUNTS = (
    f"count_if({IN_ACTIVE_SEGMENT}) AS active",
    f"count_if({IS_HIGH_TICKET}) AS high_ticket",
)
HIGH_TICKET_SHARE = "try_divide(100 * high_ticket, active)"

IS_WARNING = "status <> 'ok'"


def range_status(observed: str, lower: str, upper: str, missing: str) -> str:
    """Build SQL that yields ``missing``, ``below``, ``above`` or ``ok``. Bounds are inclusive."""
    return f"""CASE WHEN {missing} THEN 'missing'
                    WHEN {observed} < {lower} THEN 'below'
                    WHEN {observed} > {upper} THEN 'above'
                    ELSE 'ok' END"""


def check_run(
    prepared_df: DataFrame, leads: DataFrame, expected_volumes: DataFrame, rules: Rules
) -> DataFrame:
    """Run all checks: volumes, High Ticket share, lead score range and lead key uniqueness."""
    return check_companies(prepared_df, expected_volumes, rules).unionByName(
        check_leads(leads, rules)
    )


def check_companies(
    prepared_df: DataFrame, expected_volumes: DataFrame, rules: Rules
) -> DataFrame:
    """Check the High Ticket share, and each municipality's row count against its external estimate.

    A single rollup serves both checks: one row per municipality, plus the grand total.
    """
    counts = prepared_df.rollup("municipio_nome").agg(
        *exprs(
            "count(*) AS count",
            *SEGMENT_COUNTS,
            "grouping(municipio_nome) = 1 AS is_total",
        )
    )
    counts = counts.selectExpr("*", "IF(is_total, 'all', municipio_nome) AS subject")
    bounds_columns = ["is_total", "subject", "lower", "upper"]
    bounds = create_literal_df(
        counts.sparkSession, bounds_columns, [(True, "all", *rules.high_ticket_share)]
    )
    bounds = bounds.union(
        expected_volumes.selectExpr("false", "municipio_nome", "minimo", "maximo")
    )
    metrics = bounds.join(counts, ["is_total", "subject"], "left").selectExpr(
        "IF(is_total, 'high_ticket_share', 'volume')",
        "subject",
        f"IF(is_total, {HIGH_TICKET_SHARE}, coalesce(count, 0))",
        "lower",
        "upper",
    )
    return _build_check_results(
        metrics, missing="IF(check_name = 'volume', observed = 0, observed IS NULL)"
    )


def check_leads(leads: DataFrame, rules: Rules) -> DataFrame:
    """Check that leads are unique and that every score is between the cutoff and the maximum.

    A check is reported as ``missing`` if its input column is absent from ``leads``.
    """
    has_score = "score" in leads.columns
    has_key = "cnpj_basico" in leads.columns
    score = "try_cast(score AS BIGINT)" if has_score else "bigint(NULL)"
    # Wrap the key in a struct so that rows with a null key count as one company.
    duplicate_count = (
        "count(*) - count(DISTINCT struct(cnpj_basico))" if has_key else "0L"
    )
    stats = leads.selectExpr(
        f"min({score}) AS lowest",
        f"max({score}) AS highest",
        f"{duplicate_count} AS repeats",
    )
    bounds = f"{rules.lead_cut:d}, {MAX_SCORE}"
    metrics = stats.selectExpr(f"""stack(3,
        'score_min', 'all', lowest, {bounds},
        'score_max', 'all', highest, {bounds},
        'duplicate_leads', 'all', repeats, 0, 0)""")
    return _build_check_results(
        metrics, f"NOT IF(check_name = 'duplicate_leads', {has_key}, {has_score})"
    )


def _build_check_results(metrics: DataFrame, missing: str) -> DataFrame:
    numeric_columns = ("observed", "lower_bound", "upper_bound")
    return metrics.toDF("check_name", "subject", *numeric_columns).selectExpr(
        "check_name",
        "subject",
        *(f"double({name}) AS {name}" for name in numeric_columns),
        f"{range_status(*numeric_columns, missing)} AS status",
    )
