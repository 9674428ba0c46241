"""Forecast how many companies will open."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.sql import literal
from garimpo.plans.market.trends import count_monthly_openings_and_closures
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry

_MONTHS_PER_YEAR = 12
# Weight of each year relative to the following year.
_DECAY_FACTOR = 0.8
# Clamp annual growth to this factor in either direction; short histories give unreliable estimates.
_MAX_GROWTH = 1.5


def openings_forecast(
    spark: SparkSession, data_dir: PathLike, first_month: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast twelve months of head-office openings per state, alongside the actual counts.

    Uses only the months before ``first_month`` for training. The forecast is the product of last
    year's national total, annual growth, the month's seasonal share and the state's national share.
    Growth and seasonality are pooled across states, because counts for small states are too noisy.
    """
    month_offset_sql = f"int(months_between(month_start, {literal(first_month)}))"
    state_month_stats = (
        count_monthly_openings_and_closures(Registry(spark, data_dir).establishments)
        .selectExpr("uf", "openings", f"{month_offset_sql} AS offset")
        .selectExpr(
            "uf",
            f"-floor(offset / {_MONTHS_PER_YEAR}) AS years_back",
            f"pmod(offset, {_MONTHS_PER_YEAR}) AS own_slot",
            "openings AS in_month",
            f"explode(sequence(0, {_MONTHS_PER_YEAR - 1})) AS slot",
        )
        .selectExpr("*", "IF(slot = own_slot, in_month, 0) AS openings")
        .groupBy("uf", "slot")
        .agg(
            F.expr("sum(IF(years_back = 0, openings, 0)) AS actual"),
            F.expr("sum(IF(years_back = 1, openings, 0)) AS last_year"),
            F.expr("sum(IF(years_back > 0, in_month, 0)) AS state_history"),
            F.expr(f"{_decayed_sum(1)} AS recent"),
            F.expr(f"{_decayed_sum(2)} AS a_year_earlier"),
        )
    )
    growth_sql = (
        "coalesce(try_divide(sum(recent) OVER (), sum(a_year_earlier) OVER ()), 1)"
    )
    return (
        state_month_stats.where("state_history > 0")
        .selectExpr(
            "*",
            "sum(recent) OVER () AS country",
            f"""sum(last_year) OVER () * least(greatest({growth_sql}, 1 / {_MAX_GROWTH}), {_MAX_GROWTH})
                AS next_year""",
        )
        .selectExpr(
            "uf",
            f"add_months({literal(first_month)}, slot) AS month_start",
            "actual",
            """coalesce(next_year
                * try_divide(sum(recent) OVER (PARTITION BY slot), country)
                * try_divide(sum(recent) OVER (PARTITION BY uf), country), 0) AS forecast""",
        )
    )


def _decayed_sum(min_years_back: int) -> str:
    """Build SQL for the exponentially decayed sum of openings from ``min_years_back`` and earlier."""
    weight_sql = f"pow({_DECAY_FACTOR}, years_back - {min_years_back})"
    return f"sum(IF(years_back >= {min_years_back}, openings * {weight_sql}, 0))"
