"""Company openings, closures and survival rates over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.dates import DAYS_PER_YEAR
from garimpo.functions.parsing import parse_compact_date
from garimpo.functions.sql import exprs, literal, format_literals
from garimpo.operators.extraction import IS_ACTIVE, IS_CLOSED, IS_HEAD_OFFICE
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry


def openings_by_year(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the region's active companies by opening year, with year-over-year growth.

    Growth is a fraction, and is null when the previous calendar year has no openings.
    """
    previous_year_count = """sum(quantidade)
        OVER (ORDER BY opening_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return (
        Funnel(spark, data_dir, rules)
        .prepared.groupBy(F.expr("year(data_inicio_atividade) AS opening_year"))
        .agg(F.expr("count(*) AS quantidade"))
        .selectExpr("*", f"{previous_year_count} AS before")
        .where("opening_year IS NOT NULL")
        .selectExpr(
            "opening_year", "quantidade", "(quantidade - before) / before AS growth"
        )
    )


def cohort_survival(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    horizons: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Compute nationwide head office survival rates per opening-year cohort and horizon.

    Only anniversaries up to ``rules.as_of`` are counted. An inactive office uses its status date
    as its end date, and is excluded if that date is missing, invalid or before its opening date.
    """
    anniversary = f"date_add(opened, {DAYS_PER_YEAR} * horizon_years)"
    elapsed = f"{anniversary} <= {literal(rules.as_of)}"
    # Use conditional counts, because a filter would be pushed down and parse every date again.
    return (
        _get_head_office_lifespans(Registry(spark, data_dir).establishments)
        .selectExpr(
            "*", f"explode(array({format_literals(horizons)})) AS horizon_years"
        )
        .groupBy(F.expr("year(opened) AS opening_year"), "horizon_years")
        .agg(
            F.expr(
                f"count_if({elapsed} AND ({IS_ACTIVE} OR ended >= opened)) AS at_risk"
            ),
            F.expr(
                f"count_if({elapsed} AND ({IS_ACTIVE} OR ended >= {anniversary})) AS survivors"
            ),
        )
        .where("at_risk > 0")
        .selectExpr("*", "survivors / at_risk AS survival_rate")
    )


def monthly_openings_closures(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute openings, closures and net growth of head offices per state and month.

    ``net_12m`` is a rolling sum over twelve calendar months, and ``stock`` is the running total.
    """
    window_spec = "PARTITION BY uf ORDER BY 12 * year(month_start) + month(month_start)"
    return (
        count_monthly_openings_and_closures(Registry(spark, data_dir).establishments)
        .selectExpr("*", "openings - closures AS net")
        .selectExpr(
            "*",
            f"sum(net) OVER ({window_spec} RANGE 11 PRECEDING) AS net_12m",
            f"sum(net) OVER ({window_spec} RANGE UNBOUNDED PRECEDING) AS stock",
        )
    )


def count_monthly_openings_and_closures(establishments: DataFrame) -> DataFrame:
    """Count head office ``openings`` and ``closures`` for each state and month that has either."""
    events = f"""stack(2,
        true, trunc(opened, 'month'),
        false, IF({IS_CLOSED}, trunc(ended, 'month'), NULL)) AS (is_opening, month_start)"""
    return (
        _get_head_office_lifespans(establishments.where("uf IS NOT NULL"), "uf")
        .selectExpr("uf", events)
        .where("month_start IS NOT NULL")
        .groupBy("uf", "month_start")
        .agg(
            *exprs(
                "count_if(is_opening) AS openings",
                "count_if(NOT is_opening) AS closures",
            )
        )
    )


def _get_head_office_lifespans(establishments: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated head offices with their status and ``opened`` and ``ended`` dates."""
    end_date = F.when(F.expr(IS_ACTIVE), None).otherwise(
        parse_compact_date("data_situacao_cadastral")
    )
    return (
        establishments.where(IS_HEAD_OFFICE)
        .select(
            "cnpj",
            "situacao_cadastral",
            parse_compact_date("data_inicio_atividades").alias("opened"),
            end_date.alias("ended"),
            *columns,
        )
        .distinct()
    )
