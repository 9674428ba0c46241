"""Nationwide estimates from mergeable sketches, whose size does not grow with the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.parsing import money, numeric_code
from garimpo.functions.sql import format_literals
from garimpo.functions.text import normalize_email
from garimpo.operators.extraction import IS_ACTIVE
from garimpo.operators.keyed import join_aggregate
from garimpo.operators.partners import persons
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry

# 2**15 HLL registers give a standard error of about 0.6 percent, in at most 32 KB per sketch.
_SKETCH_BITS = 15

CAPITAL_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_distinct_partners(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Estimate the distinct individual partners of active companies, per state and nationwide.

    The national estimate merges the state sketches, so a person in several states counts once.
    """
    registry = Registry(spark, data_dir)
    company_states = (
        registry.establishments.where(f"{IS_ACTIVE} AND uf IS NOT NULL")
        .select("cnpj_basico", "uf")
        .distinct()
    )
    partner_hashes = persons(registry.partners).selectExpr(
        "cnpj_basico", "xxhash64(masked_number, name) AS person"
    )
    sketches = (
        join_aggregate(
            partner_hashes.distinct(), company_states, "cnpj_basico", "inner"
        )
        .groupBy("uf")
        .agg(F.hll_sketch_agg("person", _SKETCH_BITS).alias("sketch"))
    )
    return sketches.selectExpr(
        "'state' AS geo_level", "uf", "hll_sketch_estimate(sketch) AS persons"
    ).union(
        sketches.selectExpr(
            "'country'", "''", "hll_sketch_estimate(hll_union_agg(sketch))"
        )
    )


def approx_capital_quantiles(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Estimate declared capital quantiles per legal form, for companies with positive capital."""
    probabilities = f"array({format_literals(CAPITAL_QUANTILES.values())})"
    return (
        Registry(spark, data_dir)
        .companies.select("cnpj_basico", "natureza_juridica", "capital_social")
        .distinct()
        .select(
            numeric_code("natureza_juridica").alias("natureza_juridica"),
            money("capital_social").alias("capital"),
        )
        .selectExpr("natureza_juridica", "IF(capital > 0, capital, NULL) AS capital")
        .groupBy("natureza_juridica")
        .agg(
            F.expr("count(capital) AS companies"),
            F.expr(
                f"percentile_approx(capital, {probabilities}, {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .where("companies > 0")
        .selectExpr(
            "natureza_juridica",
            "companies",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(CAPITAL_QUANTILES)
            ),
        )
    )


def approx_frequent_emails(
    spark: SparkSession, data_dir: PathLike, one_in: int = 1_000
) -> DataFrame:
    """Find the email addresses that occur in at least ``1 / one_in`` of the rows with an email.

    These usually belong to accountants. The first scan builds a bounded candidate set with no false
    negatives, and the second counts only those candidates, which avoids shuffling every address.
    """
    emails = (
        Registry(spark, data_dir)
        .establishments.where("correio_eletronico LIKE '%@%'")
        .select(normalize_email("correio_eletronico").alias("email"))
        .where("email IS NOT NULL")
    )
    candidates = (
        emails.freqItems(["email"], support=1 / (one_in + 1))
        .selectExpr("explode(email_freqItems) AS email")
        .selectExpr("email", "email AS candidate")
    )
    return (
        emails.join(F.broadcast(candidates), "email", "left")
        .groupBy("candidate")
        .agg(F.expr("count(*) AS row_estimate"))
        .selectExpr("*", "sum(row_estimate) OVER () AS total")
        .where(
            f"candidate IS NOT NULL AND row_estimate >= greatest(2, total / {one_in:d})"
        )
        .selectExpr("candidate AS email", "row_estimate")
    )
