"""Reconcile the registry with other sources covering the same companies and municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.parsing import padded_id
from garimpo.functions.scoring import IN_ACTIVE_SEGMENT
from garimpo.operators import cleaning
from garimpo.operators.extraction import IS_ACTIVE
from garimpo.operators.region import Region
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry


def municipality_code_crosswalk(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Map each dump row to its municipality name and IBGE code, allowing missing leading zeros."""
    registry = Registry(spark, data_dir)
    dump = cleaning.normalize_column_names(registry.dump).select(
        "cnpj_basico", "cnpj_ordem", "municipio"
    )
    return Region(registry.municipalities).crosswalk(dump)


def postcode_range_check(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Validate postcodes against the region's ranges to flag suspect municipality codes.

    Covers every establishment whose municipality code or postcode is in the region. Ranges may
    overlap; ``ranges`` counts those that contain the postcode.
    """
    registry = Registry(spark, data_dir)
    region = Region(registry.municipalities)
    ranges = region.municipalities.selectExpr(
        "rf AS municipio",
        "true AS in_region",
        r"IF(cep_inicio RLIKE r'\A\d{5}\z', int(cep_inicio), NULL) AS first_prefix",
        r"IF(cep_fim RLIKE r'\A\d{5}\z', int(cep_fim), NULL) AS last_prefix",
    )
    return (
        registry.establishments.selectExpr(
            "*", "replace(replace(cep, '-'), ' ') AS digits"
        )
        .selectExpr(
            "*", r"IF(digits RLIKE r'\A\d{8}\z', int(left(digits, 5)), NULL) AS prefix"
        )
        .join(region.join_side(ranges), "municipio", "left")
        .join(F.broadcast(_count_ranges_per_prefix(ranges)), "prefix", "left")
        .where("in_region OR ranges > 0")
        .selectExpr(
            "cnpj",
            "municipio",
            "cep",
            "coalesce(ranges, 0) AS ranges",
            """CASE WHEN prefix IS NULL THEN 'bad_postcode'
                    WHEN in_region IS NULL THEN 'filed_outside'
                    WHEN prefix BETWEEN first_prefix AND last_prefix THEN 'match'
                    WHEN ranges > 0 THEN 'other_municipality'
                    ELSE 'out_of_range' END AS verdict""",
        )
        .distinct()
    )


def official_count_reconciliation(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    year: int = 2025,
) -> DataFrame:
    """Compare company counts per municipality and CNAE section with the official IBGE counts.

    The two sources use different municipality codes, so the region table maps between them.
    """
    funnel = Funnel(spark, data_dir, rules)
    official_counts = (
        cleaning.clean_counts(funnel.registry.official_counts)
        .where(f"ano_referencia = '{year:d}' AND secao_cnae IS NOT NULL")
        .groupBy("ibge", "secao_cnae")
        .agg(F.expr("max(n_empresas) AS official"))
    )
    code_lookup = funnel.region.municipalities.selectExpr("rf AS municipio", "ibge")
    registry_counts = (
        funnel.prepared.join(funnel.region.join_side(code_lookup), "municipio")
        .groupBy("ibge", "secao_cnae")
        .agg(F.expr("count(*) AS registry"))
    )
    return (
        official_counts.join(registry_counts, ["ibge", "secao_cnae"], "left")
        .fillna({"registry": 0})
        .selectExpr(
            "*",
            "registry - official AS difference",
            "try_divide(registry, official) AS ratio",
        )
    )


def dump_registry_reconciliation(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match a raw dump to the registry on the full CNPJ and report active-status mismatches.

    Both sides can contain duplicate keys, so they are unioned and aggregated instead of joined.
    """
    registry = Registry(spark, data_dir)
    dump_status = cleaning.prepare(registry.dump, rules).selectExpr(
        "cnpj_completo", f"{IN_ACTIVE_SEGMENT} AS in_dump"
    )
    registry_status = registry.establishments.select(
        padded_id("cnpj", cleaning.ID_WIDTH).alias("cnpj_completo"),
        F.expr(f"({IS_ACTIVE}) IS TRUE AS in_registry"),
    )
    return (
        dump_status.where("cnpj_completo IS NOT NULL")
        .unionByName(registry_status, allowMissingColumns=True)
        .groupBy("cnpj_completo")
        .agg(
            F.expr("count(in_dump) AS dump_rows"),
            F.expr("bool_or(in_dump) AS dump_active"),
            F.expr("bool_or(in_registry) AS registry_active"),
            F.expr("bool_and(in_dump) AS always_active"),
        )
        .where("dump_rows > 0")
        .selectExpr(
            "* EXCEPT (always_active)",
            """CASE WHEN registry_active IS NULL THEN 'not_in_registry'
                    WHEN dump_active AND NOT always_active THEN 'dump_conflict'
                    WHEN dump_active <> registry_active THEN 'status_differs'
                    ELSE 'agree' END AS verdict""",
        )
    )


def _count_ranges_per_prefix(ranges: DataFrame) -> DataFrame:
    """Count the ranges containing each five-digit prefix. The result has at most 100,000 rows.

    This turns the range lookup into an equi-join that cannot duplicate establishment rows.
    """
    return (
        ranges.where("first_prefix <= last_prefix")
        .selectExpr("stack(2, first_prefix, 1, last_prefix + 1, -1) AS (edge, step)")
        .groupBy("edge")
        .agg(F.expr("sum(step) AS step"))
        .selectExpr(
            "edge",
            "lead(edge) OVER (ORDER BY edge) AS next_edge",
            "int(sum(step) OVER (ORDER BY edge)) AS ranges",
        )
        .where("ranges > 0")
        .selectExpr("explode(sequence(edge, next_edge - 1)) AS prefix", "ranges")
    )
