"""Market composition and growth by economic activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.sectors import activity_codes
from garimpo.operators import employment
from garimpo.operators.cleaning import with_sector
from garimpo.operators.extraction import IS_ACTIVE
from garimpo.operators.keyed import join_aggregate
from garimpo.operators.ordering import rank_summary
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly.outputs import Output, RunFolder
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import materialize

# Length of the largest sector's bar in the text chart.
FULL_BAR = 20

# Longer activity code lists are split into square tiles of this size and paired in parallel.
TILE_CODES = 256


def sector_enrichment(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map every activity code in the registry to its section and sector, with its row count."""
    code_counts = (
        Registry(spark, data_dir)
        .establishments.groupBy(F.expr("coalesce(cnae_fiscal, '') AS cnae_fiscal"))
        .agg(F.expr("count(*) AS establishments"))
    )
    enriched = with_sector(code_counts, rules)
    return enriched.select("cnae_fiscal", "secao_cnae", "setor_nome", "establishments")


def top_sectors(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES, top: int = 10
) -> DataFrame:
    """List the region's top sectors, with their company share and size relative to the largest."""
    totals = (
        Funnel(spark, data_dir, rules)
        .sector_counts.groupBy("secao_nome")
        .agg(F.expr("sum(n_empresas) AS n_empresas"))
        .selectExpr(
            "*",
            "100 * n_empresas / sum(n_empresas) OVER () AS share_pct",
            f"int({FULL_BAR} * n_empresas DIV max(n_empresas) OVER ()) AS bar_length",
        )
    )
    ranked = rank_summary(totals, "n_empresas DESC, secao_nome")
    return ranked.where(f"posicao <= {top:d}").select("posicao", *totals.columns)


def sector_specialisation(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute location quotients: each sector's municipal share divided by its regional share.

    A ``quotient`` above 1 means that the sector is over-represented in the municipality.
    """
    return (
        Funnel(spark, data_dir, rules)
        .sector_counts.selectExpr(
            "municipio_nome",
            "secao_nome",
            "n_empresas",
            "sum(n_empresas) OVER () AS in_region",
        )
        .selectExpr(
            "* EXCEPT (in_region)",
            "n_empresas / sum(n_empresas) OVER (PARTITION BY municipio_nome) AS local_share",
            "sum(n_empresas) OVER (PARTITION BY secao_nome) / in_region AS region_share",
        )
        .selectExpr("*", "local_share / region_share AS quotient")
    )


def activity_pairs(
    spark: SparkSession, data_dir: PathLike, min_together: int = 2
) -> DataFrame:
    """Find the activity pairs that co-occur in active establishments, and compute their lift.

    Pairs are generated only within an establishment's own code list. Establishments with identical
    lists, such as the branches of a chain, are pre-aggregated so that each list is exploded once.
    Long lists are distributed across multiple tasks.
    """
    baskets = materialize(
        Registry(spark, data_dir)
        .establishments.where(IS_ACTIVE)
        .select("cnpj", "cnae_fiscal", "cnae_fiscal_secundaria")
        .distinct()
        .groupBy(activity_codes("cnae_fiscal", "cnae_fiscal_secundaria").alias("codes"))
        .agg(F.expr("count(*) AS weight"))
    ).where("size(codes) > 0")
    pairs = (
        _build_pair_tiles(baskets)
        .selectExpr("weight", "later", "explode(earlier) AS code_a")
        .selectExpr("weight", "code_a", "explode(later) AS code_b")
        .where("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.expr("sum(weight) AS together"))
        .where(f"together >= {min_together:d}")
    )
    support = (
        baskets.selectExpr("explode(codes) AS code", "weight")
        .groupBy("code")
        .sum("weight")
    )
    for side in "ab":
        pairs = join_aggregate(
            pairs, support.toDF(f"code_{side}", f"with_{side}"), f"code_{side}"
        )
    return pairs.withColumn(
        "total", baskets.selectExpr("sum(weight)").scalar()
    ).selectExpr(
        "code_a",
        "code_b",
        "together",
        "with_a",
        "with_b",
        "double(together) * total / (double(with_a) * with_b) AS lift",
    )


def _build_pair_tiles(baskets: DataFrame) -> DataFrame:
    """Split sorted ``codes`` into ``earlier`` and ``later`` slices that cover every pair once."""
    is_long = f"size(codes) > {TILE_CODES}"
    tile_size = TILE_CODES
    # Spark may evaluate this before the filter, so it must also be valid for an empty array.
    offsets = f"sequence(1, greatest(size(codes), 1), {tile_size})"
    slices = f"transform({offsets}, at -> slice(codes, at, {tile_size}))"
    # Set the partition count explicitly: tiles are small, so Spark underestimates their CPU cost.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        baskets.where(is_long)
        .selectExpr("weight", f"{slices} AS parts")
        .selectExpr("*", "posexplode(parts) AS (at, earlier)")
        .selectExpr(
            "weight", "earlier", "explode(slice(parts, at + 1, size(parts))) AS later"
        )
        .repartition(num_partitions, "earlier", "later")
    )
    return tiles.union(
        baskets.where(f"NOT {is_long}").select("weight", "codes", "codes")
    )


def employment_balance(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the growing sectors of each municipality from its hires and separations.

    Overwrites the CSV output ``setores_crescimento`` under ``out_dir``.
    """
    funnel = Funnel(spark, data_dir, rules)
    balance = employment.compute_sector_balance(
        funnel.registry.job_movements, funnel.region, rules
    )
    output = Output("processed", "setores_crescimento", balance.schema)
    return RunFolder(spark, out_dir).replace(output, balance)
