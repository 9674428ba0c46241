"""Find near-duplicate names without an all-pairs comparison.

Similarity is the Jaccard index of two names' trigram sets. MinHash locality-sensitive hashing (LSH)
generates candidate pairs of distinct names, which are then scored exactly. There are no false
positives, identical names are never missed, and a pair at exactly 0.8 has a false negative rate of
about 1%.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.operators.keyed import join_aggregate
from garimpo.sources.scratch import materialize, materialize_with_metric

# Target probability that a pair at the threshold matches on a whole band. Sets the hashes per band.
_BAND_HIT_RATE = 1 / 6
# Target probability that such a pair matches on no band. Sets the number of bands.
_MISS_RATE = 0.01

# Buckets above this size mostly hold names that share only common words, and are subdivided.
LARGE_BUCKET_THRESHOLD = 64
# Items sharing a key are paired in tiles of this size, to spread a hot key's pairs across tasks.
TILE_SIZE = 512


def find_similar_pairs(
    df: DataFrame,
    group_col: str,
    key: str,
    threshold: float,
    crowded: int = LARGE_BUCKET_THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Find pairs of keys in the same group whose ``name`` similarity is at least ``threshold``.

    Returns ``group_col``, ``key_a``, ``key_b`` and ``similarity``, with ``key_a < key_b``. Each key
    must have one name per group.
    """
    members = materialize(
        df.where("length(name) >= 3").select(group_col, "name", key).distinct()
    )
    names = materialize(
        members.groupBy(group_col, "name")
        .count()
        .withColumns(
            {
                "name_id": F.xxhash64(group_col, "name"),
                "bands": _hash_minhash_bands(threshold),
            }
        )
    )
    candidates = _pairs(
        _build_lsh_buckets(names, group_col, threshold, crowded),
        ["bucket"],
        "name_id",
        tile,
    )
    # Materialize so Spark knows the candidate set is small and joins the names without a shuffle.
    candidates = materialize(candidates.select("a", "b").distinct())
    fuzzy_matches = materialize(
        _score_candidate_pairs(candidates, names, group_col).where(
            f"similarity >= {threshold}D"
        )
    )
    fuzzy_matches = _expand_to_key_pairs(fuzzy_matches, members, group_col, tile)
    duplicate_names = names.where("count > 1").select(group_col, "name", "count")
    exact_matches = _pairs(
        members.join(duplicate_names, [group_col, "name"]),
        [group_col, "name"],
        key,
        tile,
    )
    return fuzzy_matches.selectExpr(
        group_col, "least(a, b) AS key_a", "greatest(a, b) AS key_b", "similarity"
    ).union(exact_matches.selectExpr(group_col, "a", "b", "1D"))


def _trigrams_sql(column: str) -> str:
    """Build SQL that extracts the distinct code point trigrams in one pass over the text."""
    return f"array_distinct(regexp_extract_all(concat(' ', {column}), '(?s).(?=(...))', 1))"


def _hash_minhash_bands(threshold: float) -> Column:
    """Compute a 64-bit hash for each band of the MinHash signature of ``name``."""
    match_probability = min(threshold, 0.95)
    band_size = max(1, math.floor(math.log(_BAND_HIT_RATE, match_probability)))
    num_bands = math.ceil(math.log(_MISS_RATE, 1 - match_probability**band_size))
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, band_size), dtype=np.uint64
        )
        | 1
    )

    @F.arrow_udf("array<bigint>")
    def hash_bands(trigram_hashes: pa.Array) -> pa.Array:
        hashes = trigram_hashes.flatten().to_numpy().view(np.uint64)
        offsets = trigram_hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        bands = np.zeros((len(starts), num_bands), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            bands[:, band] += np.minimum.reduceat(hashes * multiplier, starts)
        output_offsets = np.arange(0, bands.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(output_offsets, bands.view(np.int64).ravel())

    return hash_bands(
        F.expr(f"transform({_trigrams_sql('name')}, trigram -> xxhash64(trigram))")
    )


def _build_lsh_buckets(
    names: DataFrame, group_col: str, threshold: float, crowded: int
) -> DataFrame:
    """Return ``bucket``, ``name_id`` and bucket size ``count`` for buckets with multiple names."""
    banded = names.selectExpr(
        "name_id", group_col, "explode(bands) AS band"
    ).selectExpr("name_id", f"xxhash64({group_col}, band) AS bucket")
    buckets, max_bucket_size = materialize_with_metric(
        materialize, _shared(banded), "coalesce(max(count), 0)"
    )
    if max_bucket_size <= crowded:
        return buckets
    large_buckets = buckets.where(f"count > {crowded}").join(
        names.select("name_id", "name"), "name_id"
    )
    sub_buckets = materialize(
        _split_large_buckets(materialize(large_buckets), threshold)
    )
    return buckets.where(f"count <= {crowded}").union(_shared(sub_buckets))


def _shared(memberships: DataFrame) -> DataFrame:
    bucket_sizes = memberships.groupBy("bucket").count().where("count > 1")
    return join_aggregate(memberships, bucket_sizes, "bucket", "inner")


def _split_large_buckets(large_buckets: DataFrame, threshold: float) -> DataFrame:
    """Split buckets by prefix filtering on their rarest trigrams, without losing a similar pair.

    Similar names differ in few trigrams. When each name's trigrams are sorted by ascending
    frequency in the bucket, two similar names must share a trigram in a short prefix of both lists.
    """
    trigrams = large_buckets.selectExpr(
        "bucket", "name_id", f"{_trigrams_sql('name')} AS trigrams"
    ).selectExpr(
        "bucket", "name_id", "size(trigrams) AS total", "explode(trigrams) AS trigram"
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY bucket, name_id ORDER BY count, trigram)"
    )
    return (
        join_aggregate(
            trigrams,
            trigrams.groupBy("bucket", "trigram").count(),
            ["bucket", "trigram"],
        )
        .selectExpr("*", f"{rank_sql} AS place")
        .where(f"count > 1 AND place <= total - floor({threshold}D * total) + 1")
        .selectExpr("xxhash64(bucket, trigram) AS bucket", "name_id")
    )


def _pairs(df: DataFrame, keys: list[str], item_col: str, tile: int) -> DataFrame:
    """Self-join on ``keys`` to get item pairs ``a < b``. ``count`` must hold the items per key."""
    tiled = df.selectExpr("*", f"ceil(count / {tile}) AS tiles")
    salted = tiled.selectExpr(
        *keys, f"{item_col} AS a", f"pmod(xxhash64({item_col}), tiles) AS tile"
    )
    replicated = tiled.selectExpr(
        *keys, f"{item_col} AS b", "explode(sequence(0, tiles - 1)) AS tile"
    )
    return (
        _repartition_and_join(salted, replicated, [*keys, "tile"])
        .where("a < b")
        .drop("tile")
    )


def _expand_to_key_pairs(
    name_pairs: DataFrame, members: DataFrame, group_col: str, tile: int
) -> DataFrame:
    """Expand each pair of similar names into key pairs ``a`` and ``b``, joining in square tiles."""

    def build_join_side(side: str, other_side: str) -> DataFrame:
        with_keys = name_pairs.join(
            members.toDF(group_col, f"name_{side}", side), [group_col, f"name_{side}"]
        )
        return with_keys.selectExpr(
            "*",
            f"pmod(xxhash64({side}), ceil(count_{side} / {tile})) AS tile_{side}",
            f"explode(sequence(0, ceil(count_{other_side} / {tile}) - 1)) AS tile_{other_side}",
        )

    keys = [group_col, "name_a", "name_b", "tile_a", "tile_b"]
    return _repartition_and_join(
        build_join_side("a", "b"), build_join_side("b", "a").select(*keys, "b"), keys
    )


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Join with a fixed partition count, since the small inputs would otherwise run in one task."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), keys
    )


def _score_candidate_pairs(
    candidates: DataFrame, names: DataFrame, group_col: str
) -> DataFrame:
    """Return the group, both names and counts, and exact ``similarity`` for each name ID pair."""
    names = names.select("name_id", group_col, "name", "count")
    names_a, names_b = (
        names.toDF(side, group_col, f"name_{side}", f"count_{side}") for side in "ab"
    )
    name_pairs = candidates.join(names_a, "a").join(names_b, ["b", group_col])
    trigrams_a = _trigrams_sql("name_a")
    trigrams_b = _trigrams_sql("name_b")
    jaccard = f"size(array_intersect({trigrams_a}, {trigrams_b})) / size(array_union({trigrams_a}, {trigrams_b}))"
    return name_pairs.selectExpr("* EXCEPT (a, b)", f"{jaccard} AS similarity")
