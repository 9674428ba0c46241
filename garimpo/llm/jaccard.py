"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping based on it.

The texts are scanned three times and never shuffled. The first scan counts shingles, the second
finds signatures that occur more than once, and the third stores the sets with enough repeated
signatures. Identical sets are deduplicated into one vertex. Every candidate pair is verified
against its full shingle sets.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width yields a single shingle; a null text or one without words yields none and matches nothing.
Shingles are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from fractions import Fraction
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from garimpo.errors import ConfigurationError
from garimpo.functions.sql import exprs
from garimpo.llm.arrays import let, total
from garimpo.llm.batches import Batches, rows_to_batch, sizes_to_offsets, split_batches
from garimpo.llm.corpus import (
    select_keyed_texts,
    semi_join_keys,
    read_table,
    tune_session,
    anti_join_keys,
)
from garimpo.llm.shingles import (
    COUNTER_BITS,
    ShingleOrder,
    compute_signatures,
    select_candidate_signatures,
)
from garimpo.llm.summaries import BloomFilter
from garimpo.operators.graph import connected_components
from garimpo.operators.keyed import broadcast_if_small, join_aggregate
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize, staged

# Sets sharing a signature are compared in square tiles of this size, each with its own join key.
TILE_SIDE = 256

# If more comparisons than this remain, try another pivot pass before comparing directly.
MAX_DIRECT_COMPARISONS = 200_000_000

# Each token flips one bit of its set's parity bitmap, so the Hamming distance between two bitmaps
# is a lower bound on the size of the sets' symmetric difference. The fine bitmap has a few bits per
# token; the coarse bitmap has this many 64-bit words.
_PARITY_WORDS = 8

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
        "fine_parity": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "bound": pa.list_(pa.int64()),
    }
)


def near_duplicate_groups(
    spark: SparkSession, data_dir: PathLike, *, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Label each document with the smallest id in its connected component of similar texts."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), width, threshold
    )


def find_similarity_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each input row.

    ``set_id`` is the smallest id with an identical shingle set, and represents the row in
    ``find_similar_pairs``. A row without words uses its own id as ``component_id`` and ``set_id``.

    ``threshold`` is inclusive. Rows with duplicate ids are treated as separate documents. A row
    with a null id is matched normally, but a group's id is null only if all of its ids are. Other
    columns are ignored, and empty input returns no rows.
    """
    groups = _compute_groups(documents, width, threshold, counter_bits)
    return groups.select("doc_id", "n_shingles", "component_id", "set_id")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_similarity_groups`` group.

    Ties on id are broken by text hash, and rows with the same id and text are deduplicated.
    Rows without words belong to no group and are always kept.
    """
    keys = ["doc_id", "text_hash"]
    members = _compute_groups(documents, width, threshold, counter_bits)
    members = members.where("n_shingles > 0 AND n_members > 1")
    members = materialize(members.groupBy(*keys, "is_first").count())
    unique_docs = anti_join_keys(documents, members.where("NOT is_first OR count > 1"))
    duplicate_keys = members.where("is_first AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_keys(documents, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every similar pair of distinct sets.

    Each set is identified by its ``set_id`` from ``find_similarity_groups``. The number of pairs is
    quadratic in the size of a near-duplicate group; that function avoids enumerating them.
    """
    with _prepare_self_join(documents, width, threshold, counter_bits) as self_join:
        pairs = self_join.all_links()
        for side in "ab":
            set_ids = self_join.vertices.selectExpr(
                f"vertex AS {side}", f"first.doc_id AS id_{side}"
            )
            pairs = pairs.join(set_ids, side)
        return materialize(
            pairs.selectExpr(
                "least(id_a, id_b) AS doc_id",
                "greatest(id_a, id_b) AS other_id",
                "jaccard",
            )
        )


def _compute_groups(
    documents: DataFrame, width: int, threshold: float, counter_bits: int
) -> DataFrame:
    with _prepare_self_join(documents, width, threshold, counter_bits) as self_join:
        vertices = _with_component(self_join.vertices, self_join.components())
        groups = vertices.groupBy("component").agg(
            *exprs("min(first) AS first", "sum(n_rows) AS n_members")
        )
        set_labels = vertices.selectExpr(
            "fingerprint", "component", "first.doc_id AS set_id"
        )
        set_labels = join_aggregate(set_labels, groups, "component")
        return materialize(
            self_join.sets.join(set_labels, "fingerprint", "left").selectExpr(
                "doc_id",
                "text_hash",
                "size AS n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(set_id, doc_id) AS set_id",
                "n_members",
                "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
            )
        )


@contextmanager
def _prepare_self_join(
    documents: DataFrame, width: int, threshold: float, counter_bits: int
) -> Iterator[_SelfJoin]:
    if width < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "A shingle needs a word, and a threshold is above 0 and up to 1"
        )
    tune_session(documents.sparkSession)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_keyed_texts(documents)
    with ExitStack() as scratch:
        # The join reads only the staged sets, so both broadcasts are released before it starts.
        with (
            closing(ShingleOrder(documents, width, counter_bits)) as order,
            closing(
                _build_repeated_signature_filter(texts, order, ratio)
            ) as signature_filter,
        ):
            sets = scratch.enter_context(
                staged(_build_shingle_sets(texts, order, signature_filter, ratio))
            )
        yield _SelfJoin(sets, ratio, scratch)


class _SelfJoin:
    """Similarity self-join over staged shingle sets, with one vertex per distinct set."""

    def __init__(self, sets: DataFrame, threshold: Fraction, scratch: ExitStack):
        self.sets = sets
        self._threshold = threshold
        self._scratch = scratch
        first_doc_expr = (
            "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"
        )
        self.vertices = self._stored(
            self.sets.where("size > 0")
            .groupBy("fingerprint")
            .agg(*exprs("min(vertex) AS vertex", first_doc_expr, "count(*) AS n_rows"))
        )
        postings = (
            self.sets.where("signature IS NOT NULL")
            .join(self.vertices, "vertex", "semi")
            .selectExpr("vertex", "size", "inline(arrays_zip(signature, bound))")
        )
        self._postings = self._stored(_merged_signatures(postings))

    def components(self) -> DataFrame:
        """Return the ``component`` of each connected ``vertex`` without enumerating all edges.

        Sets sharing a signature are first compared with a single pivot, which connects a group of
        near duplicates using a linear number of pairs. After that, only cross-component pairs can
        affect the result, and all of them are checked.
        """
        edges = self._pivot_links(self._postings, 0)
        prev_comparisons, attempt = inf, 0
        while True:
            components = connected_components(edges)
            members = self._unsettled(_with_component(self._postings, components))
            comparisons = members.selectExpr(
                "coalesce(sum(double(n_outsiders)), 0)"
            ).head()[0]
            if (
                comparisons <= MAX_DIRECT_COMPARISONS
                or comparisons > 0.75 * prev_comparisons
            ):
                break
            prev_comparisons = comparisons
            attempt = attempt + 1
            edges = edges.union(
                self._pivot_links(members.where("is_outsider"), attempt)
            )
        if (
            not comparisons
            or (new_edges := self._verified(self._pairs(members))).isEmpty()
        ):
            return components
        return connected_components(
            components.toDF("a", "b").union(new_edges.select("a", "b"))
        )

    def all_links(self) -> DataFrame:
        """Return every pair of similar vertices ``a`` and ``b``, with their ``jaccard``."""
        singleton_postings = self._postings.selectExpr("*", "vertex AS component")
        return self._verified(self._pairs(self._unsettled(singleton_postings)))

    def _pivot_links(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Return verified edges from sets to their signatures' pivots, at most one from each set.

        The first pivot is the set with the fewest rarer tokens, which among near duplicates is the
        original. Later attempts choose a random pivot. Each set is verified against its candidate
        pivot with the most candidate matches.
        """
        rank_expr = f"xxhash64({attempt}, vertex)" if attempt else "size - bound"
        pivots = postings.groupBy("signature").agg(
            *exprs(
                f"min(struct({rank_expr} AS rank, size, vertex, bound)) AS pivot",
                "count(*) AS n",
            )
        )
        pairs = self._plausible(
            join_aggregate(postings, pivots.where("n > 1"), "signature", "inner")
            .where("vertex <> pivot.vertex")
            .where(self._suffices("least(bound, pivot.bound)", "size + pivot.size"))
            .selectExpr("vertex AS a", "pivot.vertex AS b")
        )
        pairs = join_aggregate(pairs, pairs.groupBy("b").count(), "b")
        best_pairs = pairs.groupBy("a").agg(F.expr("max(struct(count, b)).b AS b"))
        return self._verified(self._stored(best_pairs))

    def _unsettled(self, postings: DataFrame) -> DataFrame:
        """Return the postings of signatures that span multiple components.

        ``is_outsider`` flags postings outside the signature's largest component.
        """
        buckets = (
            postings.groupBy("signature", "component")
            .agg(*exprs("count(*) AS n", "min(size) AS size"))
            .groupBy("signature")
            .agg(
                *exprs(
                    "max(struct(n, component)).component AS largest",
                    "sum(n) AS n_members",
                    "sum(n) - max(n) AS n_outsiders",
                    "min(size) AS least_size",
                )
            )
            .where("n_outsiders > 0")
        )
        return self._stored(
            join_aggregate(postings, buckets, "signature", "inner")
            .where(self._suffices("bound", "size + least_size"))
            .selectExpr(
                "* EXCEPT (largest, least_size)", "component <> largest AS is_outsider"
            )
        )

    def _pairs(self, members: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs, pruned by overlap bounds and parity bitmaps."""
        members = members.join(self._column("parity"), "vertex").selectExpr(
            "signature",
            "is_outsider",
            "struct(vertex, component, size, bound, parity, is_outsider) AS member",
            f"ceil(n_outsiders / {TILE_SIDE}) AS tile_rows",
            f"ceil(n_members / {TILE_SIDE}) AS tile_columns",
        )
        left = members.where("is_outsider").selectExpr(
            "signature",
            "member AS x",
            "pmod(xxhash64(member.vertex), tile_rows) AS tile_row",
            "explode(sequence(0, tile_columns - 1)) AS tile_column",
        )
        right = members.selectExpr(
            "signature",
            "member AS y",
            "explode(sequence(0, tile_rows - 1)) AS tile_row",
            "pmod(xxhash64(member.vertex), tile_columns) AS tile_column",
        )
        hamming_distance = " + ".join(
            f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(_PARITY_WORDS)
        )
        max_overlap = (
            f"least(x.bound, y.bound, (x.size + y.size - ({hamming_distance})) div 2)"
        )
        return self._plausible(
            left.join(right, ["signature", "tile_row", "tile_column"])
            .where(
                "x.component <> y.component AND (x.vertex < y.vertex OR NOT y.is_outsider)"
            )
            .where(self._suffices(max_overlap, "x.size + y.size"))
            .selectExpr(
                "least(x.vertex, y.vertex) AS a", "greatest(x.vertex, y.vertex) AS b"
            )
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate pairs and prune them by fine parity bitmap, without shuffling the sets."""
        pairs = self._stored(pairs.distinct())
        fold_indices = "sequence(n, size(long) - 1, size(short))"
        folded_xor = f"aggregate({fold_indices}, word, (bits, at) -> bits ^ long[at])"
        hamming_distance = let(
            total(f"transform(short, (word, n) -> bit_count({folded_xor}))"),
            short="IF(size_a < size_b, value_a, value_b)",
            long="IF(size_a < size_b, value_b, value_a)",
        )
        return self._reaching(
            pairs, "fine_parity", f"(size_a + size_b - {hamming_distance}) div 2"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return self._reaching(
            pairs, "tokens", "bigint(size(array_intersect(value_a, value_b)))"
        )

    def _reaching(self, pairs: DataFrame, column: str, overlap_expr: str) -> DataFrame:
        """Join ``column`` to both vertices and stage pairs whose overlap meets the threshold."""
        pairs = pairs.select("a", "b")
        n_pairs = pairs.count()
        values = self._column(column, "size")
        left, right = (
            values.toDF(side, f"value_{side}", f"size_{side}") for side in "ab"
        )
        # Wrap the overlap in a generator so that the filter does not evaluate it a second time.
        metric_exprs = (
            f"explode(array({overlap_expr})) AS overlap",
            "size_a + size_b AS sizes",
        )
        return self._stored(
            left.join(broadcast_if_small(pairs, n_pairs), "a")
            .join(
                right.join(broadcast_if_small(pairs.select("b"), n_pairs), "b", "semi"),
                "b",
            )
            .selectExpr("a", "b", *metric_exprs)
            .where(self._suffices("overlap", "sizes"))
            .selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
        )

    def _suffices(self, overlap_expr: str, size_sum_expr: str) -> str:
        """Build an exact Jaccard threshold predicate from two sets' overlap and summed sizes."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"{numerator + denominator} * ({overlap_expr}) >= {numerator} * ({size_sum_expr})"

    def _column(self, name: str, *extra_columns: str) -> DataFrame:
        return self.sets.where(f"{name} IS NOT NULL").select(
            "vertex", name, *extra_columns
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return self._scratch.enter_context(staged(df))


def _merged_signatures(postings: DataFrame) -> DataFrame:
    """Merge signatures that occur in exactly the same sets, keeping each set's maximum bound.

    Sets that share a passage share hundreds of signatures and would otherwise be paired for each.
    """
    signature_stats = postings.groupBy("signature").agg(
        *exprs(
            "count(*) AS n", "xxhash64(count(*), bit_xor(xxhash64(vertex))) AS holders"
        )
    )
    return (
        join_aggregate(postings, signature_stats.where("n > 1"), "signature", "inner")
        .groupBy(F.col("holders").alias("signature"), "vertex", "size")
        .agg(F.expr("max(bound) AS bound"))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``vertex``. An isolated vertex is its own component."""
    labelled = df.join(
        broadcast_if_small(components, components.count()), "vertex", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "vertex"))


def _build_repeated_signature_filter(
    texts: DataFrame, order: ShingleOrder, threshold: Fraction
) -> BloomFilter:
    """Build a Bloom filter of the signatures that occur in more than one row."""

    def extract_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            signatures = [
                compute_signatures(tokens, threshold)[0]
                for tokens in order.sets(batch["text"])
            ]
            yield pa.record_batch({"signature": np.concatenate(signatures)})

    grouped = (
        texts.select("text")
        .mapInArrow(extract_signatures, "signature long")
        .groupBy("signature")
    )
    with staged(
        grouped.count().where("count > 1").drop("count")
    ) as repeated_signatures:
        return BloomFilter(repeated_signatures)


def _build_shingle_sets(
    texts: DataFrame,
    order: ShingleOrder,
    signature_filter: BloomFilter,
    threshold: Fraction,
) -> DataFrame:
    """Compute each row's vertex id, set size and fingerprint.

    The shingle set itself is included only if it may share a signature with another row.
    """

    def build_set_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = list(order.sets(batch["text"]))
            signatures, bounds = zip(
                *(compute_signatures(tokens, threshold) for tokens in sets)
            )
            offsets = sizes_to_offsets(
                [len(set_signatures) for set_signatures in signatures]
            )
            signatures, bounds = np.concatenate(signatures), np.concatenate(bounds)
            hit_indices = signature_filter.passing(signatures.view(np.uint64))
            indices_by_set = np.split(
                hit_indices, hit_indices.searchsorted(offsets[1:-1])
            )
            keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
            rows = []
            for key, tokens, indices in zip(keys, sets, indices_by_set):
                indices = indices[
                    select_candidate_signatures(tokens, bounds[indices], threshold)
                ]
                index_fields = [None] * 5
                if len(indices):
                    index_fields = (
                        tokens,
                        *_build_parity_bitmaps(tokens),
                        signatures[indices],
                        bounds[indices],
                    )
                rows.append((*key, len(tokens), xxh3_128_digest(tokens), *index_fields))
            yield rows_to_batch(rows, _SHINGLE_SET_SCHEMA)

    sets = texts.mapInArrow(build_set_batches, from_arrow_schema(_SHINGLE_SET_SCHEMA))
    return sets.selectExpr("*", "monotonically_increasing_id() AS vertex")


def _build_parity_bitmaps(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the coarse and fine bitmaps. Lengths are powers of two to allow XOR folding."""
    n_bits = max(64 * _PARITY_WORDS, 2 << len(tokens).bit_length())
    fine_parity = np.packbits(np.bincount(tokens % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )
    return np.bitwise_xor.reduce(fine_parity.reshape(-1, _PARITY_WORDS)), fine_parity
