"""Pack tokenised documents into training sequences without splitting documents that fit in one."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from garimpo.errors import ConfigurationError
from garimpo.llm.batches import Batches, rows_to_batch, split_batches
from garimpo.llm.corpus import read_table, tune_session
from garimpo.llm.packing_plan import PackingPattern, plan_sequences
from garimpo.llm.tokenizer import Encoder
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2

# Pieces are ranked within buckets (the lane column) of this many materialized rows, so no single
# task has to sort all pieces of a given length.
_LANE_ROWS = 1 << 16

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.list_(pa.int32()),
    }
)
_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "times",
        "first_sequence",
        "first_offset",
    )
)


def packed_documents(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    capacity: int = CAPACITY,
    tokenizer: PathLike | None = None,
) -> DataFrame:
    """Read the documents table and pack its pieces into as few sequences as possible."""
    return pack_documents(read_table(spark, data_dir, "documents"), capacity, tokenizer)


def pack_documents(
    documents: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: PathLike | None = None,
    end_token_id: int = END_OF_DOCUMENT,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and contiguous ``offset`` in the sequence.

    Each document is tokenised and terminated with ``end_token_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full. Each row has
    ``doc_id``, the index ``piece``, ``start`` within the document, ``length``, the checksum
    ``ids_crc32`` and, if ``with_ids`` is set, ``ids``.

    A null or empty text yields only the end token. All rows are packed, including duplicates and
    rows with null ids. Pieces of equal length are interchangeable, so which ones share a sequence
    depends on the input's partitioning and order; the number of sequences does not. Other columns
    are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ConfigurationError("A sequence must hold at least one token")
    spark = documents.sparkSession
    tune_session(spark)
    split_docs = _split_documents(
        documents, Encoder(spark, tokenizer), capacity, end_token_id, with_ids
    )
    bucket_expr = f"monotonically_increasing_id() div {_LANE_ROWS} AS lane"
    pieces = materialize(split_docs.selectExpr("*", bucket_expr))

    # Safe to collect: there is one row per length, so the row count never exceeds the capacity.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    rank_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS earlier"
    )
    bucket_offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .selectExpr("length", "lane", rank_offset_expr)
    )
    row_number_expr = "row_number() OVER (PARTITION BY length, lane ORDER BY doc_id, piece, start, ids_crc32)"
    return (
        pieces.join(bucket_offsets, ["length", "lane"])
        .selectExpr("*", f"earlier + {row_number_expr} - 1 AS rank")
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *split_docs.columns,
            "first_sequence + (rank - first_rank) div times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build training rows of ``input_ids`` and piece offsets from pieces packed ``with_ids``."""
    return (
        pieces.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS input_ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def _split_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int,
    end_token_id: int,
    with_ids: bool,
) -> DataFrame:
    def encode_and_split(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_token_id).astype("<i4")
            doc_bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            rows = []
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), doc_bounds
            ):
                split_points = [
                    doc_start,
                    *reversed(range(doc_end, doc_start, -capacity)),
                ]
                for piece_index, (start, end) in enumerate(pairwise(split_points)):
                    piece = token_ids[start:end]
                    piece_fields = (
                        len(piece),
                        zlib.crc32(piece),
                        piece if with_ids else None,
                    )
                    rows.append((doc_id, piece_index, start - doc_start, *piece_fields))
            yield rows_to_batch(rows, _PIECE_SCHEMA)

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    pieces = texts.mapInArrow(encode_and_split, from_arrow_schema(_PIECE_SCHEMA))
    return pieces if with_ids else pieces.drop("ids")


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each length in each pattern.

    The table's size depends on the capacity and not on the corpus, since a pattern is repeated
    until too few pieces of one of its lengths remain.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pieces, n_sequences in plan:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * n_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += count * length
        sequence_id += n_sequences
    return pa.Table.from_batches([rows_to_batch(rows, _SLOT_SCHEMA)])
