"""Read and write WARC archives, supporting revisits, segmented records and chunked responses."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import UUID, uuid3

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from garimpo.functions.sql import exprs
from garimpo.llm.arrays import total
from garimpo.llm.batches import SLICE_BYTES, Batches, rows_to_batch, split_batches
from garimpo.llm.corpus import read_table, tune_session
from garimpo.llm.warc_format import (
    extract_http_payload,
    build_http_response,
    record,
    iter_records,
)
from garimpo.operators.keyed import broadcast_if_small, join_aggregate
from garimpo.sources.files import Location, PathLike
from garimpo.sources.scratch import materialize, resolve_output_folder, staged

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_HEADER_TYPE = pa.struct(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "declared_digest": pa.string(),
        "refers_to_record": pa.string(),
        "is_http": pa.bool_(),
    }
)
_PHYSICAL_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "head": _HEADER_TYPE,
        "origin": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "head": _HEADER_TYPE,
        "status": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC output settings. Segment size and records per file bound the size of each archive."""

    min_revisit_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 16384
    records_per_file: int = 4096


DEFAULT_LAYOUT = ArchiveLayout()


def archived_pages(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    out_dir: PathLike | None = None,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the capture index."""
    folder = resolve_output_folder(spark, out_dir, "archives") / "warc"
    write_archives(read_table(spark, data_dir, "pages"), folder, layout)
    return build_capture_index(read_archives(spark, folder))


def write_archives(
    pages: DataFrame,
    folder: PathLike,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files. ``folder`` must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response and the others as revisits. Every row produces a record. Exact duplicates
    of the response row are also responses, and other ties are broken by record id. Null HTML becomes
    an empty payload, a null URL becomes ``about:blank``, and null ids sort first. Other columns are
    ignored, and empty input produces an empty archive.
    """
    tune_session(pages.sparkSession)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = (
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
        .selectExpr("*", "sha1(payload) AS digest")
        .selectExpr("*", "md5(to_json(struct(page_id, url, digest))) AS id")
    )
    originals = (
        captures.where(f"length(payload) >= {layout.min_revisit_bytes:d}")
        .groupBy("digest")
        .agg(*exprs("max(struct(page_id, id)).id AS original", "count(*) AS copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def serialize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "payload"):
            members = (
                member
                for row in batch.to_pylist()
                for member in _serialize_capture(row, warc_date, layout)
            )
            yield pa.record_batch(
                {"line": pa.array(map(_member_to_line, members), pa.binary())}
            )

    folder = Location(pages.sparkSession, folder)
    with staged(originals) as originals:
        with_originals = captures.join(
            broadcast_if_small(originals, originals.count()), "digest", "left"
        )
        # Spark's built-in writer supports every file system and commits only one attempt per task.
        writer = (
            with_originals.mapInArrow(serialize_batches, "line binary")
            .selectExpr("string(line)")
            .write
        )
        writer.option("maxRecordsPerFile", layout.records_per_file)
        writer.text(folder.path, compression="none", lineSep="\0")
    for name in folder.children():
        if name.endswith(".txt"):
            archive = folder / f"{name.removesuffix('.txt')}.warc.gz"
            if not folder.file_system.rename(
                (folder / name).hadoop_path, archive.hadoop_path
            ):
                raise OSError(f"{folder / name} could not be named as an archive")


def read_archives(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read each logical record and its ``payload`` from the plain or gzipped archives at ``path``.

    A record's segments may be spread across files, out of order or duplicated. Only segments are
    shuffled. Invalid records are kept with a null payload and a ``status`` of ``damaged record``,
    ``missing segment``, ``wrong total length``, ``broken framing`` or ``wrong digest`` instead of
    ``ok``. Revisit records have no payload. A task loads a whole file into memory, so each file must
    be under 2 GB.
    """
    tune_session(spark)
    files = spark.read.format("binaryFile").load(Location(spark, path).path)
    unsegmented = _read_physical_records(files, segmented=False).selectExpr(
        "archive",
        "head",
        "IF(block IS NULL, 'damaged record', 'ok') AS status",
        "array(block) AS blocks",
    )
    status_sql = f"""CASE
        WHEN head IS NULL OR total_length IS NULL
            OR segments.number <> sequence(1L, size(segments)) THEN 'missing segment'
        WHEN {total("transform(segments.block, block -> length(block))")} <> total_length
            THEN 'wrong total length'
        ELSE 'ok'
    END AS status"""
    reassembled = (
        _read_physical_records(files, segmented=True)
        .groupBy("origin")
        .agg(
            *exprs(
                "min_by(archive, number) AS archive",
                "max(head) AS head",
                "count(head) AS copies",
                "max(total_length) AS total_length",
                "sort_array(collect_set(struct(number, block))) AS segments",
            )
        )
        .selectExpr("archive", "head", status_sql, "segments.block AS blocks", "copies")
    )
    logical_records = unsegmented.withColumn("copies", F.lit(1)).union(reassembled)
    return (
        logical_records.mapInArrow(_decode_captures, from_arrow_schema(_CAPTURE_SCHEMA))
        .select("archive", "head.*", "status", "payload_digest", "payload")
        .drop("is_http")
    )


def build_capture_index(captures: DataFrame) -> DataFrame:
    """Return each record's payload size and digest, resolving revisits to their responses.

    A revisit whose response is not in ``captures`` gets the status ``missing response``.
    """
    index = materialize(
        captures.withColumn("payload", F.length("payload").cast("long"))
    )
    responses = (
        index.where("record_type = 'response' AND status = 'ok'")
        .groupBy(F.col("record_id").alias("source"))
        .agg(F.expr("max(struct(page_id, payload, payload_digest)) AS response"))
    )
    # Responses use their own id as the join key. Null keys would skew them all into one partition.
    index = index.withColumn("source", F.coalesce("refers_to_record", "record_id"))
    return join_aggregate(index, responses, "source").selectExpr(
        "page_id",
        "coalesce(payload, response.payload) AS payload_bytes",
        "coalesce(payload_digest, response.payload_digest) AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "IF(record_type = 'revisit' AND response IS NULL, 'missing response', status) AS status",
    )


def _serialize_capture(
    capture: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a revisit record, or a response record followed by any continuation records."""
    record_id = UUID(capture["id"], version=3)
    uri = _INVALID_URI_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", capture["url"] or "about:blank"
    )
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": uri}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Payload-Digest": _format_digest(capture["digest"]),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["original"] not in (None, capture["id"]):
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{UUID(capture['original'], version=3).urn}>"
        yield record(fields, build_http_response(None, layout.chunk_bytes))
        return

    block = build_http_response(capture["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    yield record(
        {**fields, "WARC-Segment-Number": 1 if len(block) > size else None},
        block[:size],
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid3(record_id, str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield record(continuation_fields, block[start : start + size])


def _member_to_line(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the writer restores as the line separator.

    A member ends with the most significant byte of its uncompressed length. That byte is nonzero at
    16 MiB and above, so an empty member is appended to supply the zero.
    """
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _read_physical_records(files: DataFrame, segmented: bool) -> DataFrame:
    """Read segment records if ``segmented`` is true, otherwise all other physical records."""

    def parse_records(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for fields, block in iter_records(content.as_py()):
                    origin_id = fields.get("warc-segment-origin-id") or fields.get(
                        "warc-record-id"
                    )
                    segment_number = _parse_int_field(fields, "warc-segment-number")
                    if segmented == (None not in (origin_id, segment_number, block)):
                        header = (
                            None
                            if segmented and segment_number != 1
                            else _parse_header(fields)
                        )
                        total_length = _parse_int_field(
                            fields, "warc-segment-total-length"
                        )
                        yield archive, header, origin_id, segment_number, total_length, block

    return files.select("path", "content").mapInArrow(
        lambda batches: _batch_rows(parse_records(batches), _PHYSICAL_RECORD_SCHEMA),
        from_arrow_schema(_PHYSICAL_RECORD_SCHEMA),
    )


def _parse_header(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int_field(fields, "page-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "declared_digest": fields.get("warc-payload-digest"),
        "refers_to_record": fields.get("warc-refers-to"),
        "is_http": fields.get("content-type", "")
        .lower()
        .startswith("application/http"),
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    is_bigint = re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
    return int(value) if is_bigint else None


def _decode_captures(batches: Batches) -> Batches:
    def iter_captures() -> Iterator[tuple]:
        for batch in batches:
            rows = zip(*batch.drop_columns("blocks").to_pydict().values())
            for (archive, header, status, copies), blocks in zip(rows, batch["blocks"]):
                content = (
                    _decode_content(header, blocks.as_py())
                    if status == "ok"
                    else (status, None, None)
                )
                for _ in range(max(copies, 1)):
                    yield archive, header, *content

    return _batch_rows(iter_captures(), _CAPTURE_SCHEMA)


def _decode_content(
    header: dict, blocks: list[bytes]
) -> tuple[str, str | None, bytes | None]:
    """Decode and validate a complete record block, returning its status, digest and payload."""
    if header["record_type"] == "revisit":
        return "ok", None, None
    block = b"".join(blocks)
    if (payload := extract_http_payload(block) if header["is_http"] else block) is None:
        return "broken framing", None, None
    digest = hashlib.sha1(payload).hexdigest()
    declared_digest = (header["declared_digest"] or "").lower()
    digest_encodings = _format_digest(digest).lower(), f"sha1:{digest}"
    if declared_digest.startswith("sha1:") and declared_digest not in digest_encodings:
        return "wrong digest", None, None
    return "ok", digest, payload


def _format_digest(hex_digest: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(hex_digest)).decode()}"


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into size-bounded batches, estimating each row's size from its last value."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += 512 + len(row[-1] or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield rows_to_batch(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield rows_to_batch(buffered_rows, schema)
