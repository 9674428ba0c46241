"""PII detection and redaction. Each is a single expression over the text and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.llm.arrays import let, prefix_scan
from garimpo.llm.corpus import read_table
from garimpo.llm.pii.model import Detector, default_detector
from garimpo.llm.pii.patterns import (
    BASE_PATTERNS,
    CANDIDATE_PATTERNS,
    PII_KINDS,
    find_base_spans,
    kind_name,
    find_matches,
    placeholder,
    matches_to_spans,
)
from garimpo.sources.files import PathLike


def personal_data(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Detect PII and secrets in every document using the default detector."""
    return find_personal_data(
        read_table(spark, data_dir, "documents"), default_detector(spark)
    )


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Return the counts and digest of strict matches, plus all ``spans``, for each input row.

    Spans are formatted as ``kind:start:end`` with code point offsets, sorted by start and then
    kind, and joined by commas. All strict matches are kept, even if they overlap. A candidate
    scoring at or above its threshold is added unless another span already covers it; ``n_added``
    counts the added candidates.

    Null text is treated as empty, and long texts are not truncated. Rows are processed
    independently, so ids may be duplicated or null. Other columns are ignored, and empty input
    returns no rows.
    """
    count_exprs = [
        f"bigint(size(filter(base, span -> span.kind = {PII_KINDS.index(kind)}))) AS n_{kind}"
        for kind, *_ in BASE_PATTERNS
    ]
    spans_expr = _with_spans("named_struct('base', base, 'spans', spans)", detector)
    return documents.selectExpr("doc_id", f"inline(array({spans_expr}))").selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({_format_spans('base')}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_added",
    )


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows are kept. Null
    texts, texts without spans and all other columns are unchanged.
    """
    # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
    # The decoder consumes a leading byte-order mark, so prepend one to each slice.
    slice_template = "decode(concat(X'0000FEFF', substring(wide, 4 * {0} + 1, 4 * ({1} - {0}))), 'UTF-32')"
    segments = f"""transform(spans, (span, n) -> IF(
        span.start < done[n], '', {slice_template.format("done[n]", "span.start")} || {placeholder("span")}
    ))"""
    masked_expr = let(
        f"array_join({segments}, '') || {slice_template.format('done[size(spans)]', 'length(text)')}",
        wide="encode(text, 'UTF-32')",
        done=prefix_scan("concat(array(0), spans.end)", "greatest({}, {})"),
    )
    redacted_expr = _with_spans(f"IF(size(spans) = 0, text, {masked_expr})", detector)
    return documents.withColumn("text", F.expr(redacted_expr))


def _with_spans(body: str, detector: Detector) -> str:
    """Bind the ``text`` column's sorted span arrays, ``base`` and ``spans``, within ``body``."""
    accepted_matches = f"filter({find_matches('text', CANDIDATE_PATTERNS)}, offer -> {detector.accepts('offer')})"
    # This sort key places each span after any span that covers it.
    sort_key_template = "transform({}, span -> struct(span.start, -span.end AS reach, {} AS is_added, span))"
    return let(
        body,
        base=find_base_spans("text"),
        ranked=f"""sort_array(concat(
            {sort_key_template.format("base", "false")}, {sort_key_template.format(matches_to_spans(accepted_matches), "true")}
        ))""",
        covered=prefix_scan("concat(array(0), ranked.span.end)", "greatest({}, {})"),
        spans="""sort_array(
            filter(ranked, (one, n) -> NOT one.is_added OR one.span.end > covered[n]).span
        )""",
    )


def _format_spans(spans: str) -> str:
    formatted_span = f"concat_ws(':', {kind_name('span')}, span.start, span.end)"
    return f"array_join(transform({spans}, span -> {formatted_span}), ',')"
