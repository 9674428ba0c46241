"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import (
    make_documents,
    frame,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_folder(spark, data_dir, texts):
    documents_df = frame(
        spark, [(doc_id, text, None, "a", None) for doc_id, text in texts], SCHEMA
    )
    with_conflicting_columns(documents_df, "kept", "spans", "length").write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = make_documents(spark, [generate_text(9, 30)]).toDF("item_id", "text")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return data_dir


def test_pipeline_applies_every_stage(spark, tmp_path, plain_ids):
    clean_rows = [
        (1, generate_text(1, 90)),
        (2, generate_text(2, 3000)),
        (None, generate_text(3, 90)),
    ]
    dropped_rows = [
        (1, generate_text(1, 90)),
        (3, generate_text(1, 88)),
        (4, None),
        (5, "short"),
        (6, f"{generate_text(4, 50)} {generate_text(9, 30)}"),
    ]
    pii_text = f"{generate_text(5, 40)} ana@mail.example"
    data_dir = write_data_folder(
        spark, tmp_path, [*clean_rows, *dropped_rows, (7, pii_text)]
    )

    pieces_df = corpus_pipeline.run(spark, data_dir)
    expected = [*clean_rows, (7, pii_text.replace("ana@mail.example", "[EMAIL]"))]
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in expected
    }


def test_redaction_changes_only_the_text_and_its_length(spark, tmp_path):
    unchanged_rows = [
        (1, "plain", "en", "a", 5),
        (2, "uncounted", None, None, None),
        (3, None, "en", "a", 7),
    ]
    documents_df = frame(
        spark, [*unchanged_rows, (4, "to ana@mail.example", "en", "a", 19)], SCHEMA
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, documents_df, tmp_path)
    assert redacted_df.dtypes == documents_df.dtypes
    assert sorted(redacted_df.collect()) == [
        *unchanged_rows,
        (4, "to [EMAIL]", "en", "a", 10),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
