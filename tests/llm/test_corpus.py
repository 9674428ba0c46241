"""Tests for the session defaults applied by operators and for filtering rows by key."""

from __future__ import annotations

from collections import Counter

import pytest

from garimpo.llm.corpus import (
    select_keyed_texts,
    semi_join_keys,
    tune_session,
    anti_join_keys,
)
from garimpo.llm.html_content import extract_main_text
from garimpo.llm.quality import drop_low_quality
from garimpo.operators import keyed
from tests.llm.support import frame, get_executed_plan
from tests.support.compare import settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_operator_tunes_session_of_input_dataframe(spark):
    session = spark.newSession()
    drop_low_quality(frame(session, [], "doc_id long, text string, source string"))
    assert (
        session.conf.get(SKEW_JOIN_SETTING) == "true"
        and session.conf.get(BATCH_BYTES_SETTING) == "4m"
    )


def test_tune_session_disables_file_status_cache(spark):
    session = spark.newSession()
    tune_session(session)
    file_status_cache = (
        spark._jvm.org.apache.spark.sql.execution.datasources.FileStatusCache
    )
    assert (
        "NoopCache" in file_status_cache.getOrCreate(session._jsparkSession).toString()
    )


def test_operator_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    extract_main_text(frame(session, [], "page_id long, url string, html string"), {})
    assert (
        session.conf.get(SKEW_JOIN_SETTING) == "true"
        and session.conf.get(BATCH_BYTES_SETTING) == "32m"
    )


@pytest.mark.parametrize(("most_keys", "is_broadcast"), [(2, True), (1, False)])
def test_key_joins_return_same_rows_with_and_without_broadcast(
    spark, monkeypatch, most_keys, is_broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", most_keys)
    matched_rows = [(1, "a"), (None, None)]
    unmatched_rows = [(1, "b"), (2, "a"), (None, "a"), (3, None)]
    df = frame(spark, 2 * matched_rows + unmatched_rows, "doc_id long, text string")
    keys = select_keyed_texts(frame(spark, matched_rows, "doc_id long, text string"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = anti_join_keys(df, keys)
        assert ("BroadcastHashJoin" in get_executed_plan(unmatched_df)) == is_broadcast
        assert Counter(map(tuple, unmatched_df.collect())) == Counter(unmatched_rows)
        assert Counter(map(tuple, semi_join_keys(df, keys).collect())) == Counter(
            2 * matched_rows
        )
