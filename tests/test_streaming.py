"""Streaming jobs give the same rows as their batch counterparts, and replays add nothing."""

import os

import pytest
from pyspark.sql import functions as F

from shredkit.plans import inputs, loads, tables, views


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _same(a, b):
    b = b.select(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_occurrences_stream_equals_batch(spark, odd):
    _same(loads.event_occurrences_stream(spark, odd), views.event_occurrences(spark, odd))


def test_sender_hourly_stream_equals_batch(spark, odd):
    _same(loads.sender_hourly_counts_stream(spark, odd), views.sender_hourly_counts(spark, odd))


def test_resume_delivers_remaining_records_once(spark, odd):
    got = loads.resume_after_stop(spark, odd)
    starts = inputs.committed_offsets(spark, odd).select("topic", "partition", "next_offset").distinct()
    recs = inputs.records(spark, odd).join(starts, ["topic", "partition"], "left")
    want = recs.where("next_offset IS NULL OR offset >= next_offset").select("topic", "partition", "offset", F.col("value").cast("string").alias("value"),
                       F.xxhash64("value").alias("PK"))
    _same(got, want)


def test_status_code_stream_equals_batch(spark, odd):
    cols = ["CTE_ID", "ADDITIONAL_STATUS_CODE_TYPE", "ADDITIONAL_STATUS_CODE_VALUE"]
    _same(loads.backfill_load(spark, odd).select(*cols), tables.status_codes(spark, odd).select(*cols))


def test_five_table_load_counts(spark, odd):
    counts = {r.target_table: (r.rows, r.payloads) for r in loads.five_table_load(spark, odd).collect()}
    usable = tables.compact_event(spark, odd).count()
    assert set(counts) == {"CANONICAL_TRACK_EVENT", "PACKAGE_BATCH_CARD_ROUTING_INFORMATION", "MESSAGE_HEADER",
                           "IDENTIFIER", "DETAIL_SOURCE_INFORMATION"}
    assert all(rows == usable for rows, _ in counts.values())
