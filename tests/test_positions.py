"""Received and lost offsets against brute force, and views kept by streams that get their records in any order."""

import json
import os
import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from shredkit.plans import loads, views
from shredkit.sources.broker import committed_positions, from_positions, starting_offsets_json
from shredkit.streaming.merged import MergedTable

START = datetime(2026, 5, 4)
SCHEMA = "topic string, partition int, offset long, timestamp timestamp"


def rows_at(offsets, partition=0):
    return [("t", partition, o, START + timedelta(seconds=o % 1000)) for o in offsets]


def missing(held, start=None):
    """Runs of missing offsets, found one by one."""
    held = sorted(set(held) | ({start - 1} if start is not None and start < min(held) else set()))
    return [(a + 1, b - 1) for a, b in zip(held, held[1:]) if b > a + 1]


def test_merged_table_keeps_few_parts(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), most=3)
    for batch in range(10):
        table.add(spark.range(batch + 1).select(F.col("id").alias("k"), F.lit(1).alias("n")), batch)
        assert {r.k: r.n for r in table.after().collect()} == {k: batch + 1 - k for k in range(batch + 1)}
        assert len(table._parts(batch)) <= 4
    assert {r.k: r.n for r in table.after(4).collect()} == {k: 5 - k for k in range(5)}


def test_start_positions_serve_broker_and_stored_feed(spark):
    committed = spark.createDataFrame([("a", 0, 5), ("a", 0, 5), ("b", 2, 0), ("b", 1, None)], "topic string, partition int, next_offset long")
    start = committed_positions(committed)
    assert start == {"a": {0: 5}, "b": {2: 0}}
    assert json.loads(starting_offsets_json(start, {"a": 2, "b": 1})) == {"a": {"0": 5, "1": -2}, "b": {"0": -2, "2": 0}}
    records = spark.createDataFrame([(t, p, o) for t in "ab" for p in (0, 1) for o in (4, 5, 6)], "topic string, partition int, offset long")
    left = {tuple(r) for r in records.collect()} - {("a", 0, 4)}
    assert {tuple(r) for r in from_positions(records, start).collect()} == left
    assert from_positions(records, {}).count() == 12
