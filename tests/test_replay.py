"""Load-test feeds are sent in bounded producer batches and measured while they are written."""

from pyspark.sql import functions as F

from shredkit.operators import replay
from shredkit.plans import admin, loads


def _batches(spark, rows, **limits):
    feed = spark.createDataFrame(rows, "key string, value string, topic string").coalesce(1)
    found = replay.batch_sizes(replay.producer_batches(feed, **limits)).orderBy("topic", "task", "batch").collect()
    return [(r.topic, r.messages, r.bytes) for r in found]


def test_batches_close_at_records_bytes_and_topics(spark):
    rows = [("k", "x" * 9, "a")] * 5 + [("k", "x" * 99, "b"), ("k", "x" * 9, "b"), (None, None, "b")]
    assert _batches(spark, rows, max_records=2, max_bytes=50) == [
        ("a", 2, 20), ("a", 2, 20), ("a", 1, 10), ("b", 1, 100), ("b", 2, 10)]
    assert _batches(spark, rows, max_records=100, max_bytes=30) == [
        ("a", 3, 30), ("a", 2, 20), ("b", 1, 100), ("b", 2, 10)]
    assert _batches(spark, []) == []


def test_batches_go_on_across_arrow_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert _batches(spark, [("k", "v", "a")] * 10, max_records=4) == [("a", 4, 8), ("a", 4, 8), ("a", 2, 4)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_sent_feed_keeps_every_draw(spark, small):
    sent = admin.replay_load_generator(spark, small, n=5_000)
    assert sent.columns == ["key", "value", "topic"]
    assert sent.agg(F.count_distinct("key"), F.count(F.lit(1))).first() == (5_000, 5_000)
    batches = admin.replay_producer_batches(spark, small, n=5_000)
    total, most, size, rate = batches.agg(F.sum("messages"), F.max("messages"),
                                          F.max(F.when(F.col("messages") > 1, F.col("bytes"))), F.min("rate")).first()
    assert total == 5_000 and most <= replay.BATCH_RECORDS and size <= replay.BATCH_BYTES and rate > 0


def test_batch_metrics_count_every_record(spark, small):
    found = loads.batch_metrics(spark, small).collect()
    assert sum(r.rows for r in found) == spark.read.parquet(f"{small}/tracking_messages.parquet").count()
    assert all(0 < r.rows <= 5_000 and r.seconds > 0 and abs(r.rate * r.seconds - r.rows) < 1e-6 * r.rows for r in found)


def test_texts_stay_out_of_range_samples(spark, monkeypatch):
    frame, dealt = type(spark.range(1)), []
    deal = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, n, *by: dealt.append(df.select(*by).columns) or deal(df, n, *by))
    texts = spark.range(500).select(F.concat(F.lit("<a>"), F.col("id") % 300, F.lit("</a>")).alias("value"))
    found = [r.value for r in replay.indexed_corpus(texts).orderBy("idx").collect()]
    assert dealt == [["_all", "_h"]]
    assert found == [r.value for r in texts.distinct().orderBy(F.xxhash64("value")).collect()]
