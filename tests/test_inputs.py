"""Records are dealt out evenly for the parse, however their files are laid out."""

from __future__ import annotations

from pyspark.sql import functions as F

from shredkit.plans.inputs import spread_for_parse
from shredkit.plans.loads import staged_feed
from shredkit.sinks.files import stage_records
from shredkit.sources.broker import read_records
from shredkit.streaming.driver import run_to_end, start


def feed(spark, rows: int, value):
    return spark.range(0, rows, 1, 1).select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("2024-01-01").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"))


def test_one_row_group_in_many_splits_is_spread(spark, tmp_path):
    path = str(tmp_path / "feed")
    feed(spark, 4_000, F.repeat(F.sha2(F.col("id").cast("string"), 512), 2)).write.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, str(300_000 // (2 * cores)))
        records = read_records(spark, path)
        assert records.rdd.getNumPartitions() >= cores
        rows = spread_for_parse(records).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in rows) == 4_000
    assert max(r["count"] for r in rows) < 2 * 4_000 / cores


def test_staged_file_can_be_read_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "inbox")
    value = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(150)), lambda i: F.sha2(F.concat_ws("-", "id", i), 512)), "")
    stage_records(feed(spark, 2_000, value), path, 2_000)
    records = read_records(spark, path)
    assert len(records.inputFiles()) == 1
    held = records.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 1 and max(r["count"] for r in held) < 1_500


def test_staged_batches_are_full_and_even(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    feed(spark, 1_000 * cores, F.col("id").cast("string")).repartition(2 * cores).write.parquet(str(tmp_path / "tracking_messages.parquet"))
    batches = []

    def handle(batch, _batch_id):
        batches.append([r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect()])

    run_to_end(start(staged_feed(spark, str(tmp_path), str(tmp_path / "run"), 600 * cores), handle, str(tmp_path / "progress")))
    assert sum(map(sum, batches)) == 1_000 * cores
    assert len(batches) == 2 and max(map(sum, batches)) <= 600 * cores
    assert max(map(max, batches)) <= 600
