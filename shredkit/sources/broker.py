"""Broker records: the Kafka envelope as a batch table, a file stream or a Kafka stream.

All three give the same columns (key, value, topic, partition, offset,
timestamp, timestampType), so every job downstream is source-agnostic.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Broker records stored as Parquet in the envelope layout."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder of envelope Parquet files.

    Files written by :func:`shredkit.sinks.files.stage_records` hold a bounded number of
    records each, so a number of files per trigger caps a micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_options(servers: str, topics: list[str] | str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                  fail_on_data_loss: bool = True, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka stream: several topics read as one, a start position, a batch cap and read tasks."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka stream in the envelope layout (needs the Kafka connector on the class path)."""
    df = spark.readStream.format("kafka").options(**options).load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


Positions = dict[str, dict[int, int]]


def committed_positions(committed: DataFrame) -> Positions:
    """The next offset of each topic and partition, from a table with one row for each (topic, partition, next_offset)."""
    positions: Positions = {}
    for r in committed.select("topic", "partition", "next_offset").where("next_offset IS NOT NULL").distinct().collect():
        positions.setdefault(r.topic, {})[r.partition] = r.next_offset
    return positions


def starting_offsets_json(positions: Positions, partitions: dict[str, int] | None = None) -> str:
    """Kafka's ``startingOffsets`` for a stream that goes on at the given positions.

    Kafka wants every partition named.  ``partitions`` tells how many each topic has; those without a position start at
    their first record.
    """
    start = {t: {p: -2 for p in range(n)} for t, n in (partitions or {}).items()}
    for topic, own in positions.items():
        start.setdefault(topic, {}).update(own)
    return json.dumps({t: {str(p): o for p, o in sorted(own.items())} for t, own in sorted(start.items())})


def from_positions(records: DataFrame, positions: Positions) -> DataFrame:
    """Stored or streamed records from the given positions on; partitions without a position are read from the start."""
    rows = [(t, p, o) for t, own in positions.items() for p, o in own.items()]
    start = records.sparkSession.createDataFrame(rows, "topic string, partition int, _start long")
    placed = records.join(F.broadcast(start), ["topic", "partition"], "left")  # one row per partition
    return placed.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).select(*records.columns)
