"""Load-test feeds drawn from a corpus of XML messages, and their publication to broker topics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.operators.ranking import rank_within

#: A producer sends up to this many messages, or bytes, at once.
BATCH_RECORDS = 2_000
BATCH_BYTES = 1_000_000
DEFAULT_TOPICS = ("parcel-load-a", "parcel-load-b", "parcel-load-c")


def indexed_corpus(texts: DataFrame) -> DataFrame:
    """Distinct corpus texts numbered 1..m in a fixed order, without a single-task window."""
    distinct = texts.select("value").where(F.col("value").isNotNull()).distinct()
    keyed = distinct.select(F.lit(0).alias("_all"), F.xxhash64("value").alias("_h"), "value")
    return rank_within(keyed, ["_all"], [F.col("_h"), F.col("value")], name="idx", dealt_by=1).select("idx", "value")


def _guid(seed: int, row_id) -> F.Column:
    """A GUID-shaped text; the second and last groups carry the row number, so every row's key is distinct."""
    number = F.lpad(F.hex(row_id), 16, "0")
    a = F.lpad(F.hex(F.xxhash64(F.lit(seed), row_id, F.lit("key-a"))), 16, "0")
    b = F.lpad(F.hex(F.xxhash64(F.lit(seed), row_id, F.lit("key-b"))), 16, "0")
    return F.lower(F.concat_ws("-", F.substring(a, 1, 8), F.substring(number, 1, 4),
                               F.concat(F.lit("4"), F.substring(a, 14, 3)),
                               F.concat(F.lit("8"), F.substring(b, 2, 3)), F.substring(number, 5, 12)))


def draw(spark: SparkSession, corpus: DataFrame, n: int = 100_000, topics: tuple[str, ...] = DEFAULT_TOPICS,
         seed: int = 7) -> DataFrame:
    """``n`` messages drawn uniformly with replacement, each with a fresh key and a uniform topic.

    Draws are hashes of (seed, row number), so a seed reproduces the feed
    and every task draws independently; the corpus is joined on the drawn index.
    """
    numbered = indexed_corpus(corpus)
    m = numbered.agg(F.max("idx").alias("m"))
    rows = spark.range(n).crossJoin(F.broadcast(m))
    picked = rows.select(
        "id",
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("value")), F.col("m")) + 1).alias("idx"),
        F.element_at(F.array(*[F.lit(t) for t in topics]),
                     (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("topic")), F.lit(len(topics))) + 1).cast("int")
                     ).alias("topic"),
    )
    return picked.join(numbered, "idx").select(_guid(seed, F.col("id")).alias("key"), "value", "topic")


def producer_batches(feed: DataFrame, max_records: int = BATCH_RECORDS, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """(key, value, topic) rows with the producer batch that each is sent in: columns task and batch.

    Every task fills the batches of one topic after the other, and closes one when the next message would take it over
    ``max_records`` messages or ``max_bytes`` bytes of keys and values.  A message that is longer than that is a batch of
    its own.  Nothing is shuffled or gathered; nulls count as no bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, records, size, last = TaskContext.get().partitionId(), 0, 0, 0, None
        for rows in batches:
            lengths = [pc.fill_null(pc.binary_length(rows.column(c)), 0).to_numpy(zero_copy_only=False) for c in ("key", "value")]
            total = np.concatenate([[0], np.cumsum(lengths[0].astype(np.int64) + lengths[1])])
            place, start = np.empty(len(rows), np.int64), 0
            for run_of_topic in pc.run_end_encode(rows.column("topic")).run_ends.to_pylist() if len(rows) else []:
                topic = rows.column("topic")[start].as_py()
                if records and topic != last:
                    number, records, size = number + 1, 0, 0
                last = topic
                while start < run_of_topic:
                    fits = int(np.searchsorted(total, total[start] + max_bytes - size, "right")) - 1
                    end = min(run_of_topic, start + max_records - records, fits)
                    if end <= start and records:
                        number, records, size = number + 1, 0, 0
                        continue
                    end = max(end, start + 1)
                    place[start:end] = number
                    records, size, start = records + end - start, size + int(total[end] - total[start]), end
            yield rows.append_column("task", pa.array(np.full(len(rows), task))).append_column("batch", pa.array(place))

    rows = feed.select("key", "value", "topic").sortWithinPartitions("topic")
    return rows.mapInArrow(run, rows.withColumns({"task": F.lit(0).cast("long"), "batch": F.lit(0).cast("long")}).schema)


def batch_sizes(sent: DataFrame) -> DataFrame:
    """Messages and bytes of every producer batch."""
    length = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return sent.groupBy("topic", "task", "batch").agg(F.count(F.lit(1)).alias("messages"), F.sum(length).alias("bytes"))


def publish_options(servers: str) -> dict[str, str]:
    """Producer settings: gzip, batches of up to 1,000,000 bytes, 50 ms linger."""
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.compression.type": "gzip",
        "kafka.batch.size": str(BATCH_BYTES),
        "kafka.linger.ms": "50",
    }


def publish(feed: DataFrame, servers: str) -> None:
    """Publish (key, value, topic) rows to their topics (needs the Kafka connector)."""
    feed.select("key", "value", "topic").write.format("kafka").options(**publish_options(servers)).save()
