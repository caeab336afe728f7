"""Removing lines that many documents share, in a way that later documents extend and deletions undo.

The truth is a table of reference counts: how many documents hold each line.  From it come cuckoo filters, one per
shard of the keys, of the lines that enough documents hold.  The documents are scanned with the filters alone.  Lines
that a filter takes for shared ones by mistake are found beforehand, by asking it for every other line of the count
table, and are kept with it, so for counted documents the scan is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm import cuckoo
from shredkit.llm.tables import read, written

SPACE = b" \t\n\x0b\x0c\r"
#: Keys per shard, about; a shard is filled in one task.
SHARD_KEYS = 400_000
_FILTERS = "shard int, places binary, mistaken binary"


def line_key(line: bytes) -> bytes:
    """128-bit hash of a line without white space at its ends and with A-Z in lower case; empty for an empty one."""
    line = line.strip(SPACE).lower()  # of bytes, lower() changes A-Z only
    return xxhash.xxh3_128_digest(line) if line else b""


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys: list[bytes] = []
        for text in batch.column("text").cast(pa.large_binary()):
            if text.is_valid:
                keys += {line_key(line) for line in text.as_py().split(b"\n")} - {b""}
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], ["key"])


def line_counts(documents: DataFrame) -> DataFrame:
    """One row per line key: key and documents (number of rows whose text holds the line)."""
    return (documents.select("text").mapInArrow(_count_lines, "key binary")
            .groupBy("key").agg(F.count(F.lit(1)).alias("documents")))


def changed_counts(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The counts after documents came or went; lines that no document holds any more are gone."""
    for documents, sign in ((added, 1), (removed, -1)):
        if documents is not None:
            counts = counts.unionByName(line_counts(documents).withColumn("documents", sign * F.col("documents")))
    return counts.groupBy("key").agg(F.sum("documents").alias("documents")).where("documents > 0")


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def shard_filters(counts: DataFrame, min_documents: int, shards: int | None = None) -> DataFrame:
    """One row per shard: the filter of the lines that at least `min_documents` documents hold, and its mistakes."""
    shards = shards or max(1, counts.count() // SHARD_KEYS)

    def fill(rows: pa.Table) -> pa.Table:
        keys = _keys(rows.column("key"))
        shared = rows.column("documents").to_numpy() >= min_documents
        table = cuckoo.build(keys[shared])
        others = keys[~shared]
        return pa.table({"shard": pa.array([rows.column("shard")[0].as_py()], pa.int32()), "places": [table.tobytes()],
                         "mistaken": [others[cuckoo.holds(table, others)].tobytes()]})

    return counts.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(fill, _FILTERS)


def _shard(shards: int):
    """The shard of a key: its last four bytes, modulo the number of shards."""
    return (F.conv(F.hex(F.substring("key", 13, 4)), 16, 10).cast("long") % shards).cast("int")


def changed_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_documents: int, shards: int) -> DataFrame:
    """The filters after the counts changed: lines that became shared are put in, those that no longer are come out.

    `shards` is the number that the filters were made with.
    """
    counts = (before.select("key", F.col("documents").alias("was"), F.lit(0).cast("long").alias("now"))
              .unionByName(after.select("key", F.lit(0).cast("long").alias("was"), F.col("documents").alias("now")))
              .groupBy("key").agg(F.sum("was").alias("was"), F.sum("now").alias("now")).withColumn("shard", _shard(shards)))

    def change(old: pa.Table, rows: pa.Table) -> pa.Table:
        keys = _keys(rows.column("key"))
        was, now = (rows.column(c).to_numpy() >= min_documents for c in ("was", "now"))
        shard = (rows if len(rows) else old).column("shard")[0].as_py()
        if len(old):
            table = np.frombuffer(old.column("places")[0].as_py(), np.uint32).reshape(-1, cuckoo.PLACES).copy()
            cuckoo.remove(table, keys[was & ~now])
            if not cuckoo.insert(table, keys[now & ~was]):
                table = cuckoo.build(keys[now])
        else:
            table = cuckoo.build(keys[now])
        others = keys[~now]
        return pa.table({"shard": pa.array([shard], pa.int32()), "places": [table.tobytes()],
                         "mistaken": [others[cuckoo.holds(table, others)].tobytes()]})

    return filters.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(change, _FILTERS)


class _Filters:
    """Some shards' filters, side by side in one table."""

    def __init__(self, rows: list, shards: int):
        tables = [np.frombuffer(r.places, np.uint32).reshape(-1, cuckoo.PLACES) for r in rows]
        self.shards, self.table = shards, np.concatenate(tables)
        self.base, self.mask = np.full(shards, -1), np.zeros(shards, np.int64)
        at = [r.shard for r in rows]
        self.base[at] = np.cumsum([0] + [len(t) for t in tables[:-1]])
        self.mask[at] = [len(t) - 1 for t in tables]
        self.mistaken = {r.mistaken[i:i + 16] for r in rows for i in range(0, len(r.mistaken), 16)}

    def holds(self, keys: list[bytes]) -> np.ndarray:
        """Whether each key (not empty) is of a shared line of these shards."""
        joined = b"".join(keys)
        numbers = np.frombuffer(joined, np.uint64).reshape(-1, 2)
        shard = np.frombuffer(joined, ">u4").reshape(-1, 4)[:, 3].astype(np.int64) % self.shards
        own = np.flatnonzero(self.base[shard] >= 0)
        found = np.zeros(len(keys), bool)
        found[own] = cuckoo.holds(self.table, numbers[own], self.base[shard[own]], self.mask[shard[own]])
        for i in np.flatnonzero(found) if self.mistaken else ():
            found[i] = keys[i] not in self.mistaken
        return found


def _without_lines(filters: _Filters, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text").cast(pa.large_binary()).to_pylist()
    split = [(text or b"").split(b"\n") for text in texts]
    keys = [line_key(line) for lines in split for line in lines]
    at = [i for i, key in enumerate(keys) if key]
    shared = np.zeros(len(keys), bool)
    if at:
        shared[at] = filters.holds([keys[i] for i in at])
    start = np.cumsum([0] + [len(lines) for lines in split])
    dropped = np.diff(np.concatenate([[0], np.cumsum(shared)])[start])
    for row in np.flatnonzero(dropped):
        own = shared[start[row]:start[row + 1]]
        texts[row] = b"\n".join(line for line, gone in zip(split[row], own) if not gone)
    columns = dict(zip(batch.schema.names, batch.columns))
    columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
    columns["n_dropped"] = pa.array(batch.column("n_dropped").to_numpy() + dropped, pa.int64())
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def drop_lines(documents: DataFrame, filters: DataFrame, shards: int, at_once: int = 64 << 20) -> DataFrame:
    """The documents without their shared lines, with n_lines (before) and n_dropped.

    Null stays null and counts as one empty line, as an empty text does; empty lines are never dropped, and a text that
    loses all its lines is empty.  Filters are broadcast, at most about `at_once` bytes of them in one pass; further
    ones take further passes over the documents.  Columns named n_lines and n_dropped are replaced.
    """
    spark = documents.sparkSession
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)).cast("long") + 1
    rest = documents.drop("n_lines", "n_dropped").withColumn("n_lines", n_lines).withColumn("n_dropped", F.lit(0).cast("long"))
    sizes = filters.select("shard", (F.length("places") + F.length("mistaken")).alias("size")).orderBy("shard").collect()
    passes, size = [[]], 0
    for row in sizes:
        if passes[-1] and size + row.size > at_once:
            passes.append([])
            size = 0
        passes[-1].append(row.shard)
        size += row.size
    for number, own in enumerate(passes):
        if not own:
            continue
        shared = spark.sparkContext.broadcast(_Filters(filters.where(F.col("shard").isin(own)).collect(), shards))
        rest = rest.mapInArrow(lambda batches, shared=shared: (_without_lines(shared.value, b) for b in batches), rest.schema)
        if number < len(passes) - 1:
            rest = written(rest, "lines-dropped")
    return rest


def documents_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once the lines that ten or more documents hold are gone."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    counts = written(line_counts(documents), "line-counts")
    shards = max(1, counts.count() // SHARD_KEYS)
    filters = written(shard_filters(counts, 10, shards), "line-filters")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_lines(documents, filters, shards).select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


#: The same result by grouping the lines themselves.
LINES_SQL = """
WITH lines AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                      generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i FROM documents),
keyed AS (SELECT doc_id, i, line,
                 translate(regexp_replace(line, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g'),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (shared.key IS NOT NULL) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""
