"""Reading the corpus tables, cutting lineage, and the folds and bounded samples that classifiers learn from."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredkit.operators.checkpoints import checkpoint_root

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of a job, below the folder that all executors share."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes made inside leave no shuffle files behind: what they stored is read instead, so these would only fill disks."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def written(frame: DataFrame, job: str) -> DataFrame:
    """The frame, stored once as a Parquet table in the shared folder, so that later reads neither recompute it nor
    depend on the executors that made it."""
    path = new_folder(frame.sparkSession, job)
    with shuffles_dropped(frame.sparkSession):
        frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as no column of the frame needs."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the column that numbers their rows.

    That is doc_id if it holds a different whole number in each row; else the documents are stored with a new column.
    """
    rows, ids = documents.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids and isinstance(documents.schema["doc_id"].dataType, (T.LongType, T.IntegerType)):
        return documents, "doc_id"
    row = free_name(documents, "row")
    return written(documents.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """All rows if there are at most `limit`, else about `limit` of them, chosen by a hash of `key`.

    The choice is the same in every run and needs no sort, so no task ever holds the sample as a whole.
    """
    share = min(1.0, limit / max(1, rows.count()))
    if share == 1.0:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))


def sampled_by(rows: DataFrame, group: str, totals: DataFrame, key: str, limit: int) -> DataFrame:
    """Up to about `limit` rows of each group, chosen by a hash of `key`; `totals`: each group's number of rows, `total`."""
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    share = F.lit(float(limit)) / F.col("total")
    return rows.join(F.broadcast(totals), group).where(place < share * (1 << 30)).drop("total")


def mark(*key: Column) -> Column:
    """A key's hash, taken modulo a fixed number, so that a set of marks is small enough to broadcast."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 19)).cast("int")


def may_match(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key is in `wanted` (a stored table with that column), and a few others.

    Used before a join, it keeps most rows that find no partner from being shuffled.
    """
    marks = wanted.select(mark(F.col(key)).alias("_mark")).distinct()
    return rows.withColumn("_mark", mark(F.col(key))).join(F.broadcast(marks), "_mark", "left_semi").drop("_mark")


def first_ranked(rows: DataFrame, group: list[str], order: list[Column], spread: str, limit: int) -> DataFrame:
    """The first `limit` rows of each group in the given order, with their place from 1 as `rank`.

    Groups are first cut down in parts, told apart by a hash of the column `spread`, so that no task gets all rows of one.
    """
    parts = Window.partitionBy(*group, F.pmod(F.xxhash64(spread), F.lit(64))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= limit).drop("rank")
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= limit)


def label_weights(labelled: DataFrame) -> dict[int, float]:
    """How many rows have label 0 and label 1; a row with a `weight` counts as that many."""
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    found = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.sum(weight).alias("total")).collect()
    return {0: 0.0, 1: 0.0} | {int(r.label): float(r.total) for r in found}


def represented(totals: dict[int, float], sampled: dict[int, float]) -> Column:
    """How many rows of its label each sampled row stands for."""
    share = {label: totals[label] / max(1.0, sampled[label]) for label in (0, 1)}
    return F.when(F.col("label") == 1, F.lit(share[1])).otherwise(F.lit(share[0]))


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """The documents of about `limit` labels (doc_id, label) of each value, stored once, for a classifier to learn from.

    Labels are chosen before the documents are read, so only the chosen texts are moved.  Column `weight` tells how many
    labels of its value each row stands for, so that the classes keep their true shares.
    """
    chosen = [bounded_sample(labels.where(F.col("label") == label), "doc_id", limit) for label in (0, 1)]
    chosen = written(chosen[0].unionByName(chosen[1]), "chosen-labels")
    chosen = chosen.withColumn("weight", represented(label_weights(labels), label_weights(chosen)))
    return written(may_match(documents.select("doc_id", "text"), "doc_id", chosen).join(chosen, "doc_id"), "labelled-sample")
