"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a target number of words.  Whole epochs of the source come first.  For the rest, each document draws
an exponential key whose rate is its quality weight; documents are taken in the order of their keys until the rest is
used up, so better documents are likelier to be in.

Neither step sorts a source in one task.  Keys are spread over a fixed number of steps; sizes are summed per source
and step, and only the step in which the target is reached is ordered document by document.  What comes out is one
row per source that says where to stop, and each document compares its own key with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shredkit.llm.tables import free_name, read, written

STEPS = 4096
#: No document is taken more often than this.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and \\t \\n \\v \\f \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of letters in the text's visible characters, 0.05 at least."""
    visible = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.greatest(F.coalesce(letters / F.nullif(visible, F.lit(0)), F.lit(0.0)), F.lit(0.05))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add `target` to rows of source and source_size.

    By code point, null last, sources weigh 1, 2, 3, 1, 2, 3 and so on, and share the sum of all sizes by weight.  No
    target is above MOST_EPOCHS times its source's size.  With sources in the order in which they reach that limit,
    the first one that stays below it tells the share that a weight of 1 gets; all after it get the same.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("place", place).withColumn("weight", (F.col("place") - 1) % 3 + 1)
            .withColumn("limit", F.lit(float(MOST_EPOCHS)) * F.col("source_size"))
            .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("share", F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(
                F.col("limit") / F.col("weight"), "place", "share"))).over(everything)["share"])
            .withColumn("target", F.least("limit", F.coalesce(F.col("share") * F.col("weight"), F.col("limit"))))
            .drop("place", "weight", "limit", "share"))


def _draw(documents: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, size, and the document's key with the step that it falls into."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / letter_share(F.col("text"))
    return (documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
            .withColumn("step", F.floor((1 - F.exp(-F.col("key"))) * STEPS).cast("int")))


def shares(documents: DataFrame, seed: int = 11) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and copies (how often the mix takes it).

    Null and empty texts have size 0.  Rows that repeat a doc_id have the same key and are taken together.  After the
    last whole document that fits, the one whose size comes nearest to what is still missing is taken too.
    """
    drawn = written(_draw(documents, seed), "mixing-keys")
    sources = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = (sources.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("int"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    sources = written(sources, "mixing-targets")
    key_order = F.struct("key", "doc_id")

    # The step in which the rest is used up, with what the steps before it hold.
    steps = (drawn.groupBy("source", "step").agg(F.sum("size").alias("words"))
             .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("step"))))
    stop = (steps.join(_renamed(sources, "of"), F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("upto") > F.col("rest"))
            .groupBy("source").agg(F.min(F.struct("step", F.col("upto") - F.col("words"), "rest")).alias("at"))
            .select(F.col("source").alias("of"), F.col("at.step").alias("last_step"), F.col("at.col2").alias("before"), F.col("at.rest").alias("rest")))

    # Within that step, the last document that fits.
    prefix = Window.partitionBy("source").orderBy("key", "doc_id")
    within = (drawn.join(stop, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("last_step")))
              .withColumn("upto", F.col("before") + F.sum("size").over(prefix)))
    fits = F.col("upto") <= F.col("rest")
    last = (within.groupBy("source")
            .agg(F.max(F.when(fits, key_order)).alias("last"), F.first("last_step").alias("last_step"),
                 (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("before"))).alias("missing"))
            .withColumnRenamed("source", "of"))
    last = written(last, "mixing-stops")

    # Of the documents after it, the one that fills the gap best.
    taken = (F.col("step") < F.col("last_step")) | (
        (F.col("step") == F.col("last_step")) & F.coalesce(key_order <= F.col("last"), F.lit(False)))
    off = F.abs(F.col("size") - F.col("missing"))
    filler = (drawn.join(last, F.col("source").eqNullSafe(F.col("of")))
              .where(~taken & (off < F.col("missing"))).groupBy("source")
              .agg(F.min(F.struct(off, "key", "doc_id")).alias("best"))
              .select(F.col("source").alias("by"), F.col("best.doc_id").alias("filler")))
    stops = (sources.withColumnRenamed("source", "of").join(_renamed(last, "at"), F.col("of").eqNullSafe(F.col("at")), "left")
             .join(filler, F.col("of").eqNullSafe(F.col("by")), "left")
             .select("of", "source_size", "target", "epochs", "last", "last_step", "filler"))
    stops = written(stops, "mixing-stops")  # a stored table's size is known, so Spark broadcasts it only if it is small
    extra = F.coalesce(taken, F.lit(False)) | F.coalesce(F.col("doc_id") == F.col("filler"), F.lit(False))
    return (drawn.join(stops, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("epochs") + extra.cast("int")).alias("copies")))


def _renamed(frame: DataFrame, name: str) -> DataFrame:
    return frame.withColumnRenamed(frame.columns[0], name)


def mix(documents: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed corpus: every document as often as `shares` takes it, with its own columns; row order is free."""
    own, times = free_name(documents, "id"), free_name(documents, "copies")
    copies = (shares(documents, seed).select(F.col("doc_id").alias(own), F.col("copies").alias(times)).dropDuplicates([own])
              .where(F.col(times) > 0))
    return (documents.join(copies, documents["doc_id"].eqNullSafe(copies[own]))
            .withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*documents.columns))


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return (shares(read(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))
