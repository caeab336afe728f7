"""Exact copies by progressive refinement: same length, then same beginning, then same digest of the whole text.

Each step looks only at texts that the step before left undecided.  What a step hands to the next is a set of marks:
the hashes, taken modulo a fixed number, of the keys that more than one row has.  A set of marks has a size limit
by construction, so it can be broadcast, and no text is ever shuffled.  Keys that happen to share a mark cost a
digest that wasn't needed, never a wrong result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm.tables import mark, read, written

BEGINNING = 200


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """Marks of the keys that more than one row has; so few rows that they can be broadcast."""
    return (rows.groupBy(*key).count().where("count > 1")
            .select(mark(*map(F.col, key)).alias("mark"), F.lit(True).alias("undecided")).distinct())


def exact_copies(documents: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and digest.

    Texts are equal if they are the same after lower-casing A-Z; null counts as empty.  Of equal texts the row with
    the largest doc_id stays; null ids come last.  Rows that repeat an id and its text share their decision.
    `digest` (SHA-256, binary) is null where the text was told apart before its digest was needed, unless
    `digest_all`.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).alias("size"))
    same_size = _shared(rows, "size")
    begun = (rows.withColumn("mark", mark(F.col("size"))).join(F.broadcast(same_size), "mark")
             .select("size", F.xxhash64(lower_ascii(F.substring("text", 1, BEGINNING))).alias("start")))
    same_start = _shared(begun, "size", "start")
    start = F.xxhash64(lower_ascii(F.substring("text", 1, BEGINNING)))
    digest = F.unhex(F.sha2(lower_ascii(F.col("text")).cast("binary"), 256))
    digested = written(
        rows.withColumn("mark", mark(F.col("size"), start)).join(F.broadcast(same_start), "mark", "left")
        .select("doc_id", F.coalesce("undecided", F.lit(False)).alias("undecided"),
                (digest if digest_all else F.when(F.col("undecided"), digest)).alias("digest")), "text-digests")
    # Stored, so that the join below shuffles both sides anew and can split a text with very many copies.
    groups = written(digested.where("undecided").groupBy("digest")
                     .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"),
                     "text-groups")
    single = digested.withColumn("keep_id", F.col("doc_id")).withColumn("group_size", F.lit(1).cast("long"))
    compared = (digested.where("undecided").join(groups, "digest", "left")
                .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
                .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long"))))
    return (single.where("not undecided").unionByName(compared)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def documents_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each document's text stays, with the digest of every text."""
    found = exact_copies(read(spark, folder, "documents"), digest_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: The same result by one grouping of whole texts.
COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
      FROM documents)
WINDOW same AS (PARTITION BY plain)
"""
