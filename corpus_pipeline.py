"""From raw documents to token sequences in training order.

STAGES lists the steps in order.  Each takes (spark, docs, folder) and works on all documents that the step before it
kept; all but the last return the columns of docs.  `run` stores what each step returns as Parquet and reads it again for
the next one.  Ids may be null or repeat, further columns may have any name, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm import contamination, language, mixing, similar, training_order
from shredkit.llm.tables import free_name, numbered, read, written


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; those without a letter, or with no language likelier than not, go."""
    found, sure = free_name(docs, "found"), free_name(docs, "sure")
    identified = language.identify(docs, language.train(docs), language=found, probability=sure)
    return identified.where((F.col(found) != language.UNKNOWN) & (F.col(sure) >= 0.5)).select(*docs.columns)


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without the rows that `find` names, given their texts; rows go by number, not by doc_id."""
    rows, row = numbered(docs)
    found = find(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(found, row, "left_anti").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies: the first row.  Documents without a word all stay."""
    return _without(docs, lambda texts: similar.similarity_classes(texts).where("doc_id <> class_id"))


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _without(docs, lambda texts: contamination.leaks(texts, read(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; rows that repeat a doc_id are taken together."""
    return mixing.mix(docs)


def order_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences in training order."""
    return training_order.materialised(docs)


STAGES = [
    ("language", keep_identified),
    ("near copies", keep_one_of_similar),
    ("benchmark", drop_leaked),
    ("mixing", mix_sources),
    ("training order", order_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder; returns what the last one gives."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
