"""Ranked lexical search: the documents that score highest for each of many queries.

What a term adds to a document's score, its impact, depends on how often the document has it and on the document's length.
A document's sketch holds the largest impact among all terms that fall into the same slot.  One matrix product of sketches
with the queries' weights then bounds the scores of many documents for many queries at once.  For each query, documents are
scored exactly in falling order of their bounds, until the bound is below the last score that still ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredkit.llm import grams
from shredkit.llm.tables import first_ranked, read, written

SLOTS = 1024
#: Documents whose bounds are computed together, and bytes of query text that one pass over the documents takes.
_TOGETHER, QUERY_BYTES = 1024, 1 << 20


class _Queries:
    """A block of queries: their distinct terms, and each query's terms with repeats."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        words, bounds = grams.plain_words(texts, lower=True)
        self.terms, at = np.unique(words, return_inverse=True)
        self.each = [np.unique(at[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]


def _counted(batches: Iterator[pa.RecordBatch], queries: _Queries) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which terms of the queries it has how often."""
    terms = queries.terms
    for batch in (part for batch in batches for part in grams.slices(batch)):
        words, bounds = grams.plain_words(batch.column("text"), lower=True)
        at = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
        hits = np.flatnonzero(terms[at] == words) if len(terms) else np.empty(0, np.int64)
        row = np.searchsorted(bounds, hits, "right") - 1
        keys, times = np.unique(row * len(terms) + at[hits], return_counts=True)
        cuts = np.searchsorted(keys, np.arange(len(batch) + 1) * len(terms)).astype(np.int32)
        keys %= max(1, len(terms))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.astype(np.int32))),
             pa.ListArray.from_arrays(pa.array(cuts), pa.array(times.astype(np.int32)))], ["doc_id", "size", "terms", "times"])


def _holding(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """How many documents of a task have each term."""
    total = np.zeros(terms, np.int64)
    for batch in batches:
        total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "documents"])


class _Ranker:
    """Exact scores and their bounds, given the number of documents and of terms, and each term's number of documents."""

    def __init__(self, queries: _Queries, documents: int, words: int, holding: np.ndarray):
        self.ids, self.n_terms, self.documents, self.words = queries.ids, len(queries.terms), documents, words
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        self.slot = grams.slots(queries.terms, SLOTS.bit_length() - 1).astype(np.int64)
        self.each = [(terms, weight[terms] * times) for terms, times in queries.each]
        self.by_slot = np.zeros((SLOTS, len(self.each)))
        for query, (terms, weights) in enumerate(self.each):
            np.add.at(self.by_slot[:, query], self.slot[terms], weights)

    def impacts(self, sizes: np.ndarray, times: np.ndarray, row: np.ndarray) -> np.ndarray:
        longer = np.array([25 + 75 * int(n) * self.documents // self.words for n in sizes], np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * longer[row])

    def exact(self, query: int, rows: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        terms, weights = self.each[query]
        wanted = rows[:, None] * self.n_terms + terms[None, :]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return (np.where(keys[at] == wanted, impacts[at], 0) * weights[None, :]).sum(1)


def _ranked(batches: Iterator[pa.RecordBatch], ranker: _Ranker, limit: int) -> Iterator[pa.RecordBatch]:
    """Per block of documents, those that can be among the first of a query; later blocks need to match earlier ones."""
    tops = np.zeros((len(ranker.each), limit), np.int64)  # the best scores so far, rising
    for batch in (whole.slice(at, _TOGETHER) for whole in batches for at in range(0, len(whole), _TOGETHER)):
        ids, terms = batch.column("doc_id"), batch.column("terms")
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(terms).to_numpy())
        term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        if not len(row):
            continue
        impacts, keys = ranker.impacts(batch.column("size").to_numpy(), times, row), row * ranker.n_terms + term
        sketches = np.zeros(len(batch) * SLOTS)
        np.maximum.at(sketches, row * SLOTS + ranker.slot[term], impacts.astype(float))
        bounds = sketches.reshape(-1, SLOTS) @ ranker.by_slot
        places = np.empty(len(batch), np.int64)
        places[pc.sort_indices(ids).to_numpy()] = np.arange(len(batch))
        found = []
        for query in np.flatnonzero(bounds.max(0) >= np.maximum(tops[:, 0], 1)):
            bound, top = bounds[:, query], tops[query]
            waiting = np.flatnonzero(bound >= max(top[0], 1))
            waiting = waiting[np.argsort(-bound[waiting], kind="stable")]
            rows, scores, at, step = [], [], 0, limit
            while at < len(waiting) and bound[waiting[at]] >= top[0]:
                rows.append(waiting[at:at + step])
                scores.append(ranker.exact(query, rows[-1], keys, impacts))
                top = np.sort(np.concatenate([top, scores[-1]]))[-limit:]
                at, step = at + step, step * 2
            rows, scores = np.concatenate(rows), np.concatenate(scores)
            best = np.flatnonzero((scores >= top[0]) & (scores > 0))
            best = best[np.lexsort((places[rows[best]], -scores[best]))[:limit]]
            tops[query] = top
            found.append((query, rows[best], scores[best]))
        if found:
            query = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ranker.ids.take(pa.array(query)), ids.take(pa.array(np.concatenate([f[1] for f in found]))),
                 pa.array(np.concatenate([f[2] for f in found]))], ["item_id", "doc_id", "score"])


def search(documents: DataFrame, queries: DataFrame, limit: int = 10, at_once: int = QUERY_BYTES) -> DataFrame:
    """The `limit` documents (doc_id, text) that score highest for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII, with A-Z in lower case.  A score adds up what
    the query's terms weigh, repeats included: rare terms weigh more, repeats within a document add less and less, and long
    documents count for less.  Only scores above 0 rank; equal ones go by ascending doc_id, null ids last.

    Null and empty texts have no terms and never rank.  Rows that repeat a document rank side by side.  Of queries that
    repeat an id, the first text in order counts; queries without an id are one such query.  `at_once`: bytes of query text
    that one pass over the documents takes.
    """
    spark = documents.sparkSession
    queries = written(queries.where(F.col("text").isNotNull()).groupBy("item_id").agg(F.min("text").alias("text")), "queries")
    blocks = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // at_once + 1
    documents, out = documents.select("doc_id", "text"), None
    schema = documents.select("doc_id", F.lit(0).cast("long").alias("size"), F.array(F.lit(0)).alias("terms"),
                              F.array(F.lit(0)).alias("times")).schema
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts, ids = (own.column(c).combine_chunks() for c in ("text", "item_id"))
        own = _Queries(ids, texts)
        shared = spark.sparkContext.broadcast(own)
        counts = written(documents.mapInArrow(lambda batches, shared=shared: _counted(batches, shared.value), schema), "terms")
        total = counts.where("size > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("words")).first()
        holding, n = np.zeros(len(own.terms), np.int64), len(own.terms)
        for r in (counts.select("terms").mapInArrow(lambda batches, n=n: _holding(batches, n), "term int, documents long")
                  .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
            holding[r.term] = r.documents
        ranker = spark.sparkContext.broadcast(_Ranker(own, total.documents, total.words or 1, holding))
        result = T.StructType([queries.schema["item_id"], documents.schema["doc_id"], T.StructField("score", T.LongType())])
        part = counts.mapInArrow(lambda batches, ranker=ranker: _ranked(batches, ranker.value, limit), result)
        out = part if out is None else out.unionByName(part)
    return (first_ranked(out, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], "doc_id", limit)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come nearest to each benchmark item."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
