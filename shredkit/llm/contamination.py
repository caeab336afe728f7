"""Benchmark decontamination by greedy string tiling.

A benchmark item counts as leaked into a document if enough of its words lie in passages that both share.  Tiling
marks the longest shared passage first, then the longest one among the words still unmarked, and so on, so an item whose
sentences were put in another order is found as well as a verbatim one.

Seeds, the runs of SEED words of all items, are broadcast.  A rolling Karp-Rabin hash over the words of each document
finds them; only where an item's seed occurs are the two tiled against each other.  Items go out in blocks of a fixed
size, each of which takes one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm import grams
from shredkit.llm.tables import read

SEED = 5
_SIEVE_BITS = 22
_BASE = 0x9E3779B97F4A7C15


def _runs(words: np.ndarray, taken: np.ndarray) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """A function that gives begin and Karp-Rabin hash of every run of n words of which none is taken."""
    power = np.cumprod(np.full(len(words), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power, dtype=np.uint64)])
    before = np.concatenate([[0], np.cumsum(taken)])

    def of(n: int) -> tuple[np.ndarray, np.ndarray]:
        begin = np.flatnonzero(before[n:] == before[:-n])
        return begin, (total[begin + n] - total[begin]) * inverse[begin]

    return of


def _longest(item, text, least: int, most: int) -> int:
    """Words in the longest run that both have, if between `least` and `most`, else 0."""
    def shared(n: int) -> bool:
        return bool(np.isin(text(n)[1], item(n)[1]).any())

    if most < least or not shared(least):
        return 0
    if shared(most):
        return most
    while most - least > 1:  # a shared run holds shared runs of every smaller length
        middle = (least + most) // 2
        least, most = (middle, most) if shared(middle) else (least, middle)
    return least


def covered(item: np.ndarray, text: np.ndarray) -> float:
    """Share of the item's words (given as hashes) that greedy string tiling with the text marks.

    Of matches of equal length, those that begin first in the item, then in the text, are marked first.  Time and memory
    grow with the length of the text, however often it repeats itself.
    """
    if not len(item):
        return 0.0
    item_taken, text_taken = np.zeros(len(item), bool), np.zeros(len(text), bool)
    size = min(len(item), len(text)) + 1
    while True:
        own, other = _runs(item, item_taken), _runs(text, text_taken)
        size = _longest(own, other, SEED, size - 1)
        if not size:
            return float(item_taken.mean())
        begins, hashes = own(size)
        places, found = other(size)
        common = np.isin(found, hashes)
        places, found = places[common], found[common]
        order = np.argsort(found, kind="stable")
        places, found = places[order], found[order]
        first, last = np.searchsorted(found, hashes, "left"), np.searchsorted(found, hashes, "right")
        after: dict[int, int] = {}  # places of equal runs are used up from the front
        for a, start, end in zip(begins.tolist(), first.tolist(), last.tolist()):
            if item_taken[a] or item_taken[a + size - 1]:
                continue
            at = after.get(start, start)
            while at < end and (text_taken[places[at]] or text_taken[places[at] + size - 1]):
                at += 1
            after[start] = at
            if at < end:
                item_taken[a:a + size] = text_taken[places[at]:places[at] + size] = True


def _around(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The words of the seeds that begin at the given places, with a word that no item has between separate passages."""
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, seeds, 1)
    np.add.at(inside, seeds + SEED, -1)
    inside = np.cumsum(inside[:-1]) > 0
    return np.where(inside, words, np.uint64(0))[inside | np.append(inside[1:], False)]


class _Items:
    """A block of benchmark items with its seeds in order, and a sieve that most other seeds fail."""

    def __init__(self, rows: list):
        self.names = [r.item_id for r in rows]
        self.words, self.bounds = grams.plain_words(pa.array([r.text for r in rows], pa.string()))
        seeds = [grams.rolling(self.words[a:b], SEED) for a, b in zip(self.bounds, self.bounds[1:])]
        item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        seeds = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item = seeds[order], item[order]
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.seeds >> np.uint64(64 - _SIEVE_BITS)] = True

    def leaks(self, words: np.ndarray, seeds: np.ndarray, least: float) -> list[tuple[str, float]]:
        """Items that the text covers, given its seeds that pass the sieve and the words of those."""
        first, last = np.searchsorted(self.seeds, seeds, "left"), np.searchsorted(self.seeds, seeds, "right")
        items = {int(i) for a, b in set(zip(first.tolist(), last.tolist())) for i in self.item[a:b]}
        shares = ((i, covered(self.words[self.bounds[i]:self.bounds[i + 1]], words)) for i in sorted(items))
        return [(str(self.names[i]), share) for i, share in shares if share >= least]


def _scan(batches: Iterator[pa.RecordBatch], items: _Items, least: float) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in grams.slices(batch)):
        words, bounds = grams.plain_words(batch.column("text"))
        seeds = grams.rolling(words, SEED)
        passed = np.flatnonzero(items.sieve[seeds >> np.uint64(64 - _SIEVE_BITS)])
        row = np.searchsorted(bounds, passed, "right") - 1
        passed, row = passed[passed + SEED <= bounds[row + 1]], row[passed + SEED <= bounds[row + 1]]
        found = [(int(r), leak) for r in np.unique(row)
                 for at in [passed[row == r]]
                 for leak in items.leaks(_around(words[bounds[r]:bounds[r + 1]], at - bounds[r]), seeds[at], least)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array([r for r, _ in found], pa.int64())),
             pa.array([name for _, (name, _) in found], pa.string()), pa.array([s for _, (_, s) in found], pa.float64())],
            ["doc_id", "item", "covered"])


def leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.6, at_once: int = 16 << 20) -> DataFrame:
    """One row per document and leaked item: doc_id, item (its id as text) and covered (share of its words, 0 to 1).

    Words are compared in lower case without punctuation.  Items of fewer than SEED words, and null or empty texts on
    either side, never match.  Rows that repeat a document or an item repeat its matches.  `at_once`: bytes of
    benchmark text that one pass over the documents takes.
    """
    spark = documents.sparkSession
    benchmark = benchmark.where(F.col("text").isNotNull()).select("item_id", F.lower("text").alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // at_once + 1
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", F.lower("text").alias("text"))
    schema = documents.select("doc_id", F.lit("").alias("item"), F.lit(0.0).alias("covered")).schema
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(_Items(rows))
        part = texts.mapInArrow(lambda batches, shared=shared: _scan(batches, shared.value, least), schema)
        found = part if found is None else found.unionByName(part)
    return found


def documents_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items and the largest share covered."""
    found = leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return (found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items"), F.max("covered").alias("covered"))
            .withColumn("contaminated", F.lit(True)))
