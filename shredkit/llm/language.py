"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of byte n-grams per language are summed on the executors from a bounded sample of labelled texts.  The driver
turns them into a matrix of log-probabilities (languages x slots, fixed size) and broadcasts it.  Whole texts are
scored a block at a time: each n-gram looks up its log-probability and the values are summed per text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm import grams
from shredkit.llm.tables import fold, read, sampled_by, written

ORDERS = (2, 3, 4)
BITS = 14
UNKNOWN = "und"
#: ASCII capitals count as small letters; all else stays.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Tasks that count n-grams; each sends one row per language to the driver, of a limited size.
_COUNTING_TASKS = 12
#: Texts of each language that are learned from, at most about.
SAMPLE = 1500


@dataclass
class LanguageModel:
    """Names of the languages, log prior of each, and log-probabilities by n-gram order, language and slot."""

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        language = np.array(batch.column("lang").to_pylist(), object)
        for data, bounds, rows in grams.blocks(batch.column("text")):
            data = _FOLDED[data]
            for k, n in enumerate(ORDERS):
                slot = grams.byte_grams(data, n, BITS)
                first, last = grams.gram_ranges(bounds, n, len(slot))
                for row, a, b in zip(rows, first, last):
                    name = language[row]
                    if name not in counts:
                        counts[name] = np.zeros((len(ORDERS), 1 << BITS), np.int64)
                    counts[name][k] += np.bincount(slot[a:b], minlength=1 << BITS)
    names = sorted(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([zlib.compress(counts[x].tobytes(), 1) for x in names], pa.binary())],
        ["lang", "counts"])


def train(labelled: DataFrame, limit: int = SAMPLE) -> LanguageModel:
    """Learn from the columns doc_id, text and lang; rows without text or language are ignored.

    Up to about `limit` rows of each language are used, so rare languages are learned too.  How frequent a language is
    comes from all rows.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    totals = written(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("total")), "languages")
    found = (sampled_by(rows, "lang", totals, "doc_id", limit).select("text", "lang").repartition(_COUNTING_TASKS)
             .mapInArrow(_count_grams, "lang string, counts binary").collect())
    languages = sorted({r.lang for r in found})
    counts = np.zeros((len(ORDERS), len(languages), 1 << BITS))
    total = {r.lang: r.total for r in totals.collect()}
    texts = np.array([total[name] for name in languages], float)
    for r in found:
        at = languages.index(r.lang)
        counts[:, at] += np.frombuffer(zlib.decompress(r.counts), np.int64).reshape(len(ORDERS), -1)
    smoothed = counts + 0.1
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())),
                         np.log(smoothed / smoothed.sum(2, keepdims=True)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             probability: str = "score") -> DataFrame:
    """Add the predicted language and its probability (0 to 1) to every row, in columns of the given names.

    Null texts and texts without any letter give `und` with probability 0; so does every text if the model knows no
    language.  Columns of those names that are already there are replaced.
    """
    documents = documents.drop(language, probability)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = batch.column(text)
            total = np.zeros((len(m.languages), len(texts)))
            for data, bounds, rows in grams.blocks(texts):
                data = _FOLDED[data]
                for k, n in enumerate(ORDERS):
                    slot = grams.byte_grams(data, n, BITS)
                    first, last = grams.gram_ranges(bounds, n, len(slot))
                    for at in range(len(m.languages)):
                        total[at, rows] += grams.range_sums(m.log_probability[k, at][slot], first, last)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if m.languages:
                # N-grams that overlap tell the same thing several times; the sum over orders counts once.
                total = total / len(ORDERS) + m.prior[:, None]
                best = total.argmax(0)
                sure = 1 / np.exp(total - total.max(0)).sum(0)
                names = np.array(m.languages, object)[best]
            else:
                names, sure, known = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), known & False
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.where(known, names, UNKNOWN), pa.string()),
                 pa.array(np.where(known, sure, 0.0))], [*batch.schema.names, language, probability])

    schema = documents.select("*", F.lit("").alias(language), F.lit(0.0).alias(probability)).schema
    return documents.mapInArrow(score, schema)


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train(documents.where(~held_out))
    return (identify(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
