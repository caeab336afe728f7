"""Quality classifier: supervised subword embeddings.

A document is the average of learned vectors, one for each of its hashed words, pairs of neighbouring words and
character n-grams; each kind of feature has the same share in it.  A softmax layer turns the average into class
probabilities.  Vectors and layer are trained in numpy
by stochastic gradient descent on a bounded, class-balanced sample of labelled documents.

Both steps are linear up to the softmax, so for scoring the vectors are multiplied with the layer once.  What is
broadcast is one number per slot, and a text's score is the mean of the numbers that its features look up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm import grams
from shredkit.llm.tables import bounded_sample, fold, label_weights, labelled_sample, read

ORDERS = (2, 3, 4)
BITS = 15
#: N-gram orders, then words, then word pairs; the last slot is in every text, so that an empty one has a score too.
SLOTS = (len(ORDERS) + 2 << BITS) + 1
KINDS = len(ORDERS) + 3
#: Texts of each label that are learned from, at most about.
SAMPLE = 1500
#: A row of a rare label moves the model at most this many times as far as one of two equal classes.
MOST_BALANCE = 3.0


@dataclass
class QualityModel:
    """Log-odds of label 1 that each slot adds to the average, and the log-odds of the classes themselves."""

    slot_odds: np.ndarray
    prior_odds: float


def _features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots of one kind of feature in a block, and the range that belongs to each text."""
    for k, n in enumerate(ORDERS):
        found = grams.byte_grams(data, n, BITS) + np.uint32(k << BITS)
        yield found, *grams.gram_ranges(bounds, n, len(found))
    hashes, before = grams.words(data, bounds)
    yield grams.slots(hashes, BITS) + np.uint32(len(ORDERS) << BITS), before[:-1], before[1:]
    # A pair is the difference of its words' hashes, so any word said twice in a row falls into the same slot.
    pairs = grams.slots(hashes[1:] - hashes[:-1], BITS) + np.uint32(len(ORDERS) + 1 << BITS)
    first = np.minimum(before[:-1], len(pairs))
    yield pairs, first, np.clip(before[1:] - 1, first, len(pairs))


def _text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: list[list[np.ndarray]] = [[np.array([SLOTS - 1], np.uint32)] for _ in range(batch.num_rows)]
        for data, bounds, rows in grams.blocks(batch.column("text")):
            for found, first, last in _features(data, bounds):
                for row, a, b in zip(rows, first, last):
                    parts[row].append(found[a:b])
        slots, weights = [], []
        for own in parts:
            slot, count = np.unique(np.concatenate(own), return_counts=True)
            kind = slot >> BITS
            slots.append(slot.astype(np.int32).tobytes())
            weights.append((count / np.bincount(kind, count)[kind] / KINDS).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").cast(pa.int32()), pa.array(slots, pa.binary()), pa.array(weights, pa.binary())],
            ["label", "slots", "weights"])


def train(labelled: DataFrame, limit: int = SAMPLE, size: int = 8, epochs: int = 5, rate: float = 0.3) -> QualityModel:
    """Learn from the columns doc_id, text and label (0 or 1); other labels are ignored, null texts count as empty.

    Up to about `limit` rows of each label are used; their features, not the texts, go to the driver.  The log-odds of
    the classes come from all rows, each counted as often as its `weight` says if there is such a column.  Without rows
    of both labels, every text gets the share of label 1 as its score.
    """
    classes = [labelled.where(F.col("label") == label) for label in (0, 1)]
    counted = label_weights(labelled)
    totals = [counted[0], counted[1]]
    prior = float(np.log((totals[1] + 0.5) / (totals[0] + 0.5)))
    slot_odds = np.zeros(SLOTS, np.float32)
    if not all(totals):
        return QualityModel(slot_odds, prior)
    sample = bounded_sample(classes[0], "doc_id", limit).unionByName(bounded_sample(classes[1], "doc_id", limit))
    rows = (sample.select("doc_id", "text", "label").repartition(12, "doc_id").select("text", "label")
            .mapInArrow(_text_features, "label int, slots binary, weights binary").collect())
    rows = sorted((r.slots, r.weights, r.label) for r in rows)  # the same order, and so the same model, in every run
    labels = np.array([r[2] for r in rows])
    balance = np.minimum(len(rows) / 2 / np.bincount(labels, minlength=2), MOST_BALANCE)
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / size, 1 / size, (SLOTS, size)).astype(np.float32)
    layer = np.zeros((size, 2), np.float32)
    for _ in range(epochs):
        for at in random.permutation(len(rows)):
            slot, weight = np.frombuffer(rows[at][0], np.int32), np.frombuffer(rows[at][1], np.float32)
            own = vectors[slot]
            mean = weight @ own
            logits = mean @ layer
            probability = np.exp(logits - logits.max())
            probability /= probability.sum()
            probability[labels[at]] -= 1
            error = rate * balance[labels[at]] * probability
            to_mean = layer @ error
            layer -= np.outer(mean, error)
            # Divided by its length, the step moves short and long documents alike.
            vectors[slot] = own - (weight / np.sqrt(weight @ weight))[:, None] * to_mean
    slot_odds = vectors @ (layer[:, 1] - layer[:, 0])
    if not np.isfinite(slot_odds).all():
        raise ArithmeticError("training diverged; lower the rate")
    return QualityModel(slot_odds, prior)


def score(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add `score`, the probability (0 to 1) of label 1, to every row; null and empty texts are scored as empty.

    A column of that name that is already there is replaced.
    """
    documents = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            total, count = np.zeros((KINDS, batch.num_rows)), np.zeros((KINDS, batch.num_rows))
            total[-1], count[-1] = m.slot_odds[-1], 1
            for data, bounds, rows in grams.blocks(batch.column(text)):
                for kind, (found, first, last) in enumerate(_features(data, bounds)):
                    total[kind, rows] += grams.range_sums(m.slot_odds[found], first, last)
                    count[kind, rows] += last - first
            odds = np.clip((total / np.maximum(count, 1)).sum(0) / KINDS + m.prior_odds, -700, 700)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))],
                                             [*batch.schema.names, "score"])

    return documents.mapInArrow(run, documents.withColumn("score", F.lit(0.0)).schema)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = train(labelled_sample(documents, labels, SAMPLE))
    return (score(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
