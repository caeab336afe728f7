"""Toxicity: a weighted lexicon, matched by Aho-Corasick in folded text and normalised by length.

Folding makes disguised spellings equal: letters of other scripts that look Latin, accents, and digits or signs used
as letters (`1d10t`).  A few general insults are built in; further word stems are learned from labelled documents.
Phrases in which an entry is harmless cancel its match.
"""

from __future__ import annotations

import math
import string
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm.tables import bounded_sample, fold, label_weights, labelled_sample, read, represented, written

#: General insults; those that learning finds too get the learned weight.
INSULTS = [
    "asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "filthy", "idiot", "imbecile", "loser",
    "moron", "pathetic", "retard", "scum", "stupid", "trash", "vermin", "worthless",
]
INSULT_WEIGHT = 3.0
#: Phrases in which an insult is an ordinary word.
HARMLESS = ["clown fish", "circus clown", "pond scum", "soap scum", "trash can", "trash bag", "trash bin", "filthy rich"]

#: Letters of other scripts, and what they look like.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһкмтвнαοερνικτυχ", "aeopcyxijsdhkmtbhaoepviktux"))
#: Signs used as letters.  l, i, 1 and | look alike, so all become i.
SIGNS = dict(zip("013457|l@$", "oieastiias"))
_STEM = range(4, 10)
#: Texts of each label that are learned from, at most about.
SAMPLE = 5000
#: Stems that are less sure than the surest one by more than this factor are taken for chance.
CHANCE = 50


def _folds() -> dict[int, str]:
    table = {ord(c): " " for c in string.punctuation + string.whitespace}
    for code in range(0xC0, 0x250):
        base = unicodedata.normalize("NFD", chr(code).lower())[0]
        if base.isascii():
            table[code] = SIGNS.get(base, base)
    for code in range(0xFF01, 0xFF5F):  # full-width forms of the printable ASCII characters
        plain = chr(code - 0xFEE0).lower()
        table[code] = SIGNS.get(plain, plain if plain.isalnum() else " ")
    table |= {ord(c): SIGNS.get(to, to) for c, to in HOMOGLYPHS.items()}
    return table | {ord(c): to for c, to in SIGNS.items()}


_FOLDS = _folds()


def folded(text: str) -> str:
    """The text in the form in which entries and texts are compared, with a space before its first word."""
    return " " + text.lower().translate(_FOLDS) + " "


@dataclass
class ToxicityModel:
    """Weights of word stems (in folded form, a space first), harmless phrases, and the curve from sum to score."""

    weights: dict[str, float]
    harmless: list[str]
    slope: float = 4.0
    offset: float = -2.0


def _automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in model.weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in model.harmless:
        found.add_word(folded(phrase).rstrip(), (len(folded(phrase).rstrip()), None))
    if len(found):
        found.make_automaton()
    return found


def _severity(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weights of all matches outside harmless phrases, over the square root of the length in words.

    Further copies of the same word count less and less, so one word said over and over doesn't decide alone.
    """
    if not text or not len(automaton):
        return 0.0
    line, matches, spared = folded(text), [], []
    for end, (size, weight) in automaton.iter(line):
        (spared if weight is None else matches).append((end - size + 1, end, weight))
    spared.sort(key=itemgetter(0))
    begins = [begin for begin, _, _ in spared]
    reach = list(accumulate((end for _, end, _ in spared), max))  # how far the phrases up to each one go
    words: Counter[tuple[str, float]] = Counter()
    for start, end, weight in matches:
        phrases = bisect_right(begins, start)
        if not phrases or reach[phrases - 1] < end:
            words[line[start:line.index(" ", end)], weight] += 1
    return sum(weight * math.sqrt(n) for (_, weight), n in words.items()) / math.sqrt(20 + len(text) / 6)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many different words with each stem the toxic and the other texts hold, each text counted by itself."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = set(folded(text).split())
            counts[label].update(" " + word[:n] for word in words for n in _STEM if len(word) >= n)
            counts[label][""] += len(words)
    stems = sorted(counts[1] | {"": 0})  # a stem that no toxic text holds can't become an entry
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([counts[1][s] for s in stems], pa.int64()),
                                      pa.array([counts[0][s] for s in stems], pa.int64())], ["stem", "toxic", "other"])


def train(labelled: DataFrame, limit: int = SAMPLE, entries: int = 500) -> ToxicityModel:
    """Learn from the columns doc_id, text and label (1: toxic, 0: not); other labels and null texts are ignored.

    Up to about `limit` rows of each label are used, and at most `entries` stems are learned, the
    surest first, down to 1/CHANCE of the surest one.  The curve is fitted to the
    shares that the labels have in all rows, each counted as often as its `weight` says if there is such a column.
    Without rows of both labels, the built-in lexicon and curve are used as they are.
    """
    model = ToxicityModel({folded(word).rstrip(): INSULT_WEIGHT for word in INSULTS}, HARMLESS)
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    labelled = labelled.where(F.col("text").isNotNull()).select("doc_id", "text", "label", weight.alias("weight"))
    classes = [bounded_sample(labelled.where(F.col("label") == label), "doc_id", limit) for label in (0, 1)]
    sample = classes[0].unionByName(classes[1])
    weight = represented(label_weights(labelled), label_weights(sample.drop("weight")))
    sample = sample.dropDuplicates(["text"]).withColumn("weight", weight)
    counts = written(sample.select("text", "label").mapInArrow(_stem_counts, "stem string, toxic long, other long")
                     .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "toxic-stems")
    words = counts.where("stem = ''").first()
    if not words or not words.toxic or not words.other:
        return model
    expected = F.greatest(F.col("other") * (words.toxic / words.other), F.lit(0.5))
    found = (counts.where((F.col("stem") != "") & (F.col("toxic") >= 3) & (F.col("toxic") > 3 * expected))
             .select("stem", F.log((F.col("toxic") + 0.5) / expected).alias("weight"),
                     (F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected).alias("sureness"))
             .where(F.col("sureness") > 6).orderBy(F.desc("sureness"), "stem").collect())
    learned: dict[str, float] = {}
    for row in found:  # of stems that extend one another, the surest stays; far less sure ones are chance
        if row.sureness < found[0].sureness / CHANCE or len(learned) == entries:
            break
        if not any(row.stem.startswith(x) or x.startswith(row.stem) for x in learned):
            learned[row.stem] = row.weight
    model.weights = {word: weight for word, weight in model.weights.items()
                     if not any(word.startswith(x) or x.startswith(word) for x in learned)}
    model.weights |= learned
    _fit_curve(model, sample)
    return model


def _fit_curve(model: ToxicityModel, sample: DataFrame) -> None:
    """Logistic regression of the label on the severity, by Newton's method; a row counts as often as its weight says."""
    rows = np.array(_with_severity(sample, model, "text").select("severity", "label", "weight").collect(), float)
    weight = rows[:, 2]
    x = np.column_stack([rows[:, 0], np.ones(len(rows))])
    at = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curvature = x.T @ (x * (weight * p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        at += np.linalg.solve(curvature, x.T @ (weight * (rows[:, 1] - p)) - 0.05 * at)
    if at[0] > 0:
        model.slope, model.offset = float(at[0]), float(at[1])


def _with_severity(documents: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            severity = [_severity(value.as_py(), automaton) for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(severity, pa.float64())],
                                             [*batch.schema.names, "severity"])

    return documents.mapInArrow(run, documents.withColumn("severity", F.lit(0.0)).schema)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add severity (0: no match) and score, the probability that the text is toxic (0 to 1), to every row.

    Null and empty texts have no match.  Columns of those names that are already there are replaced.
    """
    odds = F.lit(model.offset) + model.slope * F.col("severity")
    return (_with_severity(documents.drop("severity", "score"), model, text)
            .withColumn("score", 1 / (1 + F.exp(-odds))))


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = train(labelled_sample(documents, labels, SAMPLE))
    return (score(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                    "severity"))
