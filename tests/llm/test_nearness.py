"""Fingerprints, hard negatives and ranked search against brute force, with odd rows among the others."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import frame, odd_rows, words

from shredkit.llm import fingerprints, grams, quality
from shredkit.llm.negatives import hard_negatives
from shredkit.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def shingles(text):
    found = TERM.findall((text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_fingerprints_estimate_what_texts_share(spark):
    book = words(1, 6000).split()
    texts = [" ".join(book), " ".join(book[2000:3000]), " ".join(book[:3000] + words(2, 3000).split()), words(3, 2000), None, "", "A, b!"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn(
        "found", fingerprints.fingerprint(F.col("text")))
    a, b = F.col("a.found"), F.col("b.found")
    found = rows.alias("a").crossJoin(rows.alias("b")).select(
        F.col("a.i"), F.col("b.i").alias("j"), fingerprints.likeness(a, b).alias("like"), fingerprints.containment(a, b).alias("within"))
    for i, j, like, within in found.collect():
        own, other = shingles(texts[i]), shingles(texts[j])
        assert like == pytest.approx(len(own & other) / len(own | other) if own | other else 1, abs=0.05)
        assert (within is None) if not own else within == pytest.approx(len(own & other) / len(own), abs=0.08)


def test_fingerprints_of_odd_rows_and_merging(spark):
    docs = frame(spark, odd_rows()).withColumn("found", fingerprints.fingerprint(F.col("text")))
    for text, found in docs.select("text", "found").collect():
        assert found == sorted(set(found)) and bool(found) == bool(shingles(text))
        assert len(found) <= max(1, len(shingles(text)))
    parts = spark.createDataFrame([(words(i, 50), words(i + 1, 9)) for i in range(9)], "a string, b string")
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    same = fingerprints.merged(a, b) == fingerprints.merged(fingerprints.merged(a, b), a)
    assert parts.where(same & (fingerprints.likeness(a, a) == 1)).count() == 9
    short = fingerprints.as_text(fingerprints.fingerprint(F.col("a")))
    assert all(len(r[0]) % 8 == 0 and r[0] for r in parts.select(short).collect())


def negatives_by_pairs(rows, positives, negatives):
    found = set()
    dot = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    for i, vector, label in rows:
        if i % 5:
            continue
        near = sorted((-dot(vector, v), j, other) for j, v, other in rows if j != i)
        for positive, j, _ in [r for r in near if r[2] == label][:positives]:
            below = [r for r in near if r[2] != label and 50 * -positive <= 100 * -r[0] <= 95 * -positive][:negatives]
            found |= {(i, j, place + 1, k, -positive, -score) for place, (score, k, _) in enumerate(below)}
    return found


@pytest.mark.parametrize("size", [2, 24])
def test_hard_negatives(spark, monkeypatch, size):
    r = random.Random(size)
    rows = [(i, [round(r.gauss(0, 1), 1) for _ in range(size)], r.choice("aaab")) for i in range(700)]
    rows += [(i, list(rows[i - 700][1]), r.choice("ab")) for i in range(700, 760)]  # the same vectors again, so that scores tie
    odd = [(None, [1.0] * size, "a"), (901, None, "a"), (902, [1.0] * size, None), (903, [1.0, None], "a"),
           (904, [float("nan")] * size, "b"), (905, [float("inf")] * size, "b"), (0, rows[0][1], rows[0][2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string").withColumn("id", F.lit("x"))
    expected = negatives_by_pairs(rows, 4, 2)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, positives=4, negatives=2)
    assert expected and {tuple(x) for x in found.collect()} == expected and found.count() == len(expected)
    monkeypatch.setattr("shredkit.llm.negatives.ANCHOR_BYTES", 60 * 8 * size)  # several blocks of anchors
    assert {tuple(x) for x in hard_negatives(table, F.col("vec_id") % 5 == 0, positives=4, negatives=2).collect()} == expected
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def ranked_by_pairs(docs, queries, limit):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = [(i, Counter(TERM.findall((t or "").translate(lower)))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    found = []
    for item, text in queries:
        scores = []
        for i, c in counted:
            longer = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for _, o in counted) + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * longer)) for t in TERM.findall(text.translate(lower)))
            scores.append((-score, i is None, i))
        found += [(item, place + 1, i, -score) for place, (score, _, i) in enumerate(sorted(scores)[:limit]) if score < 0]
    return Counter(found)


@pytest.mark.parametrize("at_once", [1 << 20, 60])
def test_search(spark, at_once):
    r = random.Random(5)
    vocabulary = words(9, 60).split()
    docs = [(i, " ".join(r.choices(vocabulary, k=r.randint(1, 60)))) for i in range(100, 300)]
    docs += [(i + 300, t.upper()) for i, t in docs[:40]] + [(i, t) for i, t, _, _ in odd_rows()]
    queries = [(i, " ".join(r.choices(vocabulary, k=12))) for i in range(6)] + [(7, "é́ " + vocabulary[0] * 2)]
    table = spark.createDataFrame(queries + [(8, None), (9, ""), (10, "?")], "item_id long, text string").withColumn("rank", F.lit(1))
    found = search(frame(spark, [(i, t, None, None) for i, t in docs]), table, limit=7, at_once=at_once)
    assert Counter(tuple(x) for x in found.collect()) == ranked_by_pairs(docs, queries, 7)


def test_search_empty_tables(spark):
    docs = frame(spark, [])
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(docs, queries).count() == search(frame(spark, odd_rows()), queries.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(spark):
    import numpy as np
    import pyarrow as pa

    text = words(4, 90_000)
    assert len(text) > 2 * grams.BLOCK
    hashes, bounds = grams.plain_words(pa.array([text, "x"]))
    each, _ = grams.plain_words(pa.array(text.split()))
    assert bounds.tolist() == [0, 90_000, 90_001] and np.array_equal(hashes[:-1], each)


def test_quality_of_a_folder_with_few_bad_documents(spark, tmp_path):
    rows = [(i, words(i, 30) if i % 12 else words(i, 30).upper() + " !!! $$$") for i in range(240)]
    frame(spark, [(i, t, "aa", "s") for i, t in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 12 > 0), 0) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = quality.documents_quality(spark, str(tmp_path)).collect()
    assert len(found) == 240 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    bad, good = ([r.score for r in found if r.held_out and bool(r.doc_id % 12) == kind] for kind in (False, True))
    assert bad and max(bad) < min(good)
