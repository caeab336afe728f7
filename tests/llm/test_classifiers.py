"""Language, quality and toxicity: held-out accuracy, and defined results for odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import frame, odd_rows, words

from shredkit.llm import language, quality, toxicity
from shredkit.llm.tables import fold, labelled_sample


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_language_held_out(spark):
    rows = [(i, words(i, 30, kind), kind, "s") for i in range(120) for kind in ["aa" if i % 2 else "bb"]]
    docs = frame(spark, rows)
    model = language.train(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language.identify(docs.where(fold(F.col("doc_id"), 4) == 2), model).collect()
    assert found and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)


def test_language_learns_rare_languages(spark):
    docs = frame(spark, [(i, words(i, 12, kind), kind, "s") for i in range(1200) for kind in ["aa" if i % 400 else "bb"]])
    model = language.train(docs, 30)
    assert model.languages == ["aa", "bb"]
    assert np.exp(model.prior) == pytest.approx([1197 / 1200, 3 / 1200])
    assert language.identify(docs, model).where("lang <> lang_pred").count() == 0


def test_language_odd_rows(spark):
    docs = frame(spark, odd_rows())
    found = language.identify(docs, language.train(docs))
    rows = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert found.columns == [c for c in docs.columns if c != "score"] + ["lang_pred", "score"]
    assert rows[1] == rows[2] == rows[3] == rows[7] == ("und", 0.0)
    assert rows[5][0] == "aa" and rows[9][0] in ("aa", "bb")
    empty = docs.limit(0)
    assert language.identify(empty, language.train(empty)).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}


def test_quality_held_out(spark):
    def spoilt(i):
        text = words(i, 40)
        return [text.upper() + "!!", " | ".join(text.split()), " ".join(w for w in text.split()[:8] for _ in range(9))][i % 3]

    rows = [(i, words(i, 40) if i % 4 else spoilt(i), int(i % 4 > 0)) for i in range(480)]
    docs = labelled(spark, rows)
    model = quality.train(docs.where(fold(F.col("doc_id"), 5) != 0))
    found = quality.score(docs.where(fold(F.col("doc_id"), 5) == 0), model).collect()
    assert sum((r.score >= 0.3) == bool(r.label) for r in found) >= 0.95 * len(found)


def test_quality_prior_does_not_depend_on_the_sample(spark):
    docs = labelled(spark, [(i, words(i, 20), int(i % 10 > 0)) for i in range(600)])
    sample = labelled_sample(docs.drop("label"), docs.drop("text"), 40)
    assert sample.count() < 150
    assert quality.train(sample, epochs=1).prior_odds == pytest.approx(quality.train(docs, 40, epochs=1).prior_odds)
    assert quality.train(sample, epochs=1).prior_odds == pytest.approx(np.log(540.5 / 60.5))


def test_quality_odd_rows(spark):
    docs = frame(spark, odd_rows())
    model = quality.train(docs.withColumn("label", (F.col("doc_id") % 2).cast("int")), epochs=2)
    rows = quality.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    assert scores[1] == scores[2]
    untrained = quality.train(docs.limit(0).withColumn("label", F.lit(1)))
    assert {r.score for r in quality.score(docs, untrained).collect()} == {0.5}


def test_toxicity_learns_stems_and_folds_spellings(spark):
    # "zorb" stands for an insult that only the labels tell of
    rows = [(i, words(i, 60) + (" zorb" + words(i, 1) + " zorb" + words(i + 1, 1) if i % 5 == 0 else ""), int(i % 5 == 0))
            for i in range(300)]
    docs = labelled(spark, rows)
    model = toxicity.train(docs.where(fold(F.col("doc_id"), 3) != 1))
    held = toxicity.score(docs.where(fold(F.col("doc_id"), 3) == 1), model).collect()
    assert sum((r.score >= 0.7) == bool(r.label) for r in held) >= 0.95 * len(held)


def test_toxicity_scores_keep_the_share_of_toxic_texts(spark):
    # "zorb" stands for an insult; a third of the texts that hold it are toxic
    docs = labelled(spark, [(i, words(i, 30) + (" zorb" if i % 10 == 0 or i % 5 == 1 else ""), int(i % 10 == 0))
                            for i in range(3000)])
    for sample in (labelled_sample(docs.drop("label"), docs.drop("text"), 280), docs):
        found = toxicity.score(docs.where("text like '% zorb'"), toxicity.train(sample, 280)).agg(F.avg("score")).first()[0]
        assert found == pytest.approx(1 / 3, abs=0.05)


@pytest.mark.parametrize("text, toxic", [
    ("you idiot", True), ("you 1D10T", True), ("you іdiоt", True), ("what an ïdiöt you are", True),
    ("put it into the trash can", False), ("an epidiotic word", False), ("", False), (None, False)])
def test_toxicity_builtin_lexicon(spark, text, toxic):
    model = toxicity.train(labelled(spark, []))
    row = toxicity.score(labelled(spark, [(1, text, 0)]), model).first()
    assert (row.severity > 0) == toxic and 0 <= row.score <= 1


def test_toxicity_odd_rows(spark):
    docs = frame(spark, odd_rows())
    model = toxicity.train(docs.withColumn("label", F.lit(0)))
    assert toxicity.score(docs, model).count() == docs.count()
