"""Mixing, training order and the pipeline."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import frame, odd_rows, words

from shredkit.llm import mixing, training_order
from shredkit.llm.tables import written


def test_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), ("d", 89), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # weights 1, 2, 3, 1, 2; b, c and the null source stop at 3, 30 and 0; a and d share the rest alike
    assert got == pytest.approx({"a": 83.5, "b": 3, "c": 30, "d": 83.5, None: 0})


def test_shares_meet_targets(spark):
    rows = [(i, words(i, 1 + i % 37), None, ["a", "a", "a", "b", "c", None][i % 6]) for i in range(1500)] + odd_rows()
    got = mixing.shares(frame(spark, rows))
    again = {(r.doc_id, r.copies) for r in mixing.shares(frame(spark, rows)).collect()}
    assert got.count() == len(rows) and {(r.doc_id, r.copies) for r in got.collect()} == again
    assert got.agg(F.max("copies")).first()[0] <= 3
    for r in got.where("source in ('a', 'b', 'c')").groupBy("source").agg(
            F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, abs=3)
    docs = frame(spark, rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixing.shares(frame(spark, [])).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 1000, 4097):
        places = training_order.permuted(np.arange(size), size, 3)
        assert sorted(places) == list(range(size))
    assert (training_order.permuted(np.arange(1000), 1000, 3) != training_order.permuted(np.arange(1000), 1000, 4)).any()


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_tokens_round_trip(spark, tmp_path):
    rows = odd_rows() + [(100 + i, words(i, i), None, None) for i in range(40)]
    packed = training_order.sequences(frame(spark, rows), ranks(), length=64).cache()
    path = str(tmp_path / "shards")
    training_order.write_shards(packed, path, shard_sequences=10)
    records = training_order.read_shards(spark, path).orderBy("slot").collect()
    assert [r.slot for r in records] == list(range(len(records))) and {len(r.tokens) for r in records} == {128}
    assert all(r.shard == r.slot // 10 for r in records)
    later = training_order.read_shards(spark, path, start=25)
    assert sorted(r.slot for r in later.collect()) == list(range(25, len(records)))
    for shard in range(-(-len(records) // 10)):
        file, = (tmp_path / "shards" / "tokens" / f"shard={shard}").glob("part-*")
        found = [row.tobytes() for row in training_order.open_shard(str(file), length=64)]
        assert found == [bytes(r.tokens) for r in records[shard * 10:shard * 10 + 10]]
    tokenizer = training_order.encoding(ranks())
    stream = np.concatenate([np.frombuffer(r.tokens, "<u2")[:r.filled] for r in sorted(records, key=lambda r: r["index"])])
    ends = np.flatnonzero(stream == tokenizer.max_token_value + 1)
    texts = [tokenizer.decode(part[part <= tokenizer.max_token_value].tolist()) for part in np.split(stream, ends + 1)[:-1]]
    assert sorted(texts) == sorted(t for _, t, _, _ in rows if t)


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = blocks.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    stored = written(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.monotonic() + 10
    while (left := shuffles() - before) and time.monotonic() < until:  # files are deleted in the background
        time.sleep(0.1)
    assert not left and stored.count() == 1000


def test_reading_a_shard_takes_time_in_proportion_to_its_size(spark, tmp_path):
    packed = spark.range(0, 40_000, 1, 4).select(
        F.lit(0).alias("part"), F.col("id").alias("number"), F.unhex(F.repeat(F.sha2(F.col("id").cast("string"), 256), 16)).alias("tokens"),
        F.lit(256).alias("filled"), F.array("id").alias("doc_ids")).cache()
    path = str(tmp_path / "shards")
    training_order.write_shards(packed, path, shard_sequences=40_000)
    began = time.monotonic()
    same = training_order.read_shards(spark, path).join(packed.select(F.col("number").alias("index"), "tokens"), ["index", "tokens"])
    assert same.count() == 40_000
    assert time.monotonic() - began < 20


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_empty_corpus_has_no_tokens(spark):
    assert training_order.materialised(frame(spark, [])).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pipeline(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.run(spark, small).count() > 0


def test_pipeline_stages_of_odd_rows(spark, tmp_path):
    import corpus_pipeline

    item = words(70, 40)
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    twice, leak = words(60, 80), words(61, 30) + " " + item + " " + words(62, 30)
    rows = odd_rows() + [(None, twice, "aa", "s1"), (None, twice, "aa", "s1"), (40, twice + " ka", "aa", "s1"), (40, leak, "aa", "s2"),
                         (None, leak + " lo", "aa", None)] + [(100 + i, words(200 + i, 60), "aa", "s1") for i in range(30)]
    names = ["_id", "_lang", "_copy", "row", "copies", "found", "id"]
    docs = frame(spark, rows).withColumns({name: F.lit(name) for name in names})
    stages, columns = dict(corpus_pipeline.STAGES), docs.columns

    def kept(stage, docs):
        found = stages[stage](spark, docs, str(tmp_path))
        assert found.columns == columns and all(r[name] == name for r in found.select(*names).distinct().collect() for name in names)
        return found, [r.text for r in found.select("text").collect()]

    docs, texts = kept("language", docs)
    assert {t for t in texts} == {t for _, t, _, _ in rows if t and any(c.isalpha() for c in t)}
    docs, texts = kept("near copies", docs)
    assert sum(t.startswith(twice) for t in texts) == sum(t.startswith(leak) for t in texts) == 1
    assert len(texts) == len(set(texts)) and {words(200 + i, 60) for i in range(30)} <= set(texts)
    docs, texts = kept("benchmark", docs)
    assert not any(item in t for t in texts) and any(t.startswith(twice) for t in texts)
    kept("mixing", docs)
    for stage in list(stages)[:-1]:
        assert kept(stage, docs.limit(0))[1] == []
