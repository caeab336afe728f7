"""Similarity join on word shingles by chosen paths.

Texts are sets of runs of five words, and are linked if the Jaccard similarity of their sets is 0.8 or more.  Each text
samples a few of its shingles and goes to the bucket of each; the chance is such that two texts at the threshold are
expected to meet in one.  A bucket that is still large is split again, along paths of several more shared shingles; small
ones are compared text by text.  All this is repeated, each time with other samples, until the target recall is
reached.

Splitting doesn't part near copies, which may fill a large bucket.  So all its texts are first compared with one of them,
their leader, and what is left with another.  Those that are as similar to it as the threshold leave the bucket: whatever
is similar to one of them is still so close to the leader that it is joined to it as well.

Buckets are compared by short sketches, and only tell which texts hang together loosely.  Each such group is then
compared by the full sets, which settles its links and classes exactly.  Large buckets and groups are cut into blocks
that meet in pairs, one pair a task, and no step writes all pairs of a group: what comes out is a link from each text to
the first of its kind, and a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm import grams
from shredkit.llm.components import components
from shredkit.llm.tables import may_match, read, written

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
#: A bucket or block of up to this many texts is compared in one task.
BLOCK = 1000
#: How often a large bucket is split before it is cut into blocks instead, which groups of near copies need.
SPLITS = 2
#: How many leaders a bucket has, one after the other, before it is split.
LEADERS = 2
#: A split makes a path longer by this many shared shingles at once.  Texts that only have a passage in common hardly ever
#: share them all, while two at the threshold do so on at least one of the branches with a chance of over 95%.
STEPS = 4
BRANCHES = 6
_BINS = 128
#: A pair of blocks is a number: the first block times this, plus the second.
_PAIR = 1 << 31
#: Sketches err by a few hundredths; a link is lost if they err by more than this.
_MARGIN = 0.15
_SETS = "row long, doc_id long, digest binary, paths array<long>, sketch binary, shingles binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _choose(shingles: np.ndarray, starts: np.ndarray, threshold: float) -> np.ndarray:
    """The first steps from each start: hashes of the shingles that the set samples there.

    Two sets at the threshold are expected to have at least one of them in common.
    """
    mixed = _mixed(shingles[None, :] ^ starts[:, None])
    chance = min(1.0, 1 / (threshold * len(shingles)))
    return mixed[(mixed >> np.uint64(11)) < np.uint64(chance * (1 << 53))]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each of _BINS ranges, as 16 bits; 0 for an empty range.  Needs sorted shingles."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    sketch = np.zeros(_BINS, np.uint16)
    sketch[bins[first]] = np.maximum(shingles[first] >> np.uint64(41) & np.uint64(0xFFFF), 1)
    return sketch


def _sets(runs: int, threshold: float):
    starts = np.random.default_rng(3).integers(1, 1 << 63, runs, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in (part for batch in batches for part in grams.slices(batch)):
            words, bounds = grams.plain_words(batch.column("text"))
            rolled, found = grams.rolling(words, WORDS), []
            for a, b in zip(bounds[:-1], bounds[1:]):
                shingles = rolled[a:b - WORDS + 1] if b - a >= WORDS else grams.rolling(words[a:b], int(b - a)) if b > a else rolled[:0]
                shingles = np.unique(shingles)
                found.append((row, xxhash.xxh3_128_digest(shingles.tobytes()),
                              _choose(shingles, starts, threshold).view(np.int64) if len(shingles) else [],
                              _sketch(shingles).tobytes(), np.unique((shingles >> np.uint64(32)).astype(np.uint32)).tobytes()))
                row += 1
            columns = list(zip(*found)) or [[]] * 5
            types = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary()
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([arrays[0], batch.column("doc_id"), *arrays[1:]],
                                             ["row", "doc_id", "digest", "paths", "sketch", "shingles"])

    return run


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal keys, of rows sorted by them."""
    waiting: list[pa.Table] = []
    before = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([np.diff(c) != 0 for c in columns])) + 1 if len(table) > 1 else []
        for a, b in zip([0, *cuts], [*cuts, len(table)]):
            if a == b:
                continue
            key = tuple(c[a] for c in columns)
            if waiting and key != before:
                yield pa.concat_tables(waiting)
                waiting = []
            before = key
            waiting.append(table.slice(a, b - a))
    if waiting:
        yield pa.concat_tables(waiting)


def _first_of_kind(rows: np.ndarray, similar) -> np.ndarray:
    """For each row the first one that it hangs together with; `similar(i, others)` compares one with many.

    What has been reached isn't compared again, so a group in which all are alike takes one comparison each.
    """
    label, left = rows.copy(), np.argsort(rows, kind="stable")
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            hit = similar(reached.pop(), left)
            label[left[hit]] = rows[root]
            reached += left[hit].tolist()
            left = left[~hit]
    return label


def _compare_sketches(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, ["path", "pair"]):
            rows = group.column("row").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint16).reshape(-1, _BINS)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                equal = ((sketch[others] == sketch[i]) & (sketch[i] > 0)).sum(1)
                return equal >= least * ((sketch[others] > 0) | (sketch[i] > 0)).sum(1)

            label = _first_of_kind(rows, similar)
            linked = label != rows
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(label[linked]), pa.array(rows[linked])], ["a", "b"])

    return run


def _compare_with_leader(least: float, close: float):
    """Joins texts to their leader from `close` on; `stays` tells which are less similar than `least`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, first = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, _BINS)
                          for c in ("sketch", "leading"))
            share = ((own == first) & (own > 0)).sum(1) / np.maximum(((own > 0) | (first > 0)).sum(1), 1)
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("leader"), batch.column("row"),
                                              pa.array(share >= close), pa.array(share < least)],
                                             ["path", "leader", "row", "joined", "stays"])

    return run


def _led(large: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare the members (path, row) of large buckets with the first of each: path, leader, row, joined and stays."""
    leaders = written(large.groupBy("path").agg(F.min("row").alias("leader")), "leaders")
    leading = sets.select(F.col("row").alias("leader"), F.col("sketch").alias("leading"))
    leading = written(leaders.join(may_match(leading, "leader", leaders), "leader"), "leading-sketches")
    pairs = large.join(may_match(sets.select("row", "sketch"), "row", large), "row").join(leading, "path")
    # Two distances of up to 1 - threshold may add up; sketches err by less than the last term.
    return written(pairs.select("path", "leader", "row", "sketch", "leading").mapInArrow(
        _compare_with_leader(threshold, 2 * threshold - 1 - 2 * _MARGIN / 3),
        "path long, leader long, row long, joined boolean, stays boolean"), "led")


def _similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of all sets, from matrix products over a few thousand shingles at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    names, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1  # others can't be in two sets
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    size = np.array([len(s) for s in sets])
    return shared / np.maximum(size[:, None] + size[None, :] - shared, 1)


def _compare_sets(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, ["path", "pair"]):
            rows, block = group.column("row").to_numpy(), group.column("block").to_numpy()
            alike = _similarities([np.frombuffer(x, np.uint32) for x in group.column("shingles").to_pylist()]) >= threshold - 1e-6
            np.fill_diagonal(alike, False)
            first, second = divmod(group.column("pair")[0].as_py(), _PAIR)
            if first != second:
                alike &= block[:, None] != block[None, :]  # pairs within a block are compared where it is alone
            label = _first_of_kind(rows, lambda i, others: alike[i, others])
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(rows), pa.array(alike.sum(1).astype(np.int64))],
                                             ["a", "b", "links"])

    return run


def _in_blocks(members: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """Give members (path, row) of each path the block pairs in which they are compared: columns block and pair."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("row"), F.col("blocks").cast("long")).cast("int")
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(other, F.col("block")).cast("long")
                                  * _PAIR + F.greatest(other, F.col("block"))))
    return (members.join(sizes.withColumn("blocks", blocks), "path").withColumn("block", own).withColumn("pair", meets)
            .select("path", "pair", "block", "row"))


def _dealt(members: DataFrame) -> DataFrame:
    """Members of a block pair side by side in one task."""
    return members.repartition("path", "pair").sortWithinPartitions("path", "pair")


def _next_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The BRANCHES paths on which each text of a large bucket goes on, each longer by STEPS shingles that it sampled."""
    for batch in batches:
        path = batch.column("path").to_numpy().view(np.uint64)
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, _BINS)
        # An empty range takes the shingle of the next one that isn't.
        place = np.where(sketch > 0, np.arange(_BINS), 2 * _BINS)
        place = np.minimum.accumulate(np.hstack([place, place + _BINS])[:, ::-1], axis=1)[:, ::-1][:, :_BINS] % _BINS
        text, found = np.arange(len(batch)), []
        for branch in range(BRANCHES):
            onward = _mixed(path + np.uint64(branch))
            for step in range(STEPS):
                at = place[text, (_mixed(path + np.uint64(branch * STEPS + step + BRANCHES)) >> np.uint64(57)).astype(np.int64)]
                onward = _mixed(onward ^ (sketch[text, at].astype(np.uint64) << np.uint64(8) | at.astype(np.uint64)))
            found.append(onward.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.tile(batch.column("row").to_numpy(), BRANCHES)),
                                          pa.array(np.concatenate(found))], ["row", "path"])


def _candidates(members: DataFrame, sets: DataFrame, threshold: float, block: int, splits: int) -> DataFrame:
    """Links (a, b) that join all texts which some bucket shows to be about as similar as the threshold.

    `members`: row and path of all texts' first steps.
    """
    found = None

    def add(links: DataFrame) -> None:
        nonlocal found
        found = links if found is None else found.union(links)

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")

    for split in range(splits + 1):
        sizes = written(counted(members), "bucket-sizes")
        ready = _in_blocks(members, sizes.where(F.col("size") <= block), block)
        large = written(members.join(sizes.where(F.col("size") > block).select("path"), "path"), "large-buckets")
        crowded = bool(large.take(1))
        for leader in range(LEADERS if crowded else 0):
            led = _led(large, sets, threshold)
            add(led.where("joined AND row <> leader").select(F.col("leader").alias("a"), F.col("row").alias("b")))
            members = led.where("stays").select("path", "row")
            sizes = written(counted(members), "bucket-sizes")
            last = split == splits and leader == LEADERS - 1
            ready = ready.union(_in_blocks(members, sizes if last else sizes.where(F.col("size") <= block), block))
            large = written(members.join(sizes.where(F.col("size") > block).select("path"), "path"), "large-buckets")
            crowded = bool(large.take(1))
            if not crowded:
                break
        ready = written(ready, "buckets")
        add(_dealt(ready.join(may_match(sets.select("row", "sketch"), "row", ready), "row"))
            .select("path", "pair", "row", "sketch").mapInArrow(_compare_sketches(threshold - _MARGIN), "a long, b long"))
        if split == splits or not crowded:
            break
        members = written(large.join(may_match(sets.select("row", "sketch"), "row", large), "row")
                          .select("path", "row", "sketch").mapInArrow(_next_steps, "row long, path long"), "paths")
    return found


def similarity_classes(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, block: int = BLOCK,
                       splits: int = SPLITS) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and n_copies.

    Words are compared in lower case without punctuation; a text of fewer than WORDS words is one shingle.  Documents
    with the same set are copies of one text.  A class is what links connect, directly or through others, and class_id is
    its smallest doc_id.  n_links: number of other texts linked to the document's own; n_copies: documents with its text,
    itself included.  Null texts and texts without words are never linked and are classes of their own.
    """
    # Two texts at the threshold miss each other in one run with a chance of at most 1/e.  One more run than that takes
    # leaves room for pairs that splits part.
    runs = math.ceil(-math.log(1 - recall)) + 1
    sets = written(documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
                   .mapInArrow(_sets(runs, threshold), _SETS), "shingle-sets")
    filled = sets.where(F.length("shingles") > 0)
    copies = written(filled.groupBy("digest").agg(F.min("row").alias("text"), F.count(F.lit(1)).alias("n_copies")), "texts")
    first_steps = written(filled.select("row", "paths").join(copies.select(F.col("text").alias("row")), "row", "left_semi")
                          .select("row", F.explode("paths").alias("path")), "first-steps")
    groups = components(_candidates(first_steps, sets, threshold, block, splits))
    groups = groups.select(F.col("component").alias("path"), F.col("node").alias("row"))
    members = written(_in_blocks(groups, groups.groupBy("path").agg(F.count(F.lit(1)).alias("size")), block), "groups")
    compared = written(_dealt(members.join(may_match(sets.select("row", "shingles"), "row", members), "row"))
                       .select("path", "pair", "block", "row", "shingles")
                       .mapInArrow(_compare_sets(threshold), "a long, b long, links long"), "compared")
    links = written(compared.groupBy(F.col("b").alias("text")).agg(F.sum("links").alias("n_links")), "link-counts")
    classes = components(compared.select("a", "b")).select(F.col("node").alias("text"), "component")
    found = (sets.select("row", "doc_id", F.when(F.length("shingles") > 0, F.col("digest")).alias("digest"))
             .join(copies, "digest", "left").withColumn("text", F.coalesce("text", "row"))
             .join(classes, "text", "left").join(links, "text", "left")
             .select("doc_id", F.coalesce("component", "text").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                     F.coalesce("n_copies", F.lit(1)).alias("n_copies")))
    found = written(found, "classes")
    return (found.join(written(found.groupBy("component").agg(F.min("doc_id").alias("class_id")), "class-ids"), "component")
            .select("doc_id", "class_id", "n_links", "n_copies"))


def documents_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return similarity_classes(read(spark, folder, "documents"))
