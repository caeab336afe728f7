"""Hard negatives for training embeddings: rows of another label that lie almost as near to an anchor as its positives.

Fagin's threshold algorithm finds them.  A block of vectors is kept as one list of rows for each dimension, ordered by
that component.  For an anchor the lists are read side by side, from the end that its component's sign favours.  Each row
that turns up is scored in full, and the components where the lists stand give a bound for all rows not yet seen.  The
search ends once that bound is below what every window still needs.

Blocks are searched independently, each by all anchors of a bounded, broadcast block of anchors, and give a few rows for
each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.llm.tables import first_ranked, written

#: Vectors that one task searches, and bytes of anchors that are broadcast at once.
BLOCK, ANCHOR_BYTES = 4096, 16 << 20
_FIRST_DEPTH = 64


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of `size` components; missing ones are 0."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), size))
    row = np.repeat(np.arange(len(vectors)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, at] = vectors.flatten().to_numpy()
    return out


@dataclass
class _Window:
    """Scores (first to last) and labels that an anchor looks for, and how many rows."""

    first: float
    last: float
    same_label: bool
    limit: int

    def best(self, scores: np.ndarray, same: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Positions of the best of the given rows, equal scores by place."""
        found = np.flatnonzero((same == self.same_label) & (scores >= self.first) & (scores <= self.last))
        return found[np.lexsort((places[found], -scores[found]))[:self.limit]]


class _Lists:
    """A block of rows with its sorted list for each dimension."""

    def __init__(self, ids: pa.Array, labels: np.ndarray, values: np.ndarray):
        self.labels, self.values = labels, values
        self.places = np.empty(len(ids), np.int64)
        self.places[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        self.rising = np.argsort(values, axis=0).T.astype(np.int32)
        self.falling = np.ascontiguousarray(self.rising[:, ::-1])

    def search(self, anchor: np.ndarray, label: int, own: int, windows: list[_Window]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores that each window gets from this block; `own`: the anchor's row if it is in the block, else -1."""
        up, down = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        unseen = np.ones(len(self.values), bool)
        if own >= 0:
            unseen[own] = False
        rows, scores = np.empty(0, np.int64), np.empty(0)
        depth, best = 0, []
        while depth < len(unseen):
            before, depth = depth, min(len(unseen), max(_FIRST_DEPTH, 4 * depth))
            reached = np.zeros(len(unseen), bool)
            reached[self.falling[up, before:depth]] = True
            reached[self.rising[down, before:depth]] = True
            fresh = np.flatnonzero(reached & unseen)
            unseen[fresh] = False
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, self.values[fresh] @ anchor])
            bound = (anchor[up] @ self.values[self.falling[up, depth - 1], up]
                     + anchor[down] @ self.values[self.rising[down, depth - 1], down])
            same = self.labels[rows] == label
            best = [w.best(scores, same, self.places[rows]) for w in windows]
            if all(bound < (scores[b[-1]] if len(b) == w.limit else w.first) for w, b in zip(windows, best)) or not unseen.any():
                break
        return [(rows[b], scores[b]) for b in best]


@dataclass
class _Anchors:
    """A block of anchors, and the windows of each with the number that results carry."""

    ids: pa.Array
    labels: np.ndarray
    values: np.ndarray
    windows: list[list[tuple[int, _Window]]]


def _search(batches: Iterator[pa.RecordBatch], anchors: _Anchors) -> Iterator[pa.RecordBatch]:
    size = anchors.values.shape[1]
    for batch in batches:
        ids = batch.column("id")
        lists = _Lists(ids, batch.column("label").to_numpy(), _matrix(batch.column("vector"), size))
        own = pc.fill_null(pc.index_in(anchors.ids, value_set=ids), -1).to_numpy(zero_copy_only=False)
        found = [(at, number, rows, scores) for at, windows in enumerate(anchors.windows) if windows
                 for (number, _), (rows, scores) in zip(windows, lists.search(anchors.values[at], anchors.labels[at], own[at],
                                                                           [w for _, w in windows])) if len(rows)]
        count = [len(rows) for _, _, rows, _ in found]
        joined = [np.concatenate([*(f[i] for f in found), np.empty(0)]).astype(np.int64) for i in (2, 3)]
        yield pa.RecordBatch.from_arrays(
            [anchors.ids.take(pa.array(np.repeat([at for at, *_ in found], count).astype(np.int64))),
             pa.array(np.repeat([number for _, number, *_ in found], count).astype(np.int32)),
             ids.take(pa.array(joined[0])), pa.array(joined[1])], ["anchor", "window", "found", "score"])


def _found(rows: DataFrame, chosen: DataFrame, size: int, windows) -> DataFrame:
    """Search all rows for all chosen ones: anchor, window, found and score.  `windows(row)` lists those of an anchor."""
    spark = rows.sparkSession
    blocks = math.ceil(chosen.count() * 8 * size / ANCHOR_BYTES) or 1
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / BLOCK))
    schema = rows.select(F.col("id").alias("anchor"), F.lit(0).alias("window"), F.col("id").alias("found"),
                         F.lit(0).cast("long").alias("score")).schema
    out = None
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        own = own.combine_chunks().to_batches()[0] if len(own) else pa.RecordBatch.from_pylist([], own.schema)
        others = [n for n in own.schema.names if n not in ("vector",)]
        anchors = _Anchors(own.column("id"), own.column("label").to_numpy(), _matrix(own.column("vector"), size),
                           [windows(r) for r in own.select(others).to_pylist()])
        shared = spark.sparkContext.broadcast(anchors)
        part = rows.repartition(tasks, "id").mapInArrow(lambda batches, shared=shared: _search(batches, shared.value), schema)
        out = part if out is None else out.unionByName(part)
    return out


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each anchor and positive, its hardest negatives: anchor_id, positive_id, rank, negative_id and both scores.

    Anchors are the rows for which the condition `anchors` holds.  Each component becomes floor(scale * x), and scores are
    inner products of these integers, exact below 2**53; equal ones go by ascending id.  Positives of an anchor are the
    `positives` other rows of its label that score highest.  Negatives are the `negatives` highest rows of other labels that
    score from `least` to `most` percent of the positive.  Where there are fewer, all are returned.

    Rows take no part if their id, label or vector is null, or any component is null or not finite.  Of rows that repeat an
    id, the one with the smallest label and vector counts.  Shorter vectors are filled up with zeros.
    """
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~unusable)
            .select(F.col(vec_id).alias("id"), F.coalesce(anchors, F.lit(False)).alias("chosen"), F.xxhash64(label).alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector", "chosen")).alias("row")).select("id", "row.*"))
    rows = written(rows, "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen, rows = rows.where("chosen").drop("chosen"), rows.drop("chosen")
    order = [F.desc("score"), F.asc("found")]
    near = [(0, _Window(-math.inf, math.inf, True, positives))]
    nearest = written(first_ranked(_found(rows, chosen, size, lambda row: near), ["anchor"], order, "found", positives)
                      .select("anchor", F.col("rank").alias("window"), F.col("found").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")
    scores = nearest.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("window", "positive_score")).alias("positives"))

    def below(row: dict) -> list[tuple[int, _Window]]:
        scored = [(p["window"], p["positive_score"]) for p in row["positives"]]
        return [(place, _Window(-(-least * score // 100), most * score // 100, False, negatives))
                for place, score in scored if -(-least * score // 100) <= most * score // 100]

    found = first_ranked(_found(rows, chosen.join(scores, "id"), size, below), ["anchor", "window"], order, "found", negatives)
    return (found.join(nearest, ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
