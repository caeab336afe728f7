"""Token sequences of a corpus, stored in the order in which training reads them.

Documents are tokenised and packed into sequences of equal length.  A keyed Feistel permutation gives each sequence its
place in the training order: a formula, so no shuffled list is kept anywhere.  The permutation works on a power of
four; places beyond the number of sequences are mapped again until they fall inside (cycle-walking).  Sequences are
then partitioned by range and written as shards with a fixed number of records of a fixed number of bytes.  Where a
place lies follows from its number alone, so reading is sequential and can resume anywhere.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shredkit.llm.tables import new_folder, read, shuffles_dropped, written

LENGTH = 2048
SHARD_SEQUENCES = 4096
#: Follows the tokens of each record; four bytes, so that tokens of either size stay aligned.
RECORD_END = "\n\n\n\n"
#: Beyond so many shards, a task writes several, one after the other.
_MOST_TASKS = 20_000
_ROUNDS = 6
_SEQUENCES = "part int, number long, tokens binary, filled int, doc_ids array<long>"
#: How a text is split before its parts are encoded; belongs to the vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file's content; kept for the tasks that follow in the same process."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in lines})


def token_type(vocabulary: int) -> np.dtype:
    """Little-endian unsigned integers, as small as the vocabulary and the end mark allow."""
    return np.dtype("<u2" if vocabulary < 1 << 16 else "<u4")


def sequences(documents: DataFrame, ranks: bytes, length: int = LENGTH) -> DataFrame:
    """Packed sequences: part and number (their order), tokens (bytes), filled (tokens in use) and doc_ids.

    A document's tokens are followed by an end mark, the first free id.  Documents follow one another without gaps; only
    the last sequence of each part of the input is filled up, with end marks.  Null and empty texts give no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = encoding(shared.value), TaskContext.get().partitionId(), 0
        end = tokenizer.max_token_value + 1
        kind = token_type(end)
        waiting, size, owners = [], 0, []

        def record(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 4
            types = pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), *map(pa.array, columns, types)],
                                              ["part", "number", "tokens", "filled", "doc_ids"])

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not (text := text.as_py()):
                    continue
                waiting.append(np.array([*tokenizer.encode_ordinary(text), end], kind))
                size += len(waiting[-1])
                owners.append(doc_id)
                if size >= length:
                    stream = np.concatenate(waiting)
                    for at in range(0, size - length + 1, length):
                        # Only the first sequence holds earlier documents.
                        rows.append((number, stream[at:at + length].tobytes(), length, owners[-1:] if at else owners))
                        number += 1
                    waiting, size = [stream[size // length * length:]], size % length
                    owners = owners[-1:] if size else []
            yield record(rows)
        if size:
            stream = np.concatenate([*waiting, np.full(length - size, end, kind)])
            yield record([(number, stream.tobytes(), size, owners)])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SEQUENCES)


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index below `size` under the permutation that the key names."""
    half = np.uint64(max(1, ((max(2, size) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    place = index.astype(np.uint64)
    outside = np.ones(len(place), bool)
    while outside.any():
        left, right = place[outside] >> half, place[outside] & mask
        for turn in range(_ROUNDS):
            mixed = (right + np.uint64((key * _ROUNDS + turn) & 0xFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        place[outside] = left << half | right
        outside = place >= size
    return place.astype(np.int64)


def _slot(index: Column, size: int, key: int) -> Column:
    @F.pandas_udf("long")
    def slot(values: pd.Series) -> pd.Series:
        return pd.Series(permuted(values.to_numpy(), size, key))

    return slot(index)


def write_shards(packed: DataFrame, path: str, key: int = 17, shard_sequences: int = SHARD_SEQUENCES) -> None:
    """Write packed sequences (a stored table) in training order below `path`.

    `tokens/shard=n` holds one plain file of equal records: the tokens of the places from n * shard_sequences on, each
    followed by RECORD_END.  `sequences` is a Parquet table that tells for each slot (place) its index in the packed corpus,
    filled and doc_ids; `layout` has the sizes that a reader needs.
    """
    parts = packed.groupBy("part").count()
    total = packed.count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    # One row per task that packed sequences, so broadcasting it is safe at any size of the corpus.
    placed = (packed.join(F.broadcast(parts), "part").withColumn("index", F.col("before") + F.col("number"))
              .withColumn("slot", _slot(F.col("index"), total, key))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int")))
    shards = max(1, -(-total // shard_sequences))
    tasks = min(shards, _MOST_TASKS)
    # The text writer copies bytes as they are; it is the one built-in writer of plain files.
    (placed.select("shard", "slot", F.col("tokens").cast("string").alias("record"))
     .repartitionById(tasks, F.floor(F.col("shard") * F.lit(tasks).cast("long") / shards).cast("int"))
     .sortWithinPartitions("shard", "slot").select("record", "shard")
     .write.partitionBy("shard").option("lineSep", RECORD_END).text(f"{path}/tokens"))
    placed.select("slot", "index", "filled", "doc_ids").write.option("compression", "zstd").parquet(f"{path}/sequences")
    (packed.limit(1).agg(F.coalesce(F.max(F.octet_length("tokens")), F.lit(0)).alias("token_bytes"))
     .withColumn("shard_sequences", F.lit(shard_sequences)).write.parquet(f"{path}/layout"))


def read_shards(spark: SparkSession, path: str, start: int = 0) -> DataFrame:
    """The records from place `start` on: slot, index, tokens, filled, doc_ids and shard; earlier shards aren't opened."""
    layout = spark.read.parquet(f"{path}/layout").first()
    size = layout.token_bytes + len(RECORD_END)
    shards = spark.read.format("binaryFile").load(f"{path}/tokens")
    if "shard" not in shards.columns:  # nothing was written
        shards = shards.withColumn("shard", F.lit(0))
    shards = shards.where(F.col("shard") >= start // layout.shard_sequences)
    # A shard has a fixed number of records, so its content is of bounded size.  Records are cut out after exploding their
    # places: a lambda over the places would copy the whole content for each of them.
    places = F.sequence(F.lit(0), (F.col("length") / size).cast("int") - 1)
    records = shards.select("shard", "content", F.explode(places).alias("at")).select(
        "shard", (F.col("shard").cast("long") * layout.shard_sequences + F.col("at")).alias("slot"),
        F.substring("content", F.col("at") * size + 1, F.lit(layout.token_bytes)).alias("tokens"))
    sequences = spark.read.schema("slot long, index long, filled int, doc_ids array<long>").parquet(f"{path}/sequences")
    return (records.where(F.col("slot") >= start)
            .join(sequences.where(F.col("slot") >= start), "slot")
            .select("slot", "index", "tokens", "filled", "doc_ids", "shard"))


def open_shard(file: str, length: int = LENGTH, kind: str = "<u2") -> np.ndarray:
    """The sequences of one shard's file, mapped: a training process reads only those that it takes."""
    return np.memmap(file, np.dtype([("tokens", kind, length), ("end", f"S{len(RECORD_END)}")]), "r")["tokens"]


def materialised(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Tokenise the documents, write them in training order to a new shared folder, and return all records.

    `ranks_file`: a byte-level vocabulary with one base64 piece and its rank per line; by default the one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    path = new_folder(spark, "training-order")
    packed = written(sequences(documents, ranks), "sequences")
    with shuffles_dropped(spark):
        write_shards(packed, path)
    return read_shards(spark, path)


def documents_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order."""
    return materialised(read(spark, folder, "documents"))
