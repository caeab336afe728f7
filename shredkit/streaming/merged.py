"""Tables that a stream keeps up to date by merging every micro-batch into them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MergedTable:
    """Rows with a key, and a rule that makes one row of several with the same key.

    ``merge`` takes rows and gives the same columns; merging twice, or in another order, must give the same result.
    A micro-batch adds its rows as a part of their own, so it costs as much as it changes.  When ``most`` parts of
    about the same size have gathered, they are merged into a larger one, so a row is written again only a few
    times and reading merges few parts.

    Every batch leaves the list of parts that make up the table after it.  A batch that is run again starts from
    the list of the batch before it and replaces what it wrote, so it changes nothing.  Batch ids go up by one from
    0, as ``foreachBatch`` gives them.  Older parts stay, so that earlier states can still be read.
    """

    def __init__(self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame], most: int = 8):
        self.spark, self.folder, self.merge, self.most = spark, folder.rstrip("/"), merge, most

    def _parts(self, batch_id: int) -> list[tuple[int, int]]:
        """(batch, size class) of each part after a batch: a few rows for each size class."""
        if batch_id < 0:
            return []
        return [(r.batch, r.size) for r in self.spark.read.schema("place int, batch long, size int").parquet(
            f"{self.folder}/parts/batch_id={batch_id}").sort("place").collect()]

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        each = [self.spark.read.parquet(f"{self.folder}/rows/{batch}-{size}") for batch, size in parts]
        return each[0] if len(each) == 1 else self.merge(reduce(DataFrame.unionByName, each))

    def after(self, batch_id: int | None = None) -> DataFrame | None:
        """The table as the given batch, or the last one, left it; None before the first one."""
        if batch_id is None:
            batch_id = self.spark.read.parquet(f"{self.folder}/parts").agg(F.max("batch_id")).first()[0]
        parts = self._parts(batch_id)
        return self._read(parts) if parts else None

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of one micro-batch into the table."""
        parts = self._parts(batch_id - 1) + [(batch_id, 0)]
        self.merge(rows).write.mode("overwrite").parquet(f"{self.folder}/rows/{batch_id}-0")
        while len(parts) >= self.most and len({size for _, size in parts[-self.most:]}) == 1:
            size = parts[-1][1] + 1
            self._read(parts[-self.most:]).write.mode("overwrite").parquet(f"{self.folder}/rows/{batch_id}-{size}")
            parts = parts[:-self.most] + [(batch_id, size)]
        listed = [(place, batch, size) for place, (batch, size) in enumerate(parts)]
        (self.spark.createDataFrame(listed, "place int, batch long, size int").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/parts/batch_id={batch_id}"))
