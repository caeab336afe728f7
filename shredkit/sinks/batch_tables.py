"""Catalog tables that micro-batches fill together: readers see a batch in all of them or in none."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINISHED = "FINISHED_LOADS"


class BatchTables:
    """Target tables of a namespace, with a record of the batches that have reached all of them.

    Every table has the declared columns, in order.  Each attempt at a batch is a load of its own, whose rows lie in
    partitions of a second namespace, ``<namespace>_loads``.  They show up in the tables once the load is recorded as
    finished, which takes one small write whatever the number of tables.  A load that was cut off stays out of sight,
    and no file that a reader may have open is ever replaced.  Should two attempts at one batch finish, one counts.
    """

    def __init__(self, spark: SparkSession, namespace: str, schemas: dict[str, T.StructType], location: str):
        self.spark, self.namespace, self.schemas, self.location = spark, namespace, schemas, location.rstrip("/")
        self.stored = f"{namespace}_loads"

    def create(self) -> None:
        """Create the namespaces and all tables that are missing, empty; existing ones are left unchanged."""
        for name in (self.namespace, self.stored):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
        load = T.StructField("load", T.StringType())
        self._create_stored(FINISHED, T.StructType([T.StructField("batch_id", T.LongType()), load,
                                                    T.StructField("finished_at", T.TimestampType())]))
        for table, schema in self.schemas.items():
            self._create_stored(table, T.StructType([*schema.fields, load]), "load")
            columns = ", ".join(f"`{name}`" for name in schema.names)
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS `{self.namespace}`.`{table}` AS SELECT {columns} FROM `{self.stored}`.`{table}` "
                           f"WHERE load IN (SELECT min(load) FROM `{self.stored}`.{FINISHED} GROUP BY batch_id)")

    def _create_stored(self, table: str, schema: T.StructType, *partitions: str) -> None:
        if not self.spark.catalog.tableExists(f"{self.stored}.{table}"):
            (self.spark.createDataFrame([], schema).write.partitionBy(*partitions).format("parquet")
             .option("path", f"{self.location}/{table}").saveAsTable(f"`{self.stored}`.`{table}`"))

    def _refresh(self, table: str) -> None:
        """Streams write in sessions of their own, so this one may know only older files."""
        self.spark.catalog.refreshTable(f"`{self.stored}`.`{table}`")

    def read(self, table: str) -> DataFrame:
        """A table as readers see it now."""
        self._refresh(table)
        self._refresh(FINISHED)
        return self.spark.table(f"`{self.namespace}`.`{table}`")

    def is_finished(self, batch_id: int) -> bool:
        self._refresh(FINISHED)
        return bool(self.spark.table(f"`{self.stored}`.{FINISHED}").where(f"batch_id = {batch_id}").take(1))

    @staticmethod
    def new_load(batch_id: int) -> str:
        """A name for one attempt at a batch."""
        return f"{batch_id}-{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, table: str, load: str) -> None:
        """Write a load's rows of one table."""
        names = self.schemas[table].names
        rows.select(*[f"`{name}`" for name in names], F.lit(load).alias("load")).write.insertInto(f"`{self.stored}`.`{table}`")

    def finish(self, batch_id: int, load: str) -> None:
        """Show the load's rows in all tables."""
        done = [(batch_id, load, datetime.now(timezone.utc))]
        (self.spark.createDataFrame(done, "batch_id long, load string, finished_at timestamp").coalesce(1)
         .write.insertInto(f"`{self.stored}`.{FINISHED}"))
