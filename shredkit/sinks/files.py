"""Replay-safe Parquet table folders and envelope staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Size of a staged file's row groups, before compression.
ROW_GROUP_BYTES = 8 << 20


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to ``folder/batch_id=<n>``, replacing that batch if it is replayed.

    Only the batch's own folder is overwritten, so a batch re-run after a
    crash replaces what it wrote before instead of adding rows.
    """
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def read_table(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Read a table folder written by :func:`write_batch` (``batch_id`` comes back as a column)."""
    reader = spark.read.option("basePath", folder)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def stage_records(records: DataFrame, folder: str, max_records_per_file: int) -> None:
    """Lay broker records out as envelope Parquet files of at most ``max_records_per_file`` rows.

    Read back with a fixed number of files per trigger, they become micro-batches
    that respect a record cap, the way a Kafka read with ``maxOffsetsPerTrigger``
    would.  There is at most one file below the cap per core, however many
    small parts the records come in.  Files have many small row groups, so
    that all cores can read one.
    """
    (records.coalesce(records.sparkSession.sparkContext.defaultParallelism).write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records_per_file).option("parquet.block.size", ROW_GROUP_BYTES)
     .parquet(folder))
