"""Table inputs of the jobs: broker records, landing files, committed positions and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shredkit.operators.messages import RECORD_KEY, prepare
from shredkit.sources.broker import read_records
from shredkit.sources.catalog import ColumnSpec, load_catalog, read_catalog

#: From this many splits per core on, a scan is taken to be even.
SPLITS_PER_CORE = 4


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "tracking_messages"))


def spread_for_parse(df: DataFrame) -> DataFrame:
    """Give every core its share of the records to parse.

    XML shredding is CPU-bound per record.  The splits of a scan don't tell
    where its records are: a task reads whole row groups, so one split of a
    file may hold most records and the others none.  Only a feed with many
    splits per core evens out by itself and is left alone; others are dealt
    out by position, which also brings copies of a record together.
    """
    cores, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if splits >= SPLITS_PER_CORE * cores:
        return df
    tasks = cores if splits < cores else SPLITS_PER_CORE * cores
    return df.repartition(tasks, *[c for c in RECORD_KEY if c in df.columns])


def spread_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records, dealt out evenly."""
    return spread_for_parse(records(spark, tables_dir))


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records classified, keyed and decoded."""
    return prepare(spread_records(spark, tables_dir))


def catalog(spark: SparkSession, tables_dir: str) -> dict[str, list[ColumnSpec]]:
    return load_catalog(read_catalog(spark, table_path(tables_dir, "column_paths")))


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "committed_offsets"))


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "landing_files"))
