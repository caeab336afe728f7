"""Jobs around the ingest: target tables, conversion checks, landing folders, load feeds, SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.functions.sql import register_extractors
from shredkit.operators import conform, replay
from shredkit.plans import inputs, loads
from shredkit.sinks.files import read_table, write_batch
from shredkit.sources import landing
from shredkit.sources.catalog import read_catalog
from shredkit.streaming.driver import run_folder
from shredkit.streaming.throughput import measured_write


def create_target_tables(spark: SparkSession, tables_dir: str, namespace: str = "shredkit_targets") -> DataFrame:
    """Create the namespace and the empty target tables; returns the declared columns with Spark types."""
    catalog_df = read_catalog(spark, inputs.table_path(tables_dir, "column_paths"))
    loads.target_tables(spark, inputs.catalog(spark, tables_dir), namespace, run_folder(spark, "targets"))
    return conform.target_columns(catalog_df)


def failed_conversions(spark, tables_dir):
    """Literal values that do not fit their declared column type or length."""
    return conform.failed_conversions(inputs.spread_records(spark, tables_dir), inputs.catalog(spark, tables_dir))


def landing_folder_ingest(spark, tables_dir):
    """XML files of the landing listing decoded, keyed and checked."""
    return landing.ingest(inputs.landing_files(spark, tables_dir))


def _sent(spark: SparkSession, tables_dir: str, n: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Draw a feed and send it to a folder in producer batches; returns what was sent, and messages, seconds and rate."""
    corpus = landing.ingest(inputs.landing_files(spark, tables_dir)).where("well_formed").select("value")
    run = run_folder(spark, "replay")
    feed = replay.producer_batches(replay.draw(spark, corpus, n=n, seed=seed))
    report = measured_write(feed, lambda rows: write_batch(rows, f"{run}/sent", 0))
    write_batch(report, f"{run}/rounds", 0)
    return read_table(spark, f"{run}/sent"), read_table(spark, f"{run}/rounds").drop("batch_id")


def replay_load_generator(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 7) -> DataFrame:
    """A load-test feed of ``n`` messages drawn from the landing folder's well-formed XML files, as it was sent."""
    return _sent(spark, tables_dir, n, seed)[0].select("key", "value", "topic")


def replay_producer_batches(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 7) -> DataFrame:
    """The producer batches in which such a feed was sent: their messages and bytes, and the rate of the whole round."""
    sent, rounds = _sent(spark, tables_dir, n, seed)
    return replay.batch_sizes(sent).join(F.broadcast(rounds.select("rate")))


def sql_extractors(spark, tables_dir):
    """Register the compact extractors as SQL functions and shred every record with one of them."""
    register_extractors(spark, inputs.catalog(spark, tables_dir))
    inputs.records(spark, tables_dir).createOrReplaceTempView("tracking_messages")
    return spark.sql(
        "SELECT xxhash64(value) AS PK, c.IDENTIFIER_TYPE, c.IDENTIFIER_VALUE, c.IDENTIFIER_STATUS, "
        "c.MAIN_IDENTIFIER_FLAG, c.SHIPMENT_IDENTIFIER_FLAG "
        "FROM (SELECT value, compact_identifier(CAST(value AS STRING)) AS c FROM tracking_messages)"
    )


PRESET_JOBS = {
    "preview": loads.preview_stream,
    "reduced_event": loads.reduced_event_load,
    "compact_event": loads.compact_event_load,
    "five_tables": loads.five_table_load,
    "all_tables": loads.all_tables_load,
    "typed_tables": loads.typed_tables_load,
    "bulk_event": loads.bulk_event_load,
    "bulk_four": loads.bulk_four_load,
    "bulk_fifteen": loads.bulk_fifteen_load,
    "backfill": loads.backfill_load,
    "resume": loads.resume_after_stop,
    "folder": loads.folder_table_load,
}


def run_preset(spark: SparkSession, tables_dir: str, preset: str = "five_tables") -> DataFrame:
    """Start any ingest job by preset name and return what it wrote."""
    if preset not in PRESET_JOBS:
        raise KeyError(f"unknown preset {preset!r}; known: {', '.join(sorted(PRESET_JOBS))}")
    return PRESET_JOBS[preset](spark, tables_dir)
