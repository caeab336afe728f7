"""Streaming ingest jobs over a staged broker feed.

Each job lays the broker records out as a file stream whose files respect
the job's batch cap, runs the ingest with a checkpoint until the backlog is
drained, and returns what the job wrote, read back from its table folders.
:func:`live_load` runs the same handler on a Kafka stream, with the preset's topics,
start, batch cap and read tasks, and appends to database tables with its writers.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shredkit.operators import conform, linked, reshred
from shredkit.operators.checkpoints import cut_lineage
from shredkit.operators.compact import CompactParse, compact_columns
from shredkit.operators.literal import SharedParse, literal_columns
from shredkit.operators.messages import RECORD_KEY, prepare, usable, usable_or_blank
from shredkit.operators.monitoring import keyed_text
from shredkit.plans import inputs
from shredkit.plans.presets import PRESETS, Preset, kafka_source_options
from shredkit.sinks.archive import RawArchive
from shredkit.sinks.batch_tables import BatchTables
from shredkit.sinks.database_loads import DatabaseLoads
from shredkit.sinks.files import read_table, stage_records, write_batch
from shredkit.sinks.jdbc import append_jdbc, jdbc_options
from shredkit.sources import landing
from shredkit.sources.broker import (Positions, committed_positions, from_positions, kafka_stream,
                                     starting_offsets_json, stream_records)
from shredkit.sources.catalog import ColumnSpec
from shredkit.streaming import stateful
from shredkit.streaming.driver import run_folder, run_to_end, start
from shredkit.streaming.fanout import TableWriter, fan_out
from shredkit.streaming.throughput import measured_write


#: The raw archive's name among the written tables.
ARCHIVE = "PLAIN_XML1"


def staged_feed(spark: SparkSession, tables_dir: str, run: str, max_records: int) -> DataFrame:
    """The broker records as a file stream of micro-batches of at most ``max_records`` records.

    A batch is read from as many files of equal length as there are cores.  So batches are full however many tasks
    write the files, and their records lie evenly without being dealt out again.
    """
    inbox, files = f"{run}/inbox", min(max_records, spark.sparkContext.defaultParallelism)
    stage_records(inputs.records(spark, tables_dir), inbox, max_records // files)
    return stream_records(spark, inbox, max_files_per_trigger=files)


def new_namespace(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"


def _now_utc() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Shredding:
    """How a preset reads its tables from messages: one parse for all, and the columns of each.

    Columns are built once and serve every micro-batch.
    """

    specs: dict[str, list[ColumnSpec]]
    parse: SharedParse | CompactParse
    literal: bool
    columns: dict[str, list[Column]]
    conversions: dict[str, list[Column]]

    @staticmethod
    def of(catalog: dict[str, list[ColumnSpec]], preset: Preset) -> Shredding:
        specs = {table: [s if preset.load_time or s.value_kind != "load_time" else replace(s, value_kind="unfilled")
                         for s in catalog[target] if s.column_name != preset.left_out.get(table)]
                 for table, target in preset.tables.items()}
        paths = [s.xml_path for t in specs.values() for s in t if s.value_kind == "path"]
        literal = any(t[0].dialect == "xpath" for t in specs.values())
        parse = SharedParse(paths) if literal else CompactParse(paths)
        columns = {}
        for table, cols in specs.items():
            columns[table] = (literal_columns(cols, F.col("_load_time"), shared=parse) if literal
                              else compact_columns(cols, shared=parse))
            if table in preset.row_hashes:
                columns[table].append(F.xxhash64(*columns[table]).alias(preset.row_hashes[table]))
        conversions = {t: conform.typed_columns(cols) for t, cols in specs.items()} if preset.typed else {}
        return Shredding(specs, parse, literal, columns, conversions)

    def attach(self, records: DataFrame, load_time: datetime) -> DataFrame:
        """Records checked, keyed and parsed, with the time of their load."""
        return self.parse.attach(records.drop("doc").withColumn("_load_time", F.lit(load_time).cast("timestamp")))

    def accepted(self, prepared: DataFrame) -> DataFrame:
        """Records that give a row: literal tables also have one for blank payloads."""
        return usable_or_blank(prepared) if self.literal else usable(prepared)

    def rows(self, parsed: DataFrame, table: str) -> DataFrame:
        """The rows of one table from prepared records with the parse attached."""
        out = self.accepted(parsed).select(*self.columns[table])
        return out.select(*self.conversions[table]) if self.conversions else out


def table_writer(preset: Preset, table: str, folder: str, database: dict[str, str] | None = None) -> TableWriter:
    """How a preset writes one of its tables.

    ``database``: url, user and password of a JDBC target, and for bulk presets ``format``, a connector that appends under
    a table lock.  Without it, batches go to replay-safe folders.
    """
    if database is None:
        return lambda df, b: write_batch(df, f"{folder}/{table}", b)
    options = jdbc_options(database["url"], table, database.get("user"), database.get("password"), bulk=preset.sink == "bulk")
    form = database.get("format", "jdbc") if preset.sink == "bulk" else "jdbc"
    return lambda df, b: append_jdbc(df, options, preset.writers, form)


def live_load(spark: SparkSession, tables_dir: str, preset: Preset, servers: str, topics: list[str], checkpoint: str,
              database: dict[str, str], positions: Positions | None = None, partitions: dict[str, int] | None = None,
              ledger: str | None = None) -> StreamingQuery:
    """Start a preset between a broker and a database; it runs until it is stopped and resumes from ``checkpoint``.

    Rejected records are kept in ``_rejects`` below that folder.  Without a checkpoint the first start is at the given
    ``positions`` of another stream, if any; ``partitions`` then tells how many each topic has.
    With ``ledger``, the name of a table of this stream's own, a batch that is sent again after a crash adds no rows, see
    :class:`shredkit.sinks.database_loads.DatabaseLoads`; else appends are at least once.
    """
    targets = DatabaseLoads(spark, database, preset.sink == "bulk", preset.writers, ledger) if ledger else None
    if targets:
        targets.create()
    begin = starting_offsets_json(positions, partitions) if positions else None
    feed = kafka_stream(spark, kafka_source_options(preset, servers, topics, begin))
    handle = batch_handler(Shredding.of(inputs.catalog(spark, tables_dir), preset), preset, checkpoint, database=database,
                           targets=targets)
    return start(feed, lambda batch, b: handle(inputs.spread_for_parse(batch), b), f"{checkpoint}/progress", available_now=False)


def target_tables(spark: SparkSession, catalog: dict[str, list[ColumnSpec]], namespace: str, location: str) -> BatchTables:
    """The declared tables of a namespace, created empty where they are missing."""
    tables = BatchTables(spark, namespace, {name: conform.table_schema(specs) for name, specs in sorted(catalog.items())}, location)
    tables.create()
    return tables


def batch_handler(shredding: Shredding, preset: Preset, out: str, keep_payloads: bool = False,
                  database: dict[str, str] | None = None, targets: BatchTables | DatabaseLoads | None = None,
                  archive: RawArchive | None = None) -> Callable[[DataFrame, int], None]:
    """What a preset does with a micro-batch: check and parse it once, then write every table and the rejects.

    With ``targets`` the rows go to these tables, all at once, and a batch that they already show is not written again.
    ``archive`` takes in the batch as it came.

    ``keep_payloads`` also writes digests of the payloads among the written
    records.  Typed presets also write the values that don't fit their columns.
    """
    failures = None
    if preset.typed:
        failures = conform.FailedValues(shredding.specs, shredding.parse, ("path", "constant"), conform.XML_SPACE)
    writers = {table: table_writer(preset, table, out, database) for table in preset.tables}

    def beside(name: str):
        return lambda df, b: write_batch(df, f"{out}/{name}", b)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if targets and targets.is_finished(batch_id):
            return
        load = targets.new_load(batch_id) if targets else ""
        shared = shredding.attach(batch, _now_utc())
        into = {t: lambda df, b, t=t: targets.write(df, t, load) for t in preset.tables} if targets else writers
        jobs = {t: (lambda d, t=t: shredding.rows(d, t), into[t]) for t in preset.tables}
        if keep_payloads:
            jobs["_payloads"] = (lambda d: shredding.accepted(d).select(F.sha2("value", 256).alias("payload")).distinct(),
                                 beside("_payloads"))
        if archive:
            jobs[ARCHIVE] = (lambda d: d.select(*RECORD_KEY, "timestamp", "value"), archive.add)
        if failures:
            jobs["_failed"] = (lambda d: failures.rows(shredding.accepted(d)), beside("_failed"))
        fan_out(shared, batch_id, jobs, prepared_input=True, rejects=beside("_rejects"))
        if targets:
            targets.finish(batch_id, load)

    return handle


def load_tables(spark: SparkSession, tables_dir: str, preset: Preset, shredding: Shredding | None = None,
                keep_payloads: bool = False, archived: bool = False) -> tuple[str, list[str]]:
    """Run a preset's table loads to the end of the stored feed; returns the output folder and table names.

    ``archived`` loads also keep the raw payloads, see :class:`shredkit.sinks.archive.RawArchive`.
    """
    shredding = shredding or Shredding.of(inputs.catalog(spark, tables_dir), preset)
    run = run_folder(spark, preset.name)
    out = f"{run}/tables"
    feed = staged_feed(spark, tables_dir, run, preset.max_records)
    archive = RawArchive(spark, f"{out}/{ARCHIVE}") if archived else None
    if archived:
        record_paths(spark, out, shredding.specs, 0)
    run_to_end(start(feed, batch_handler(shredding, preset, out, keep_payloads, archive=archive), f"{run}/checkpoint"))
    return out, list(preset.tables)


def table_counts(spark: SparkSession, out: str, tables: list[str]) -> DataFrame:
    """Rows written per table and distinct payloads among the records written."""
    payloads = read_table(spark, f"{out}/_payloads").agg(F.count_distinct("payload").alias("payloads"))
    counts = None
    for t in tables:
        c = read_table(spark, f"{out}/{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("target_table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.crossJoin(payloads).select("target_table", "rows", "payloads")


def _single(spark, tables_dir, preset_name) -> DataFrame:
    out, tables = load_tables(spark, tables_dir, PRESETS[preset_name])
    return read_table(spark, f"{out}/{tables[0]}").drop("batch_id")


def reduced_event_load(spark, tables_dir):
    """Stream the feed into the reduced track event table (5,000 records per batch)."""
    return _single(spark, tables_dir, "reduced_event")


def compact_event_load(spark, tables_dir):
    """Stream the feed into the compact event table (70,000 records per batch, 40 read tasks)."""
    return _single(spark, tables_dir, "compact_event")


def bulk_event_load(spark, tables_dir):
    """Stream the feed into the warehouse event table through one bulk writer."""
    return _single(spark, tables_dir, "bulk_event")


def backfill_load(spark, tables_dir):
    """Replay all topics from the earliest record into the status code table, load time NULL."""
    return _single(spark, tables_dir, "backfill")


def five_table_load(spark, tables_dir):
    """Five compact tables per micro-batch from one shared read; rows and payloads per table."""
    return table_counts(spark, *load_tables(spark, tables_dir, PRESETS["five_tables"], keep_payloads=True))


def all_tables_load(spark, tables_dir):
    """The fifteen literal domain tables per micro-batch from one shared parse."""
    return table_counts(spark, *load_tables(spark, tables_dir, PRESETS["all_tables"], keep_payloads=True))


def typed_tables_load(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Fill the created domain tables with typed rows; rows, filled and failed values per column.

    The tables are those of ``namespace``, a new one if none is given.
    """
    preset = PRESETS["typed_tables"]
    catalog = inputs.catalog(spark, tables_dir)
    run = run_folder(spark, preset.name)
    targets = target_tables(spark, {t: catalog[t] for t in preset.tables}, namespace or new_namespace(preset.name), f"{run}/targets")
    out = f"{run}/tables"
    feed = staged_feed(spark, tables_dir, run, preset.max_records)
    run_to_end(start(feed, batch_handler(Shredding.of(catalog, preset), preset, out, targets=targets), f"{run}/checkpoint"))
    filled = None
    for t in preset.tables:
        df = targets.read(t)
        counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled")) for c in df.columns])
        per_column = df.agg(F.count(F.lit(1)).alias("rows"), counts.alias("c")).select(
            F.lit(t).alias("target_table"), "rows", F.inline("c"))
        filled = per_column if filled is None else filled.unionByName(per_column)
    failed = read_table(spark, f"{out}/_failed").groupBy("target_table", "column_name").agg(
        F.count(F.lit(1)).alias("failed"))
    return filled.join(failed, ["target_table", "column_name"], "left").select(
        "target_table", "column_name", "rows", "filled", F.coalesce("failed", F.lit(0).cast("bigint")).alias("failed"))


def linked_tables_load(spark, tables_dir):
    """Fifteen tables with a row per element, keyed to their parents; rows, keys and orphans per table."""
    run = run_folder(spark, "linked_tables")
    out = f"{run}/tables"
    columns = linked.LinkedTables(inputs.catalog(spark, tables_dir))
    feed = staged_feed(spark, tables_dir, run, 5_000)
    seen = stateful.SeenPositions(spark, f"{run}/positions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        shared = columns.attach(seen.fresh(prepare(batch), batch_id, batch))
        jobs = {t: (lambda d, t=t: columns.rows(d, t), lambda df, b, t=t: write_batch(df, f"{out}/{t}", b))
                for t in linked.PARENTS}
        fan_out(shared, batch_id, jobs, prepared_input=True, rejects=lambda df, b: write_batch(df, f"{out}/_rejects", b))
        seen.add(batch, batch_id)

    run_to_end(start(feed, handle, f"{run}/checkpoint"))
    return linked.link_report({t: read_table(spark, f"{out}/{t}") for t in linked.PARENTS})


def bulk_four_load(spark, tables_dir):
    """Four compact warehouse tables per micro-batch."""
    return table_counts(spark, *load_tables(spark, tables_dir, PRESETS["bulk_four"], keep_payloads=True))


def bulk_fifteen_load(spark, tables_dir):
    """Five compact tables and ten copies of the partner roles per micro-batch."""
    return table_counts(spark, *load_tables(spark, tables_dir, PRESETS["bulk_fifteen"], keep_payloads=True))


def folder_table_load(spark, tables_dir):
    """Status code rows in folders partitioned by batch; a replayed batch overwrites itself."""
    preset = Preset("folder_status_codes", {"ADDITIONAL_STATUS_CODES": "ADDITIONAL_STATUS_CODES"}, "files")
    out, tables = load_tables(spark, tables_dir, preset)
    df = read_table(spark, f"{out}/ADDITIONAL_STATUS_CODES")
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def archive_raw_payloads(spark, tables_dir):
    """Every payload as unparsed text, from the archive that a load of status codes fills on the way."""
    preset = Preset("archived_status_codes", {"ADDITIONAL_STATUS_CODES": "ADDITIONAL_STATUS_CODES"}, "files", max_records=70_000)
    out, _ = load_tables(spark, tables_dir, preset, archived=True)
    return RawArchive(spark, f"{out}/{ARCHIVE}").records().select(F.col("value").cast("string").alias("XMLSTRING"))


def record_paths(spark: SparkSession, out: str, specs: dict[str, list[ColumnSpec]], version: int) -> None:
    """Keep the paths that the tables of an archived load were read by."""
    rows = [(t, s.column_name, s.xml_path) for t, own in specs.items() for s in own]
    write_batch(spark.createDataFrame(rows, "target_table string, column_name string, xml_path string"), f"{out}/_paths", version)


def repair_tables(spark: SparkSession, out: str, preset: Preset, catalog: dict[str, list[ColumnSpec]]) -> DataFrame:
    """Shred archived payloads again after paths were corrected; returns every value that changed.

    ``out`` is the folder of an archived load, ``catalog`` has the corrected paths.  Batches with changed rows are written
    anew from the archive, with their old load time, in the tables that are concerned; rows whose values stay are the same
    as before.  The paths are recorded once all is done, so a run that was cut off can be repeated, and one that follows a
    finished run finds nothing to change.
    """
    archive, recorded = RawArchive(spark, f"{out}/{ARCHIVE}"), read_table(spark, f"{out}/_paths")
    version = recorded.agg(F.max("batch_id")).first()[0]
    used = {(r.target_table, r.column_name): r.xml_path for r in recorded.where(F.col("batch_id") == version).collect()}
    after = {t: catalog[target] for t, target in preset.tables.items()}
    before = {t: [replace(s, xml_path=used[t, s.column_name]) for s in specs] for t, specs in after.items()}
    changes = cut_lineage(reshred.changed_values(inputs.spread_for_parse(archive.payloads()), before, after))
    tables = sorted(r[0] for r in changes.select("target_table").distinct().collect())
    batches = archive.positions().join(changes.select("digest").distinct(), "digest", "left_semi").select("batch_id").distinct()
    shredding = Shredding.of(after, replace(preset, tables={t: t for t in tables})) if tables else None
    for batch_id in sorted(r.batch_id for r in batches.collect()):
        stamped = read_table(spark, f"{out}/{tables[0]}").where(F.col("batch_id") == batch_id)
        stamp = next(s.column_name for s in after[tables[0]] if s.value_kind == "load_time")
        parsed = shredding.attach(inputs.spread_for_parse(archive.records(batch_id)), stamped.agg(F.max(stamp)).first()[0])
        fan_out(parsed, batch_id, {t: (lambda d, t=t: shredding.rows(d, t), table_writer(preset, t, out)) for t in tables},
                prepared_input=True)
    record_paths(spark, out, after, version + 1)
    return changes.drop("digest")


def reshred_archive(spark, tables_dir):
    """Load the fifteen domain tables by the declared paths, correct these, and repair the tables from the archive."""
    preset = PRESETS["all_tables"]
    out, _ = load_tables(spark, tables_dir, preset, archived=True)
    return repair_tables(spark, out, preset, {t: reshred.corrected(specs) for t, specs in inputs.catalog(spark, tables_dir).items()})


def preview_stream(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Decoded, keyed payloads in an in-memory table named ``name`` (for quick inspection only).

    The table can be queried while the stream runs.  In the end its rows are held by the executors, in memory as far as
    there is room; none pass through the driver.
    """
    preset = PRESETS["preview"]
    run = run_folder(spark, preset.name)
    name = name or f"preview_{uuid.uuid4().hex[:8]}"
    out = f"{run}/{name}"

    def append(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, out, batch_id)
        read_table(spark, out, "value string, PK bigint").drop("batch_id").createOrReplaceTempView(name)

    feed = staged_feed(spark, tables_dir, run, preset.max_records)
    run_to_end(start(keyed_text(feed), append, f"{run}/checkpoint"))
    spark.catalog.cacheTable(name, StorageLevel.MEMORY_AND_DISK)
    return spark.table(name)


def ingest_folder(spark: SparkSession, root: str, out: str, checkpoint: str, max_files: int = 1_000) -> DataFrame:
    """Take in the XML files below ``root`` that earlier runs have not seen; returns all messages taken in so far."""
    messages = landing.ingest(landing.stream_folder(spark, root, max_files))
    run_to_end(start(messages, lambda df, b: write_batch(df, out, b), checkpoint))
    return read_table(spark, out).drop("batch_id")


def resume_after_stop(spark, tables_dir):
    """Restart from committed positions: each remaining record delivered once, nothing earlier."""
    run = run_folder(spark, "resume")
    out = f"{run}/delivered"
    positions = committed_positions(inputs.committed_offsets(spark, tables_dir))
    feed = from_positions(staged_feed(spark, tables_dir, run, 5_000), positions)
    rows = feed.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"),
                       F.xxhash64("value").alias("PK"))
    run_to_end(start(rows, lambda df, b: write_batch(df, out, b), f"{run}/checkpoint"))
    return read_table(spark, out).drop("batch_id")


def batch_metrics(spark, tables_dir):
    """Messages, seconds and rate of every micro-batch of a compact event ingest (5,000 per batch)."""
    catalog = inputs.catalog(spark, tables_dir)
    run = run_folder(spark, "metrics")
    feed = staged_feed(spark, tables_dir, run, 5_000)
    specs = catalog["COMPACT_EVENT"]
    parse = CompactParse([s.xml_path for s in specs if s.value_kind == "path"])
    columns = compact_columns(specs, shared=parse)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(measured_write(batch, lambda rows: write_batch(
            usable(parse.attach(rows)).select(*columns),
            f"{run}/tables/CANONICAL_TRACK_EVENT", batch_id)), f"{run}/metrics", batch_id)

    run_to_end(start(feed, handle, f"{run}/checkpoint"))
    return read_table(spark, f"{run}/metrics").where("rows > 0").select(
        F.col("batch_id").cast("bigint"), "rows", "seconds", "rate")


def processing_stamps(spark, tables_dir):
    """Compact event rows with record time and clock readings before and after their batch."""
    catalog = inputs.catalog(spark, tables_dir)
    run = run_folder(spark, "stamps")
    feed = staged_feed(spark, tables_dir, run, 70_000)
    specs = [s for s in catalog["COMPACT_EVENT"] if s.column_name == "EVENT_ID"]
    parse = CompactParse([s.xml_path for s in specs])
    event_id = compact_columns(specs, shared=parse)[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = _now_utc()
        rows = usable(parse.attach(batch)).select(
            F.col("timestamp").alias("timeStamp"), event_id).persist()
        try:
            rows.count()
            after = _now_utc()
            write_batch(rows.select("timeStamp", "EVENT_ID",
                                    F.lit(before).cast("timestamp").alias("timeStampbeforeProcessing"),
                                    F.lit(after).cast("timestamp").alias("timeStampAfterProcessing")),
                        f"{run}/stamps", batch_id)
        finally:
            rows.unpersist()

    run_to_end(start(feed, handle, f"{run}/checkpoint"))
    return read_table(spark, f"{run}/stamps").drop("batch_id")


def _kept(spark: SparkSession, tables_dir: str, name: str, view: stateful.View) -> DataFrame:
    run = run_folder(spark, name)
    kept = stateful.KeptView(spark, run, view)
    feed = staged_feed(spark, tables_dir, run, 5_000)
    run_to_end(start(feed, kept.handle, f"{run}/checkpoint"))
    return kept.after()


def latest_card_state_stream(spark, tables_dir):
    """Current row per card, merged into a card table by every micro-batch; late or older versions never win."""
    return _kept(spark, tables_dir, "card_state", stateful.CARD_STATE)


def event_occurrences_stream(spark, tables_dir):
    """Streaming count of records and payloads per event id, with first arrival."""
    return _kept(spark, tables_dir, "occurrences", stateful.EVENT_OCCURRENCES)


def sender_hourly_counts_stream(spark, tables_dir):
    """Streaming hourly event and record counts per sending hub, however late records come."""
    return _kept(spark, tables_dir, "hourly", stateful.SENDER_HOURLY_COUNTS)


def lost_offsets_stream(spark, tables_dir):
    """The ranges of offsets that a stream over the feed never received; late records shrink or split them."""
    run = run_folder(spark, "lost_offsets")
    seen = stateful.SeenPositions(spark, f"{run}/positions")
    run_to_end(start(staged_feed(spark, tables_dir, run, 5_000), seen.add, f"{run}/checkpoint"))
    return seen.lost(inputs.committed_offsets(spark, tables_dir))
