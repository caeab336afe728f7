"""Named ingest presets: source options, mappings, sink, start position, batch cap and read tasks.

Each preset is data.  :func:`shredkit.plans.loads.load_tables` runs one over a
stored feed, :func:`shredkit.plans.loads.live_load` between a broker and a database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from shredkit.sources.broker import kafka_options


@dataclass(frozen=True)
class Preset:
    name: str
    tables: dict[str, str]          # written table -> catalog target
    sink: str                       # memory, jdbc, bulk or files
    start: str = "latest"           # latest or earliest
    max_records: int = 5_000
    read_tasks: int = 10
    writers: int | None = None      # one writer per table when 1
    shared_batch: bool = False
    topics: tuple[str, ...] = ()
    left_out: dict[str, str] = field(default_factory=dict)      # table -> declared column that it lacks
    row_hashes: dict[str, str] = field(default_factory=dict)    # table -> added column with a hash of the row
    load_time: bool = True          # False leaves load times NULL
    typed: bool = False             # declared column types instead of text


COMPACT_FIVE = {
    "CANONICAL_TRACK_EVENT": "COMPACT_EVENT",
    "PACKAGE_BATCH_CARD_ROUTING_INFORMATION": "COMPACT_ROUTING",
    "MESSAGE_HEADER": "COMPACT_MESSAGE_HEADER",
    "IDENTIFIER": "COMPACT_IDENTIFIER",
    "DETAIL_SOURCE_INFORMATION": "COMPACT_DETAIL_SOURCE",
}

LITERAL_FIFTEEN = [
    "CANONICAL_TRACK_EVENT", "ADDITIONAL_STATUS_CODES", "CANONICAL_TRACK_EVENT_NOTIFICATION_HEADER",
    "COMPUTED_ROUTE_NODE", "DETAIL_SOURCE_INFORMATION", "IDENTIFIER", "MESSAGE_HEADER", "NOTIFICATION_TYPE",
    "PACKAGE_BATCH_CARD", "PACKAGE_BATCH_CARD_PARTNER_INFORMATION", "PACKAGE_BATCH_CARD_ROUTING_INFORMATION",
    "PACKAGE_BATCH_CARD_VALUE_ADDED_SERVICE", "PARTNER_INFORMATION", "PARTNER_ROUTING_INFORMATION", "SOLLWEG_EDGE",
]

PRESETS = {
    "preview": Preset("preview", {}, "memory", max_records=5_000, read_tasks=10),
    "reduced_event": Preset("reduced_event", {"CANONICAL_TRACK_EVENT": "CANONICAL_TRACK_EVENT_REDUCED"},
                            "jdbc", max_records=5_000, read_tasks=10),
    "compact_event": Preset("compact_event", {"CANONICAL_TRACK_EVENT": "COMPACT_EVENT"}, "jdbc",
                            max_records=70_000, read_tasks=40),
    "five_tables": Preset("five_tables", COMPACT_FIVE, "jdbc", max_records=70_000, read_tasks=40,
                          writers=1, shared_batch=True, left_out={"MESSAGE_HEADER": "MSG_HDR_CREATION_TS"},
                          row_hashes={"IDENTIFIER": "IDC_ID", "DETAIL_SOURCE_INFORMATION": "DSI_ID"}),
    "all_tables": Preset("all_tables", {t: t for t in LITERAL_FIFTEEN}, "jdbc", max_records=70_000,
                         read_tasks=40, shared_batch=True),
    "typed_tables": Preset("typed_tables", {t: t for t in LITERAL_FIFTEEN}, "jdbc", max_records=70_000,
                           read_tasks=40, shared_batch=True, typed=True),
    "bulk_event": Preset("bulk_event", {"CANONICAL_TRACK_EVENT": "COMPACT_EVENT"}, "bulk",
                         max_records=80_000, read_tasks=40, writers=1),
    "bulk_four": Preset("bulk_four", {k: v for k, v in COMPACT_FIVE.items() if k != "DETAIL_SOURCE_INFORMATION"},
                        "bulk", max_records=70_000, read_tasks=40, writers=1),
    "bulk_fifteen": Preset("bulk_fifteen", {**COMPACT_FIVE, **{f"PARTNER_ROLE_{i}": "COMPACT_PARTNER_ROLE"
                                                             for i in range(1, 11)}},
                           "bulk", max_records=5_000, read_tasks=40, writers=1),
    "backfill": Preset("backfill", {"ADDITIONAL_STATUS_CODES": "ADDITIONAL_STATUS_CODES"}, "jdbc",
                       start="earliest", max_records=5_000, read_tasks=25, load_time=False),
}


def kafka_source_options(preset: Preset, servers: str, topics: list[str], start: str | None = None) -> dict[str, str]:
    """Kafka options of a preset: several topics as one stream, its start, batch cap and read tasks."""
    return kafka_options(servers, list(preset.topics) or topics, starting_offsets=start or preset.start,
                         max_offsets_per_trigger=preset.max_records, min_partitions=preset.read_tasks)
