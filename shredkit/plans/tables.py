"""Batch jobs that shred broker records into the declared target tables.

Literal tables (comma-joining dialect) and compact tables (concatenating
dialect) are both driven by the column catalog; the functions here bind a
catalog target to a job name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.operators.compact import compact_table
from shredkit.operators.literal import literal_table
from shredkit.plans import inputs


def literal(spark: SparkSession, tables_dir: str, target: str, load_time=None) -> DataFrame:
    specs = inputs.catalog(spark, tables_dir)[target]
    return literal_table(inputs.spread_records(spark, tables_dir), specs, load_time)


def compact(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    specs = inputs.catalog(spark, tables_dir)[target]
    return compact_table(inputs.spread_records(spark, tables_dir), specs)


def status_codes(spark, tables_dir):
    """Additional status code types and values of each message, keyed by the message."""
    return literal(spark, tables_dir, "ADDITIONAL_STATUS_CODES")


def notification_header(spark, tables_dir):
    """Notification id, creation time, manual flag and triggering event of each message."""
    return literal(spark, tables_dir, "CANONICAL_TRACK_EVENT_NOTIFICATION_HEADER")


def route_node(spark, tables_dir):
    """Start node of the computed route of each message."""
    return literal(spark, tables_dir, "COMPUTED_ROUTE_NODE")


def detail_source(spark, tables_dir):
    """Detail-source type and value pairs of the triggering message of each event."""
    return literal(spark, tables_dir, "DETAIL_SOURCE_INFORMATION")


def identifier(spark, tables_dir):
    """Package identifier type, value and status of each message."""
    return literal(spark, tables_dir, "IDENTIFIER")


def message_header(spark, tables_dir):
    """Message header text, device, software, data source, format and processing times."""
    return literal(spark, tables_dir, "MESSAGE_HEADER")


def notification_type(spark, tables_dir):
    """Notification type name with its already-sent and synthetic-state-change flags."""
    return literal(spark, tables_dir, "NOTIFICATION_TYPE")


def card_partner(spark, tables_dir):
    """Card-level partner roles, names, addresses and contacts."""
    return literal(spark, tables_dir, "PACKAGE_BATCH_CARD_PARTNER_INFORMATION")


def card_routing(spark, tables_dir):
    """Routing type and code of card-level partners."""
    return literal(spark, tables_dir, "PACKAGE_BATCH_CARD_ROUTING_INFORMATION")


def card_services(spark, tables_dir):
    """Value-added services of the card (text mixed with child elements)."""
    return literal(spark, tables_dir, "PACKAGE_BATCH_CARD_VALUE_ADDED_SERVICE")


def event_partner(spark, tables_dir):
    """Event-level partner person, address, coordinates, facility and contacts."""
    return literal(spark, tables_dir, "PARTNER_INFORMATION")


def partner_routing(spark, tables_dir):
    """Routing type and code of event-level partners."""
    return literal(spark, tables_dir, "PARTNER_ROUTING_INFORMATION")


def route_edge(spark, tables_dir):
    """First planned route edge: id, cut-off, product and duration."""
    return literal(spark, tables_dir, "SOLLWEG_EDGE")


def track_event(spark, tables_dir):
    """The full 192-column canonical track event row of each message."""
    return literal(spark, tables_dir, "CANONICAL_TRACK_EVENT")


def batch_card(spark, tables_dir):
    """The parcel master record (package batch card) of each message."""
    return literal(spark, tables_dir, "PACKAGE_BATCH_CARD")


def reduced_event(spark, tables_dir):
    """The reduced 39-column track event row of each message."""
    return literal(spark, tables_dir, "CANONICAL_TRACK_EVENT_REDUCED")


def compact_event(spark, tables_dir):
    """The 35-field compact event of each usable message."""
    return compact(spark, tables_dir, "COMPACT_EVENT")


def compact_routing(spark, tables_dir):
    """Card partner roles and address parts, repeats concatenated."""
    return compact(spark, tables_dir, "COMPACT_ROUTING")


def compact_detail_source(spark, tables_dir):
    """Triggering-message detail-source type and value."""
    return compact(spark, tables_dir, "COMPACT_DETAIL_SOURCE")


def compact_identifier(spark, tables_dir):
    """Package identifier type, value and status with two constant flags."""
    return compact(spark, tables_dir, "COMPACT_IDENTIFIER")


def compact_message_header(spark, tables_dir):
    """Header text, device, source and format fields."""
    return compact(spark, tables_dir, "COMPACT_MESSAGE_HEADER")


def compact_partner_role(spark, tables_dir):
    """Card partner roles concatenated into one column."""
    return compact(spark, tables_dir, "COMPACT_PARTNER_ROLE")


def backfill_status_codes(spark, tables_dir):
    """Status code rows of the whole backlog with the load time left NULL."""
    return literal(spark, tables_dir, "ADDITIONAL_STATUS_CODES", load_time=F.lit(None).cast("timestamp"))
