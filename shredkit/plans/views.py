"""Batch jobs over broker records: normalized tables, card views and feed monitoring."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shredkit.operators import cards, coverage, monitoring, normalized, positions, track_event
from shredkit.plans import inputs
from shredkit.sources.catalog import read_catalog


def events_normalized(spark: SparkSession, tables_dir: str):
    """One typed row per tracking event with card, sender, source, identifier and weight."""
    return normalized.events(inputs.prepared(spark, tables_dir))


def track_event_normalized(spark, tables_dir):
    """The canonical track event as one typed, corrected row per event, keyed lookups included."""
    specs = inputs.catalog(spark, tables_dir)["CANONICAL_TRACK_EVENT"]
    return track_event.track_events(inputs.prepared(spark, tables_dir), specs)


def status_codes_normalized(spark, tables_dir):
    """One row per additional status code of each event, type and value from the same element."""
    return normalized.status_codes(inputs.prepared(spark, tables_dir))


def status_code_pivot(spark, tables_dir):
    """One row per event with one column per known status type."""
    return normalized.status_code_pivot(inputs.prepared(spark, tables_dir))


def card_state_machines(spark, tables_dir):
    """Per message the card state machines and partner e-mail and SMS contacts."""
    return normalized.card_state_machines(inputs.prepared(spark, tables_dir))


def card_partners_normalized(spark, tables_dir):
    """One row per card-level partner."""
    return normalized.card_partners(inputs.prepared(spark, tables_dir))


def card_routing_normalized(spark, tables_dir):
    """One row per routing entry of each card partner."""
    return normalized.card_routing(inputs.prepared(spark, tables_dir))


def services_normalized(spark, tables_dir):
    """One typed row per value-added service of the card."""
    return normalized.services(inputs.prepared(spark, tables_dir))


def notification_header_normalized(spark, tables_dir):
    """One typed header row per message with a link to its triggering event."""
    return normalized.notification_header(inputs.prepared(spark, tables_dir))


def message_header_normalized(spark, tables_dir):
    """One typed row per message header of each event."""
    return normalized.message_headers(inputs.prepared(spark, tables_dir))


def identifiers_normalized(spark, tables_dir):
    """One row per package identifier of each event."""
    return normalized.identifiers(inputs.prepared(spark, tables_dir))


def event_partners_normalized(spark, tables_dir):
    """One row per partner named in each event."""
    return normalized.event_partners(inputs.prepared(spark, tables_dir))


def detail_sources_normalized(spark, tables_dir):
    """One row per detail-source entry of the triggering message of each event."""
    return normalized.detail_sources(inputs.prepared(spark, tables_dir))


def route_nodes_normalized(spark, tables_dir):
    """One row per computed route of each event: start node with first planned edge."""
    return normalized.route_nodes(inputs.prepared(spark, tables_dir))


def latest_card_state(spark, tables_dir):
    """One current row per card: newest version wins, late arrivals never overwrite."""
    return cards.latest_card_state(cards.card_versions(inputs.prepared(spark, tables_dir)))


def card_lineage_chains(spark, tables_dir):
    """Cards joined by predecessor and successor links, labelled by chain."""
    return cards.connected_chains(cards.card_links(inputs.prepared(spark, tables_dir)))


def parcel_timeline(spark, tables_dir):
    """Ordered distinct events per card across all messages."""
    return cards.parcel_timeline(cards.card_events(inputs.prepared(spark, tables_dir)))


def hub_transit_times(spark, tables_dir):
    """Seconds that parcels take from one reporting hub to the next, per pair of hubs."""
    return cards.hub_transit_times(cards.card_events(inputs.prepared(spark, tables_dir)))


def card_state_history(spark, tables_dir):
    """Every state of each card's machines with its validity period."""
    return cards.card_state_history(cards.state_changes(inputs.prepared(spark, tables_dir)))


def path_coverage(spark, tables_dir):
    """Paths that messages hold or columns declare, with how often they occur and are read."""
    return coverage.path_coverage(inputs.prepared(spark, tables_dir),
                                  read_catalog(spark, inputs.table_path(tables_dir, "column_paths")))


def hub_daily_parcels_approx(spark, tables_dir):
    """Events and estimated distinct cards per sending hub and day."""
    return monitoring.hub_daily_parcels(cards.card_events(inputs.prepared(spark, tables_dir)))


def ingest_lag_by_sender(spark, tables_dir):
    """Lag from event creation to record time per sending hub."""
    return monitoring.ingest_lag(cards.card_events(inputs.prepared(spark, tables_dir)))


def event_occurrences(spark, tables_dir):
    """How often each event id arrived and when it was first seen."""
    return monitoring.event_occurrences(cards.card_events(inputs.prepared(spark, tables_dir)))


def sender_hourly_counts(spark, tables_dir):
    """Events and records per sending hub and hour of arrival."""
    return monitoring.sender_hourly(cards.card_events(inputs.prepared(spark, tables_dir)))


def reject_quarantine(spark, tables_dir):
    """Every record that cannot be shredded, with the reason."""
    return monitoring.quarantine(inputs.prepared(spark, tables_dir))


def rejects_daily(spark, tables_dir):
    """Unusable records per topic, day and reason with their share."""
    return monitoring.rejects_daily(inputs.prepared(spark, tables_dir))


def replayed_payloads(spark, tables_dir):
    """Payloads that arrived under more than one record."""
    return monitoring.replayed(inputs.records(spark, tables_dir))


def redelivered_records(spark, tables_dir):
    """Broker positions delivered more than once."""
    return monitoring.redelivered(inputs.records(spark, tables_dir))


def partition_backlog(spark, tables_dir):
    """Committed and remaining records per topic partition of a stopped stream."""
    return monitoring.backlog(inputs.records(spark, tables_dir), inputs.committed_offsets(spark, tables_dir))


def lost_offset_ranges(spark, tables_dir):
    """Ranges of offsets that are missing from the stored feed, with the record times around them."""
    return positions.lost_ranges(positions.received(inputs.records(spark, tables_dir)),
                                 inputs.committed_offsets(spark, tables_dir))
