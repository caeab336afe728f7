"""Shredded tables against a brute-force ElementTree evaluation of the same catalog."""

import os

import pytest
from pyspark.sql import functions as F

import xml_oracle as oracle
from shredkit.functions.xml import classify_payload
from shredkit.plans import inputs, tables, views


def _records(spark, folder):
    rows = inputs.records(spark, folder).orderBy("topic", "partition", "offset").collect()
    return rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("target", ["ADDITIONAL_STATUS_CODES", "IDENTIFIER", "NOTIFICATION_TYPE",
                                    "PACKAGE_BATCH_CARD_VALUE_ADDED_SERVICE", "CANONICAL_TRACK_EVENT_REDUCED"])
def test_literal_table_matches_brute_force(spark, folder, target):
    specs = inputs.catalog(spark, folder)[target]
    paths = [s for s in specs if s.value_kind == "path" and not s.to_flag]
    expected = []
    for r in _records(spark, folder):
        reason = classify_payload(r.value)
        if reason not in (None, "null", "empty"):
            continue
        root = oracle.parse(r.value.decode("utf-8")) if reason is None else None
        expected.append(tuple(oracle.literal(root, s.xml_path) for s in paths))
    got = tables.literal(spark, folder, target).select(*[s.column_name for s in paths]).collect()
    assert sorted(tuple(g) for g in got) == sorted(expected)


@pytest.mark.parametrize("target", ["COMPACT_EVENT", "COMPACT_ROUTING", "COMPACT_MESSAGE_HEADER",
                                    "COMPACT_IDENTIFIER", "COMPACT_DETAIL_SOURCE"])
def test_compact_table_matches_brute_force(spark, folder, target):
    specs = inputs.catalog(spark, folder)[target]
    expected = []
    for r in _records(spark, folder):
        if classify_payload(r.value) is not None:
            continue
        root = oracle.parse(r.value.decode("utf-8"))
        expected.append(tuple(oracle.compact(root, s.xml_path) if s.value_kind == "path" else s.constant_value
                              for s in specs))
    got = tables.compact(spark, folder, target).collect()
    assert sorted(tuple(g) for g in got) == sorted(expected)


def test_events_normalized_matches_brute_force(spark, folder):
    expected = {}
    seen = set()
    for r in _records(spark, folder):
        pos = (r.topic, r.partition, r.offset)
        if pos in seen or classify_payload(r.value) is not None:
            continue
        seen.add(pos)
        root = oracle.parse(r.value.decode("utf-8"))
        evs = oracle.match(root, "/packageNotification/packageBatchCard/events/event")
        for i, e in enumerate(evs, 1):
            ids = [c.text for c in e if oracle.local(c.tag) == "id" and c.text]
            types = [c.text for c in e if oracle.local(c.tag) == "type" and c.text]
            expected[pos + (i,)] = (",".join(ids) or None, ",".join(types) or None)
    got = views.events_normalized(spark, folder).select(
        "topic", "partition", "offset", "event_pos", "EVENT_ID", "EVENT_TYPE").collect()
    assert {tuple(g[:4]): (g.EVENT_ID, g.EVENT_TYPE) for g in got} == expected
    assert len(got) == len(expected)


def test_reject_quarantine_matches_classifier(spark, folder):
    expected = sorted((r.topic, r.partition, r.offset, classify_payload(r.value))
                      for r in _records(spark, folder) if classify_payload(r.value) is not None)
    got = views.reject_quarantine(spark, folder).select("topic", "partition", "offset", "reason").collect()
    assert sorted(tuple(g) for g in got) == expected


def test_service_text_keeps_white_space_between_children(spark):
    from broker_rows import records_frame
    from shredkit.operators.messages import prepare
    from shredkit.operators.normalized import services

    # a made-up, pretty-printed notification
    service = "\n   EX1&amp;\n   <serviceStatus>on</serviceStatus>\n   <sourceDstid>7</sourceDstid>\n  "
    doc = ("<packageNotification><packageBatchCard><additionalInformation><services>\n <service>" + service +
           "</service><service>B2</service></services></additionalInformation></packageBatchCard></packageNotification>")
    rows = services(prepare(records_frame(spark, [doc]))).orderBy("service_pos").collect()
    assert [r.SERVICE_ABBREVIATION for r in rows] == ["\n   EX1&\n   \n   \n  ", "B2"]
    assert rows[0].SERVICE_STATUS == "on" and rows[0].SERVICE_SOURCE_DSTID == 7


def test_payloads_are_checked_once(spark, small):
    from shredkit.plans import views

    plan = views.events_normalized(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("ArrowEvalPython") == 1
