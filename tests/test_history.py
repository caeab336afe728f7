"""Card histories, hub moves and path profiles against plain Python over the same messages."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from xml_oracle import local, match, parse

from shredkit.functions.xml import classify_payload
from shredkit.plans import inputs, views


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def documents(spark, odd):
    """Usable records in order of position: ((topic, partition, offset), timestamp, root element)."""
    rows = {(r.topic, r.partition, r.offset): r for r in inputs.records(spark, odd).collect()}
    return [(k, rows[k].timestamp, parse(bytes(rows[k].value).decode("utf-8")))
            for k in sorted(rows) if classify_payload(rows[k].value) is None]


def _text(node, path):
    own = [n.text or "" for n in match(node, f"{local(node.tag)}/{path}")]
    return ",".join(t for t in own if t) or None


def _time(text):
    """ISO text as UTC without zone; fractions past six digits dropped."""
    if text is None:
        return None
    try:
        head, zone = text[:19], text[19:]
        value = datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
        if zone.startswith("."):
            digits = zone[1:].rstrip("Z").split("+")[0].split("-")[0]
            value += timedelta(microseconds=int(digits[:6].ljust(6, "0")))
            zone = zone[1 + len(digits):]
        if zone not in ("", "Z"):
            shift = timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
            value += -shift if zone[0] == "+" else shift
        return value
    except ValueError:
        return None


def test_hub_transit_times(spark, odd, documents):
    first = {}
    for _key, _at, root in documents:
        for card in match(root, "packageNotification/packageBatchCard"):
            for event in match(card, "packageBatchCard/events/event"):
                if _text(card, "id") and _text(event, "id"):
                    first.setdefault((_text(card, "id"), _text(event, "id")),
                                     (_time(_text(event, "creationTimestamp")), _text(event, "messageHeader/sender")))
    timeline = defaultdict(list)
    for (card, event), (at, hub) in first.items():
        if at and hub:
            timeline[card].append((at, event, hub))
    moves = defaultdict(list)
    for card, events in timeline.items():
        events.sort()
        for (a, _, x), (b, _, y) in zip(events, events[1:]):
            if x != y:
                moves[x, y].append((card, (b - a).total_seconds()))
    got = {(r.from_hub, r.to_hub): r for r in views.hub_transit_times(spark, odd).collect()}
    assert set(got) == set(moves) and moves
    for pair, found in moves.items():
        seconds = [s for _, s in found]
        assert (got[pair].moves, got[pair].cards) == (len(found), len({c for c, _ in found}))
        assert [got[pair].min_s, got[pair].max_s, got[pair].avg_s] == pytest.approx(
            [min(seconds), max(seconds), sum(seconds) / len(seconds)])


def test_card_state_history(spark, odd, documents):
    changes = defaultdict(dict)
    for key, at, root in documents:
        for card in match(root, "packageNotification/packageBatchCard"):
            for pos, m in enumerate(match(card, "packageBatchCard/stateMachine")):
                kind, state, since = _text(m, "type"), _text(m, "state"), _time(_text(m, "lastStateChangeTimestamp"))
                if _text(card, "id") and kind and state and since:
                    known = changes[_text(card, "id"), kind]
                    known[since] = max(known.get(since, ()), ((at, key, pos), state))
    expected = set()
    for (card, kind), known in changes.items():
        times = sorted(known)
        expected |= {(card, kind, a, b, known[a][1]) for a, b in zip(times, times[1:] + [None])}
    got = [tuple(r) for r in views.card_state_history(spark, odd).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_path_coverage(spark, odd, documents):
    records, occurrences, siblings = Counter(), Counter(), Counter()

    def walk(node, path, held):
        held.add(path)
        occurrences[path] += 1
        for name in node.attrib:
            held.add(f"{path}/@{local(name)}")
            occurrences[f"{path}/@{local(name)}"] += 1
            siblings[f"{path}/@{local(name)}"] = 1
        for name, n in Counter(local(c.tag) for c in node).items():
            siblings[f"{path}/{name}"] = max(siblings[f"{path}/{name}"], n)
        for child in node:
            walk(child, f"{path}/{local(child.tag)}", held)

    for _key, _at, root in documents:
        held = set()
        siblings[f"/{local(root.tag)}"] = 1
        walk(root, f"/{local(root.tag)}", held)
        records.update(held)
    columns = spark.read.parquet(inputs.table_path(odd, "column_paths")).where("xml_path is not null").collect()
    mapped = Counter(c.xml_path for c in columns)
    expected = {(p, records[p], occurrences[p], siblings[p] or None, mapped[p]) for p in {*records, *mapped}}
    got = [tuple(r) for r in views.path_coverage(spark, odd).collect()]
    assert len(got) == len(expected) and set(got) == expected
