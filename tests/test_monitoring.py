"""Feed monitoring queries against their reference SQL and brute-force versions."""

import math
import os

import duckdb
import pytest

from shredkit.operators.conform import TARGET_COLUMNS_SQL
from shredkit.plans import admin, loads, views


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("tracking_messages", "committed_offsets", "column_paths", "landing_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def cell(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return v
    return sorted((tuple(cell(c) for c in r) for r in rows), key=repr)


def test_target_columns_match_sql(spark, folder):
    got = admin.create_target_tables(spark, folder, namespace="shredkit_test_targets").collect()
    assert _norm(got) == _norm(_duck(folder, TARGET_COLUMNS_SQL))


def test_parcel_timeline_ranks_are_dense(spark, folder):
    rows = views.parcel_timeline(spark, folder).collect()
    by_card = {}
    for r in rows:
        by_card.setdefault(r.PSLZ_ID, []).append(r)
    for card, evs in by_card.items():
        assert sorted(e.seq for e in evs) == list(range(1, len(evs) + 1))
        ordered = sorted(evs, key=lambda e: (e.CREATION_TIMESTAMP is None, e.CREATION_TIMESTAMP or 0, e.EVENT_ID))
        assert [e.seq for e in ordered] == list(range(1, len(evs) + 1))
