"""Typed and linked loads, conversions to declared types, and card state kept by a stream."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shredkit.operators.conform import XML_SPACE, conversion_failure, typed
from shredkit.plans import loads, views


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


VALUES = [
    ("int", " +7\n", 7), ("int", "2147483648", "type"), ("smallint", "1.0", "type"), ("int", " \t", None),
    ("float", "-1.5e3", -1500.0), ("float", "1,5", "type"), ("date", "2026-02-28+01:00", date(2026, 2, 28)),
    ("date", "2026-02-30", "type"), ("datetime2(7)", "2026-05-04T01:00:00.1234567+02:00", datetime(2026, 5, 3, 23, 0, 0, 123456)),
    ("time(7)", "24:00:00", "type"), ("time(7)", "23:59:59.5", "23:59:59.5"), ("nchar(1)", " x ", " x "),
    ("nchar(1)", "xy", "length"), ("varchar(max)", " ", " "), ("varchar(3)", "", None),
]


def test_values_fit_their_declared_type_or_fail(spark):
    for sql_type, text, expected in VALUES:
        value, failure = spark.range(1).select(
            typed(F.lit(text), sql_type), conversion_failure(F.lit(text), F.lit(sql_type), XML_SPACE)).first()
        failed = expected in ("type", "length")
        assert (value, failure) == ((None, expected) if failed else (expected, None)), (sql_type, text)


def test_card_state_stream_equals_batch(spark, odd):
    streamed, batch = loads.latest_card_state_stream(spark, odd), views.latest_card_state(spark, odd)
    assert sorted(map(tuple, streamed.select(*batch.columns).collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
