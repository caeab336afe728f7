"""Values are checked against their declared columns without reading the declaration for each value."""

from __future__ import annotations

from broker_rows import records_frame
from shredkit.operators import conform
from shredkit.operators.literal import SharedParse
from shredkit.operators.messages import prepare
from shredkit.sources.catalog import ColumnSpec


def test_declared_types_are_read_once_per_column(spark):
    path = "/packageNotification/a"
    specs = [ColumnSpec("T", "xpath", i, name, kind, "path", path, None, None, False)
             for i, (name, kind) in enumerate([("N", " INT "), ("C", "nvarchar(2)"), ("V", "varchar(max)")])]
    parse = SharedParse([path])
    failed = conform.FailedValues({"T": specs}, parse)
    assert "sql_type" not in str(failed.reason)
    records = records_frame(spark, [f"<packageNotification><a>{v}</a></packageNotification>" for v in ("12", "123", "ab")])
    rows = failed.rows(parse.attach(prepare(records))).select("offset", "column_name", "raw_value", "reason").collect()
    assert sorted(map(tuple, rows)) == [(1, "C", "123", "length"), (2, "N", "ab", "type")]
