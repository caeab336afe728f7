"""Path counts are summed where documents are read."""

from __future__ import annotations

from broker_rows import records_frame
from shredkit.operators import coverage
from shredkit.operators.messages import prepare


def test_tasks_hand_over_sums_of_paths_not_paths_of_documents(spark):
    document = f"<packageNotification>{'<a x="1"><b/><b/></a>' * 3}</packageNotification>"
    records = records_frame(spark, [document] * 500).coalesce(1)
    path = "/packageNotification/a/b"
    catalog = spark.createDataFrame([("T", 1, path)], "target_table string, ordinal int, xml_path string")
    rows = {r.path: tuple(r)[1:] for r in coverage.path_coverage(prepare(records.unionByName(records)), catalog).collect()}
    assert rows[path] == (500, 3_000, 2, 1)
    assert rows["/packageNotification/a/@x"] == (500, 1_500, 1, 0)
    sums = prepare(records).select("value").mapInArrow(
        coverage.count_paths, "path string, records long, occurrences long, siblings long")
    assert sums.count() == len(rows)
