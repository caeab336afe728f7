"""Many paths read from a document in one pass, and streams that keep their rows off the driver."""

import os

from broker_rows import records_frame
from pyspark.sql import functions as F

from shredkit.functions.paths import path_reader
from shredkit.operators.literal import SharedParse
from shredkit.operators.messages import prepare, usable_or_blank
from shredkit.plans import inputs, loads

# Made up for the test: mixed content, a comment, CDATA, prefixes and a repeated attribute.
DOCUMENT = (b'\xef\xbb\xbf<n:packageNotification xmlns:n="u"><a k="1">x&amp;<![CDATA[<y>]]><b>in</b> z<!-- - -->w</a>'
            b'<n:a n:k=""> </n:a><c k="2"/></n:packageNotification>')
PATHS = [f"/packageNotification/{p}" for p in ("a", "a/@k", "a/b", "c/@k", "c", "c/@none", "a/b/d")]


def test_all_paths_are_read_in_one_pass():
    assert path_reader(PATHS)(DOCUMENT) == ["x&<y>, z,w, ", "1,", "in", "2", "", "", ""]
    assert path_reader(PATHS, whole_text=True)(DOCUMENT) == ["x&<y>in zw ", "", "in", "2", "", "", ""]


def test_shared_parse_evaluates_no_path_on_its_own(spark):
    parse = SharedParse(PATHS)
    rows = parse.attach(prepare(records_frame(spark, [DOCUMENT, None, b"<open>"]))).select(*[parse.path(p) for p in PATHS])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "xpath" not in plan and "from_xml" not in plan
    assert [r[0] for r in rows.collect()] == ["x&<y>, z,w, ", "", ""]


def test_payloads_are_checked_and_read_in_one_step(spark):
    payloads = [DOCUMENT, None, " ", b"<open>", b"<a/>", b"\xff", "<!DOCTYPE packageNotification><packageNotification/>"]
    records, parse = records_frame(spark, payloads), SharedParse(PATHS)
    columns = ["offset", "reason", "PK", F.array(*[parse.path(p) for p in PATHS]).alias("found")]
    once = usable_or_blank(parse.attach(records)).select(*columns)
    assert once._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    twice = usable_or_blank(parse.attach(prepare(records))).select(*columns)
    assert once.sort("offset").collect() == twice.sort("offset").collect()
    reasons = [r.reason for r in parse.attach(records).sort("offset").collect()]
    assert reasons == [None, "null", "empty", "malformed", "root", "encoding", "doctype"]


def test_preview_rows_are_not_kept_by_the_driver(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = loads.preview_stream(spark, folder, "preview_of_odd")
    assert "InMemoryRelation" in table._jdf.queryExecution().withCachedData().toString()
    assert "MemoryPlan" not in table._jdf.queryExecution().analyzed().toString()
    want = inputs.records(spark, folder).select(F.col("value").cast("string").alias("value"), F.xxhash64("value").alias("PK"))
    got = spark.table("preview_of_odd")
    assert got.columns == ["value", "PK"] and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
