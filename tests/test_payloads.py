"""Payload checks and the two path dialects on hand-written documents."""

from pyspark.sql import functions as F

from broker_rows import records_frame
from shredkit.functions.xml import classify_payload
from shredkit.operators.compact import compact_path
from shredkit.operators.literal import literal_path
from shredkit.operators.messages import prepare

# Documents below are made up for the tests.
GOLDEN = """<?xml version="1.0"?>
<packageNotification>
  <id>9001</id>
  <packageBatchCard>
    <id>77</id>
    <events>
      <event><id>e1</id>
        <additionalStatusCode type="PALS_STATUS" value="OK"/>
        <additionalStatusCode type="PRODUCTION_FLAG" value=""/>
        <additionalStatusCode type="X"/>
        <messageHeader><sender>hub-a</sender><recipient>core</recipient></messageHeader>
        <packageInformation><measure><weight value="2.5" unit="kg"/></measure></packageInformation>
      </event>
      <event><id>e2</id>
        <packageInformation><measure><weight value="2.6" unit="kg"/></measure></packageInformation>
      </event>
    </events>
  </packageBatchCard>
</packageNotification>"""

ODD = [
    None,
    b"",
    b"   \n ",
    b"\xef\xbb\xbf<packageNotification/>",
    b"<packageNotification>\xff</packageNotification>",
    b'<!DOCTYPE packageNotification [<!ENTITY e "x">]><packageNotification>&e;</packageNotification>',
    b"<packageNotification><id>1</id>",
    b"<packageNotification/><packageNotification/>",
    b'<ns2:packageNotification xmlns:ns2="urn:x"><ns2:id>1</ns2:id></ns2:packageNotification>',
    b"<somethingElse/>",
    b'{"json": true}',
]
EXPECTED = [None if r is None else r for r in
            ["null", "empty", "empty", None, "encoding", "doctype", "malformed", "malformed", None, "root", "malformed"]]


def test_classify_payload_reasons():
    assert [classify_payload(p) for p in ODD] == EXPECTED


def test_prepare_matches_python_classifier(spark):
    got = prepare(records_frame(spark, ODD)).orderBy("offset").select("reason").collect()
    assert [r.reason for r in got] == EXPECTED


def _one(spark, doc, expr):
    df = prepare(records_frame(spark, [doc]))
    return df.select(expr(F.col("doc")).alias("v")).collect()[0].v


def test_literal_dialect_joins_matches(spark):
    p = "/packageNotification/packageBatchCard/events/event"
    assert _one(spark, GOLDEN, lambda d: literal_path(d, p + "/id")) == "e1,e2"
    assert _one(spark, GOLDEN, lambda d: literal_path(d, p + "/packageInformation/measure/weight/@value")) == "2.5,2.6"
    assert _one(spark, GOLDEN, lambda d: literal_path(d, p + "/additionalStatusCode/@value")) == "OK,"
    assert _one(spark, GOLDEN, lambda d: literal_path(d, p + "/hashValue")) == ""
    assert _one(spark, GOLDEN, lambda d: literal_path(d, "packageBatchCard/id")) == ""


def test_literal_dialect_keeps_text_nodes_exactly(spark):
    doc = ("<packageNotification><a>  x <![CDATA[<y>&]]> z</a><a/><a>&amp;ü</a>"
           "<b>\n  t1\n  <c>in</c>t2</b></packageNotification>")
    assert _one(spark, doc, lambda d: literal_path(d, "/packageNotification/a")) == "  x <y>& z,&ü"
    assert _one(spark, doc, lambda d: literal_path(d, "/packageNotification/b")) == "\n  t1\n  ,t2"


def test_literal_dialect_ignores_namespaces(spark):
    doc = '<n:packageNotification xmlns:n="urn:x"><n:id>5</n:id></n:packageNotification>'
    assert _one(spark, doc, lambda d: literal_path(d, "/packageNotification/id")) == "5"
    doc = '<packageNotification xmlns="urn:x"><id>6</id></packageNotification>'
    assert _one(spark, doc, lambda d: literal_path(d, "/packageNotification/id")) == "6"


def test_compact_dialect(spark):
    p = "/packageNotification/packageBatchCard/events/event"
    assert _one(spark, GOLDEN, lambda d: compact_path(d, p + "/id")) == "e1e2"
    assert _one(spark, GOLDEN, lambda d: compact_path(d, p + "/messageHeader")) == "hub-acore"
    # Two weights match, so a single attribute cannot be chosen.
    assert _one(spark, GOLDEN, lambda d: compact_path(d, p + "/packageInformation/measure/weight/@value")) == ""
    assert _one(spark, GOLDEN, lambda d: compact_path(d, "/packageNotification/packageBatchCard/id")) == "77"
    assert _one(spark, GOLDEN, lambda d: compact_path(d, p + "/messageHeader /sender")) == ""
    assert _one(spark, GOLDEN, lambda d: compact_path(d, p + "/0/@_type")) == ""
