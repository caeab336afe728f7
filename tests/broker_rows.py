"""Broker records built from payloads that a test makes up."""

from datetime import datetime, timezone


def records_frame(spark, payloads, topic="t", partition=0):
    """Broker records around the given payloads (bytes, str or None), one offset each."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((b"k%d" % i, value, topic, partition, i, datetime(2026, 5, 4, tzinfo=timezone.utc), 0))
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
