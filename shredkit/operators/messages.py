"""Message preparation: classify, decode and key broker records once.

Every shredding job starts from :func:`prepare`, which adds

* ``reason``: why the payload cannot be shredded (NULL for a usable message),
* ``PK``: the XXH64 message key of the payload bytes,
* ``doc``: the payload as parse-ready text (BOM removed, CDATA inlined),
  NULL unless the payload is usable.

Preparing once and projecting every table from the result means the
well-formedness check runs once per record whatever the number of targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredkit.functions.xml import inline_cdata, message_key, payload_text, reject_reason

BLANK_REASONS = ("null", "empty")
RECORD_KEY = ["topic", "partition", "offset"]


def prepare(records: DataFrame, value_col: str = "value") -> DataFrame:
    reason = reject_reason(value_col)
    out = records.withColumn("reason", reason).withColumn("PK", message_key(value_col))
    return out.withColumn(
        "doc",
        F.when(F.col("reason").isNull(), inline_cdata(payload_text(value_col))),
    )


def usable(prepared: DataFrame) -> DataFrame:
    """Records holding one well-formed notification."""
    return prepared.where(F.col("reason").isNull())


def usable_or_blank(prepared: DataFrame) -> DataFrame:
    """Usable records plus NULL or empty payloads (which shred to all-empty rows)."""
    return prepared.where(F.col("reason").isNull() | F.col("reason").isin(*BLANK_REASONS))


def once(df: DataFrame) -> DataFrame:
    """One row per broker position."""
    return df.dropDuplicates(RECORD_KEY)


def rejected(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("reason").isNotNull())
