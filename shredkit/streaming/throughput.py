"""Messages, seconds and rate of a write, counted while it runs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def measured_write(rows: DataFrame, write: Callable[[DataFrame], None]) -> DataFrame:
    """Write the rows and return one row: rows, seconds and rate.

    ``write`` may derive others from them, but has to run exactly one Spark job that reads them all.  They are counted as
    they pass, so nothing is read twice.
    """
    seen = Observation()
    began = time.perf_counter()
    write(rows.observe(seen, F.count(F.lit(1)).alias("rows")))
    count, seconds = seen.get["rows"], max(time.perf_counter() - began, 1e-6)
    return rows.sparkSession.createDataFrame([(count, seconds, count / seconds)], "rows bigint, seconds double, rate double")
