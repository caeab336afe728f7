"""The column-to-path catalog that declares every target table.

A catalog row says, for one output column of one target table, where its
value comes from (a path, a constant, the message key, a row hash, ...) and
which SQL type the target declares.  The catalog is configuration: one row
per output column, a few hundred rows in all, so it is read once on the
driver to build the column expressions of a plan.  Message data never takes
that route.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CATALOG_COLUMNS = (
    "target_table", "dialect", "ordinal", "column_name", "sql_type", "value_kind",
    "xml_path", "constant_value", "lookup_path", "to_flag",
)


@dataclass(frozen=True)
class ColumnSpec:
    target_table: str
    dialect: str
    ordinal: int
    column_name: str
    sql_type: str
    value_kind: str
    xml_path: str | None
    constant_value: str | None
    lookup_path: str | None
    to_flag: bool


_SIZED = re.compile(r"^\s*(n?varchar|n?char)\s*\(\s*(\d+|max)\s*\)\s*$", re.IGNORECASE)


def spark_type(sql_type: str) -> str:
    """Spark SQL type name for a declared SQL Server column type."""
    t = sql_type.strip().lower()
    if _SIZED.match(t) or t.startswith("time"):
        return "string"
    base = t.split("(")[0].strip()
    return {
        "bigint": "bigint",
        "int": "int",
        "smallint": "smallint",
        "float": "double",
        "date": "date",
        "datetime2": "timestamp_ntz",
        "datetime": "timestamp_ntz",
    }.get(base, "string")


def max_length(sql_type: str) -> int | None:
    """Declared character limit of varchar(n), char(n) and nchar(n); None otherwise."""
    m = _SIZED.match(sql_type)
    if not m or m.group(2).lower() == "max":
        return None
    return int(m.group(2))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CATALOG_COLUMNS)


def load_catalog(catalog: DataFrame) -> dict[str, list[ColumnSpec]]:
    """Column specs per target table, in ordinal order (one spec per ordinal).

    The catalog has one row per declared column, whatever the size of the feed.
    """
    rows = catalog.dropDuplicates(["target_table", "ordinal"]).collect()
    tables: dict[str, list[ColumnSpec]] = {}
    for r in rows:
        spec = ColumnSpec(
            r["target_table"], r["dialect"], int(r["ordinal"]), r["column_name"], r["sql_type"],
            r["value_kind"], r["xml_path"], r["constant_value"], r["lookup_path"], bool(r["to_flag"]),
        )
        tables.setdefault(spec.target_table, []).append(spec)
    for specs in tables.values():
        specs.sort(key=lambda s: s.ordinal)
    return tables


def targets(tables: dict[str, list[ColumnSpec]], dialect: str) -> list[str]:
    return sorted(t for t, specs in tables.items() if specs and specs[0].dialect == dialect)
