"""Literal tables: one row per message in the comma-joining path dialect.

Each path column holds every match of its path in document order: the own
non-empty text nodes of matching elements, or the attribute values ('' kept),
joined by ','.  No match gives ''.  A NULL or empty payload gives a row of ''
path values; a payload that is not one well-formed notification gives no row.

Other column kinds: ``constant`` (a literal), ``copy`` (another column of the
row), ``message_key`` (XXH64 of the payload), ``row_hash`` (XXH64 of the row's
other values), ``unfilled`` (typed NULL) and ``load_time`` (one time per batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.functions.convert import flag_to_int
from shredkit.functions.paths import checked_values, path_values
from shredkit.functions.xml import message_key, xpath_attribute_list, xpath_text_list
from shredkit.operators.messages import usable_or_blank
from shredkit.sources.catalog import ColumnSpec, spark_type


def literal_path(doc: Column, path: str | None) -> Column:
    """All matches of an absolute path joined by ','; '' for no match or a blank payload.

    Exact reference evaluation: one XPath evaluation (and document parse) per path.
    """
    if not path or not path.startswith("/"):
        return F.lit("")
    last = path.rstrip("/").rsplit("/", 1)[-1]
    matches = xpath_attribute_list(doc, path) if last.startswith("@") else xpath_text_list(doc, path)
    return F.when(doc.isNull(), F.lit("")).otherwise(F.array_join(matches, ","))


class SharedParse:
    """One parse per record serving every path of one or many tables."""

    whole_text = False

    def __init__(self, paths: list[str | None]):
        self._places = {p: i for i, p in enumerate(sorted({p for p in paths if self.readable(p)}))}

    @staticmethod
    def readable(path: str | None) -> bool:
        """Whether a path can match at all."""
        return bool(path) and path.startswith("/")

    @property
    def empty(self) -> bool:
        return not self._places

    def path(self, path: str | None) -> Column:
        """Value of a path in a record with the parse attached; '' for no match or a blank payload."""
        if path not in self._places:
            return F.lit("")
        return F.coalesce(F.get("_values", F.lit(self._places[path])), F.lit(""))

    def attach(self, records: DataFrame) -> DataFrame:
        """Add the values of all paths (``_values``) to broker records.

        Records that are not prepared yet are checked and keyed on the way, without ``doc``: each is then parsed once in all.
        """
        if "reason" in records.columns:
            document = F.when(F.col("reason").isNull(), F.col("value"))
            return records.withColumn("_values", path_values(document, list(self._places), self.whole_text))
        read = records.withColumn("_read", checked_values(F.col("value"), list(self._places), self.whole_text))
        return read.withColumns({"reason": F.col("_read.reason"), "PK": message_key("value"), "_values": F.col("_read.values")}).drop("_read")


def literal_columns(specs: list[ColumnSpec], load_time: Column | None = None,
                    doc: Column | None = None, key: Column | None = None,
                    shared: SharedParse | None = None) -> list[Column]:
    """Column expressions of one literal table, in ordinal order.

    With ``shared``, paths are read from a parse attached by
    :meth:`SharedParse.attach`; without it every path is evaluated by XPath.
    """
    doc = F.col("doc") if doc is None else doc
    key = F.col("PK") if key is None else key
    load_time = F.current_timestamp() if load_time is None else load_time
    exprs: dict[str, Column] = {}
    for s in specs:
        kind = s.value_kind
        if kind == "path":
            value = shared.path(s.xml_path) if shared is not None else literal_path(doc, s.xml_path)
            exprs[s.column_name] = flag_to_int(value) if s.to_flag else value
        elif kind == "constant":
            exprs[s.column_name] = F.lit(s.constant_value).cast("string")
        elif kind == "message_key":
            exprs[s.column_name] = key
        elif kind == "unfilled":
            exprs[s.column_name] = F.lit(None).cast(spark_type(s.sql_type))
        elif kind == "load_time":
            exprs[s.column_name] = load_time.cast("timestamp")
    for s in specs:
        if s.value_kind == "copy":
            exprs[s.column_name] = exprs[s.constant_value]
    hashed = [exprs[s.column_name] for s in specs if s.column_name in exprs and s.value_kind != "load_time"]
    for s in specs:
        if s.value_kind == "row_hash":
            exprs[s.column_name] = F.xxhash64(*hashed)
    return [exprs[s.column_name].alias(s.column_name) for s in specs]


def literal_table(records: DataFrame, specs: list[ColumnSpec], load_time: Column | None = None,
                  exact: bool = False) -> DataFrame:
    """Shred broker records into one literal target table, with one parse per record.

    ``exact`` takes one parse per path instead, and needs prepared records.
    """
    if exact:
        return usable_or_blank(records).select(*literal_columns(specs, load_time))
    shared = SharedParse([s.xml_path for s in specs if s.value_kind == "path"])
    return usable_or_blank(shared.attach(records)).select(*literal_columns(specs, load_time, shared=shared))
