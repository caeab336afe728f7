"""Compact tables: one row per usable message in the concatenating path dialect.

A path is followed child element by child element from the root, by name.
An element path yields all text inside all matches, descendants included,
concatenated in document order with no separator.  An attribute path yields
the value when exactly one element matches, else ''.  No match gives ''.
A step containing a space, or one that is not an element name, matches
nothing.  Only usable messages give rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.functions.xml import xpath_single_attribute, xpath_subtree_text
from shredkit.operators.literal import SharedParse
from shredkit.operators.messages import usable
from shredkit.sources.catalog import ColumnSpec

_NAME = re.compile(r"^[A-Za-z_][\w.\-]*$")


def _usable_steps(path: str | None) -> tuple[list[str], str | None] | None:
    if not path or not path.startswith("/"):
        return None
    steps = path[1:].split("/")
    attribute = steps[-1][1:] if steps[-1].startswith("@") else None
    elements = steps[:-1] if attribute is not None else steps
    if not elements or not all(_NAME.match(s) for s in elements):
        return None
    if attribute is not None and not _NAME.match(attribute):
        return None
    return elements, attribute


def compact_path(doc: Column, path: str | None) -> Column:
    """Value of a path by one XPath evaluation (and document parse) of its own."""
    parts = _usable_steps(path)
    if parts is None:
        return F.lit("")
    element_path, attribute = "/" + "/".join(parts[0]), parts[1]
    if attribute is None:
        return xpath_subtree_text(doc, element_path)
    return xpath_single_attribute(doc, element_path, attribute)


class CompactParse(SharedParse):
    """Compact paths read from one shared parse."""

    whole_text = True

    @staticmethod
    def readable(path: str | None) -> bool:
        return _usable_steps(path) is not None


def compact_columns(specs: list[ColumnSpec], doc: Column | None = None,
                    shared: CompactParse | None = None) -> list[Column]:
    doc = F.col("doc") if doc is None else doc
    out = []
    for s in specs:
        if s.value_kind == "path":
            value = shared.path(s.xml_path) if shared is not None else compact_path(doc, s.xml_path)
        elif s.value_kind == "constant":
            value = F.lit(s.constant_value).cast("string")
        else:
            value = F.lit(None).cast("string")
        out.append(value.alias(s.column_name))
    return out


def compact_table(records: DataFrame, specs: list[ColumnSpec], exact: bool = False) -> DataFrame:
    """Shred broker records into one compact table, with one parse per record (``exact``: per path, of prepared records)."""
    if exact:
        return usable(records).select(*compact_columns(specs))
    shared = CompactParse([s.xml_path for s in specs if s.value_kind == "path"])
    return usable(shared.attach(records)).select(*compact_columns(specs, shared=shared))


def compact_struct(specs: list[ColumnSpec], doc: Column) -> Column:
    """The compact row of one document as a struct, NULL when ``doc`` is NULL."""
    return F.when(doc.isNotNull(), F.struct(*compact_columns(specs, doc)))
