"""SQL functions: the compact extractors callable from SQL as functions of the payload text.

Each concatenating-dialect target becomes a temporary SQL function named
after the lower-cased target, returning a struct of its fields, or NULL for
a NULL or unusable payload.  The bodies are plain SQL over built-in XPath
functions, so queries that call them stay in the JVM apart from the shared
well-formedness check.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from shredkit.functions.xml import _reject_reason_udf
from shredkit.sources.catalog import ColumnSpec

_NAME = re.compile(r"^[A-Za-z_][\w.\-]*$")

# Parse-ready text: leading byte-order mark removed, CDATA sections escaped.
_DOC_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION shred_doc(xml STRING) RETURNS STRING RETURN
  CASE WHEN instr(regexp_replace(xml, '^\\x{FEFF}', ''), '<![CDATA[') = 0
       THEN regexp_replace(xml, '^\\x{FEFF}', '')
       ELSE concat(
         element_at(split(regexp_replace(xml, '^\\x{FEFF}', ''), '<!\\[CDATA\\[', -1), 1),
         array_join(transform(
           slice(split(regexp_replace(xml, '^\\x{FEFF}', ''), '<!\\[CDATA\\[', -1), 2,
                 size(split(regexp_replace(xml, '^\\x{FEFF}', ''), '<!\\[CDATA\\[', -1))),
           p -> concat(
             replace(replace(replace(substring_index(p, ']]>', 1), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
             substring(p, length(substring_index(p, ']]>', 1)) + 4))), ''))
  END
"""


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_sql(spec: ColumnSpec) -> str:
    if spec.value_kind == "constant":
        return _quote(spec.constant_value or "")
    if spec.value_kind != "path" or not spec.xml_path or not spec.xml_path.startswith("/"):
        return "''"
    steps = spec.xml_path[1:].split("/")
    attribute = steps[-1][1:] if steps[-1].startswith("@") else None
    elements = steps[:-1] if attribute is not None else steps
    if not elements or not all(_NAME.match(s) for s in elements) or (attribute is not None and not _NAME.match(attribute)):
        return "''"
    path = "/" + "/".join(elements)
    if attribute is None:
        return f"array_join(xpath(d, {_quote(path + '//text()')}), '')"
    return (f"CASE WHEN xpath_int(d, {_quote(f'count({path})')}) = 1 "
            f"THEN coalesce(xpath_string(d, {_quote(f'{path}/@{attribute}')}), '') ELSE '' END")


def register_extractors(spark: SparkSession, tables: dict[str, list[ColumnSpec]]) -> list[str]:
    """Register one SQL function per concatenating-dialect target; returns the function names."""
    spark.udf.register("xml_reject_reason", _reject_reason_udf)
    spark.sql(_DOC_FUNCTION)
    names = []
    for target, specs in sorted(tables.items()):
        if not specs or specs[0].dialect != "dom":
            continue
        name = target.lower()
        fields = ", ".join(f"`{s.column_name}` STRING" for s in specs)
        values = ", ".join(f"{_quote(s.column_name)}, {_column_sql(s)}" for s in specs)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_of_doc(d STRING) RETURNS STRUCT<{fields}> "
                  f"RETURN named_struct({values})")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(xml STRING) RETURNS STRUCT<{fields}> RETURN "
            f"CASE WHEN xml IS NOT NULL AND is_valid_utf8(xml) AND xml_reject_reason(encode(xml, 'UTF-8')) IS NULL "
            f"THEN {name}_of_doc(shred_doc(xml)) END"
        )
        names.append(name)
    return names
