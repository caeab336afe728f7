"""Column expressions over XML payloads.

Everything here returns a ``Column`` so that it composes inside one ``select``
and stays in the JVM, except :func:`reject_reason`, which needs a real XML
well-formedness check that Spark does not offer without failing the task.
That check runs in Arrow batches on the executors.
"""

from __future__ import annotations

import sys
import xml.parsers.expat
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# The check runs in Python workers, which need not have this package
# installed; ship this module's functions with the UDF instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Root element every usable message must carry (namespace prefix ignored).
ROOT_ELEMENT = "packageNotification"

# Reject reasons, in the order in which they are tested.
REASONS = ("null", "empty", "encoding", "doctype", "malformed", "root")

_BOM = b"\xef\xbb\xbf"
_XML_SPACE = b" \t\r\n"


class _Doctype(Exception):
    pass


def classify_payload(raw: bytes | None, root: str = ROOT_ELEMENT,
                     listen: Callable[[xml.parsers.expat.XMLParserType], None] | None = None) -> str | None:
    """Return the reject reason of one payload, or None if it is a usable message.

    ``listen`` may set handlers on the parser, to read the document in the same pass.
    """
    if raw is None:
        return "null"
    if raw.startswith(_BOM):
        raw = raw[len(_BOM):]
    if not raw.strip(_XML_SPACE):
        return "empty"
    try:
        raw.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding"
    parser = xml.parsers.expat.ParserCreate(encoding="utf-8")
    if listen is not None:
        listen(parser)
    first: list[str] = []
    on_element = parser.StartElementHandler

    def on_doctype(*_args):
        raise _Doctype()

    def on_start(name, attributes):
        first.append(name)
        parser.StartElementHandler = on_element
        if on_element is not None:
            on_element(name, attributes)

    parser.StartDoctypeDeclHandler = on_doctype
    parser.StartElementHandler = on_start
    try:
        parser.Parse(raw, True)
    except _Doctype:
        return "doctype"
    except xml.parsers.expat.ExpatError:
        return "malformed"
    if not first or first[0].rsplit(":", 1)[-1] != root:
        return "root"
    return None


@arrow_udf(StringType())
def _reject_reason_udf(values: pa.Array) -> pa.Array:
    # One payload at a time leaves the batch's buffer, so a batch of large payloads isn't held twice.
    return pa.array((classify_payload(v.as_py()) for v in values), pa.string(), size=len(values))


# A filter on the reason would otherwise be pushed below it with a copy of the
# check, and every payload would be checked twice.
_reject_reason_udf = _reject_reason_udf.asNondeterministic()


def reject_reason(value: Column | str = "value") -> Column:
    """Reason a binary payload cannot be shredded, NULL for a usable message.

    Reasons, first that applies: null, empty (no bytes or only white space),
    encoding (not UTF-8), doctype, malformed (not exactly one well-formed
    document), root (root element is not ``packageNotification``).
    """
    return _reject_reason_udf(F.col(value) if isinstance(value, str) else value)


def message_key(value: Column | str = "value") -> Column:
    """64-bit XXH64 (seed 42) of the payload bytes; equal payloads share a key, NULL gives 42."""
    return F.xxhash64(F.col(value) if isinstance(value, str) else value)


def payload_text(value: Column | str = "value") -> Column:
    """Payload bytes read as UTF-8 text with a leading byte-order mark removed."""
    col = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(col.cast("string"), "^﻿", "")


def inline_cdata(text: Column) -> Column:
    """Rewrite CDATA sections as escaped character data.

    The XPath evaluator reports only the first physical node of a text run,
    so ``a<![CDATA[b]]>c`` would read as ``a``.  Escaping CDATA content turns
    the run into one text node without changing the document's meaning.
    """
    parts = F.split(text, r"<!\[CDATA\[", -1)

    def rewrite(part: Column) -> Column:
        body = F.substring_index(part, "]]>", 1)
        rest = F.substring(part, F.length(body) + 4, F.length(part))
        escaped = F.replace(F.replace(F.replace(body, F.lit("&"), F.lit("&amp;")),
                                      F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
        return F.concat(escaped, rest)

    rewritten = F.concat(
        F.element_at(parts, 1),
        F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), rewrite), ""),
    )
    return F.when(F.instr(text, "<![CDATA[") > 0, rewritten).otherwise(text)


def xpath_text_list(doc: Column, path: str) -> Column:
    """Own non-empty text nodes of every element matching an absolute path, in document order."""
    return F.xpath(doc, F.lit(path.rstrip("/") + "/text()"))


def xpath_attribute_list(doc: Column, path: str) -> Column:
    """Value of one attribute (``.../@name``) on every matching element; '' values kept."""
    return F.xpath(doc, F.lit(path))


def xpath_subtree_text(doc: Column, path: str) -> Column:
    """All text under every matching element, descendants included, concatenated in document order."""
    return F.array_join(F.xpath(doc, F.lit(path.rstrip("/") + "//text()")), "")


def xpath_single_attribute(doc: Column, element_path: str, attribute: str) -> Column:
    """The attribute's value when exactly one element matches, else ''."""
    count = F.xpath_int(doc, F.lit(f"count({element_path})"))
    value = F.xpath_string(doc, F.lit(f"{element_path}/@{attribute}"))
    return F.when(count == 1, F.coalesce(value, F.lit(""))).otherwise(F.lit(""))
