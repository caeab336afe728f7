"""Read many paths of an XML payload in one pass.

The values of all paths come back as one array, so a table's columns are plain
array accesses and documents are parsed once, whatever the number of columns.
Element and attribute names match whatever their namespace prefix.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shredkit.functions.xml import classify_payload

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Step:
    """An element on the way to some path: its children, and the places of its text and attributes in the result."""

    __slots__ = ("children", "text", "attributes")

    def __init__(self):
        self.children: dict[str, _Step] = {}
        self.text: int | None = None
        self.attributes: dict[str, int] = {}


def _steps(paths: list[str]) -> _Step:
    top = _Step()
    for place, path in enumerate(paths):
        step = top
        for name in path.strip("/").split("/"):
            if name.startswith("@"):
                step.attributes[name[1:]] = place
                break
            step = step.children.setdefault(name, _Step())
        else:
            step.text = place
    return top


def _local(name: str) -> str:
    return name.rpartition(":")[2]


def checked_reader(paths: list[str], whole_text: bool = False) -> Callable[[bytes | None], tuple[str | None, list[str] | None]]:
    """A function from a payload to its reject reason and the value of each path, from a single parse.

    Rejected payloads have no values, usable ones no reason; the reasons are those of
    :func:`shredkit.functions.xml.classify_payload`.

    By default that is every own text node (not '') or attribute value, joined by ','.  With ``whole_text`` it is all text
    inside the matching elements, descendants included, or the attribute if exactly one element matches.
    """
    top = _steps(paths)

    def read(payload: bytes | None) -> tuple[str | None, list[str] | None]:
        found: dict[int, list[str]] = {}
        open_steps: list[_Step | None] = [top]
        text: list[str] = []
        inside: list[int] = []

        def end_of_text(*_) -> None:
            """A text node ends at every tag, comment and processing instruction."""
            if text:
                found.setdefault(open_steps[-1].text, []).append("".join(text))
                text.clear()

        def on_start(name: str, attributes: dict[str, str]) -> None:
            if text:
                end_of_text()
            above = open_steps[-1]
            step = None if above is None else above.children.get(_local(name) if ":" in name else name)
            open_steps.append(step)
            if step is None:
                return
            if whole_text and step.text is not None:
                inside.append(step.text)
            if step.attributes:
                held = {_local(k): v for k, v in attributes.items() if not k.startswith("xmlns")}
                for attribute, place in step.attributes.items():
                    if whole_text or attribute in held:
                        found.setdefault(place, []).append(held.get(attribute, ""))

        def on_end(_name: str) -> None:
            if text:
                end_of_text()
            step = open_steps.pop()
            if whole_text and step is not None and step.text is not None:
                inside.pop()

        def on_own_text(data: str) -> None:
            step = open_steps[-1]
            if step is not None and step.text is not None:
                text.append(data)

        def on_any_text(data: str) -> None:
            for place in inside:
                found.setdefault(place, []).append(data)

        def listen(parser: expat.XMLParserType) -> None:
            parser.buffer_text = True
            parser.StartElementHandler, parser.EndElementHandler = on_start, on_end
            parser.CharacterDataHandler = on_any_text if whole_text else on_own_text
            parser.CommentHandler = parser.ProcessingInstructionHandler = end_of_text

        reason = classify_payload(payload, listen=listen)
        if reason is not None:
            return reason, None
        values = [""] * len(paths)
        for place, parts in found.items():
            if not whole_text:
                values[place] = ",".join(parts)
            elif "@" not in paths[place] or len(parts) == 1:
                values[place] = "".join(parts)
        return None, values

    return read


def path_reader(paths: list[str], whole_text: bool = False) -> Callable[[bytes], list[str]]:
    """A function from a usable payload to the value of each path, see :func:`checked_reader`."""
    read = checked_reader(paths, whole_text)
    return lambda document: read(document)[1]


def path_values(document: Column, paths: list[str], whole_text: bool = False) -> Column:
    """The values of all paths in a usable payload (binary), as :func:`path_reader` gives them; NULL for others."""
    return checked_values(document, paths, whole_text)["values"]


def checked_values(payload: Column, paths: list[str], whole_text: bool = False) -> Column:
    """Reject reason and values of all paths as a struct (reason, values): payloads go to Python, and are parsed, once."""
    kept = StructType([StructField("reason", StringType()), StructField("values", ArrayType(StringType()))])

    def read_all(payloads: pa.Array) -> pa.Array:
        read = checked_reader(paths, whole_text)
        reasons: list[str | None] = []

        def values() -> Iterator[list[str] | None]:
            for payload in payloads:
                reason, found = read(payload.as_py())
                reasons.append(reason)
                yield found

        held = pa.array(values(), pa.list_(pa.string()), size=len(payloads))
        return pa.StructArray.from_arrays([pa.array(reasons, pa.string()), held], ["reason", "values"])

    # Optimizer rules may copy a deterministic function into each of its readers.
    return F.arrow_udf(read_all, kept).asNondeterministic()(payload)
