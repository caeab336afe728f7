"""Parse a notification once with ``from_xml`` and navigate the result.

The parse schema is derived from the paths a job asks for, so the parser
materialises only what is read.  Every element is declared repeated (an
array), because a scalar field silently keeps only the last repeat, and
every leaf is a string.  Paths are relative to the root element and use
``/`` steps; a last step ``@name`` selects an attribute and ``#raw`` asks
for an element's inner markup (for subtree text).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSE_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
}


@dataclass
class _Node:
    attrs: set[str] = field(default_factory=set)
    children: dict[str, "_Node"] = field(default_factory=dict)
    raw: bool = False

    @property
    def simple(self) -> bool:
        return not self.attrs and not self.children


class NotificationSchema:
    """Parse schema for a set of paths under the root element."""

    def __init__(self, paths: list[str]):
        self.root = _Node()
        for p in paths:
            self._add(p)

    def _add(self, path: str) -> None:
        node = self.root
        steps = [s for s in path.strip("/").split("/") if s]
        for i, step in enumerate(steps):
            if step.startswith("@"):
                node.attrs.add(step[1:])
                return
            if step == "#raw":
                node.raw = True
                return
            node = node.children.setdefault(step, _Node())

    def node(self, path: str) -> _Node:
        node = self.root
        for step in [s for s in path.strip("/").split("/") if s]:
            node = node.children[step]
        return node

    @staticmethod
    def _ddl(node: _Node) -> str:
        if node.raw:
            return "array<string>"
        if node.simple:
            return "array<string>"
        fields = [f"`@{a}`: string" for a in sorted(node.attrs)]
        fields.append("`#text`: array<string>")
        fields += [f"`{name}`: {NotificationSchema._ddl(child)}" for name, child in sorted(node.children.items())]
        return f"array<struct<{', '.join(fields)}>>"

    def ddl(self) -> str:
        fields = [f"`@{a}` string" for a in sorted(self.root.attrs)]
        fields += [f"`{n}` {self._ddl(c)}" for n, c in sorted(self.root.children.items())]
        return ", ".join(fields)

    def parse(self, doc: Column) -> Column:
        return F.from_xml(doc, self.ddl(), PARSE_OPTIONS)


def elements(base: Column, path: str, built: dict[str, Column] | None = None) -> Column:
    """Array of element structs reached from ``base`` (a struct) along ``path``, in document order.

    ``built`` keeps the expressions of one ``base`` by path, for callers that read many paths from it.
    """
    built = {} if built is None else built
    path = path.strip("/")
    if path not in built:
        parent, _, step = path.rpartition("/")
        built[path] = (F.flatten(F.transform(elements(base, parent, built), _child(step))) if parent
                       else F.coalesce(base[step], F.array()))
    return built[path]


def _child(name: str):
    return lambda x: F.coalesce(x[name], F.array())


def _own_texts(arr: Column, node: _Node) -> Column:
    if node.simple or node.raw:
        return arr
    return F.flatten(F.transform(arr, lambda x: F.coalesce(x["#text"], F.array())))


def texts(schema: NotificationSchema, base: Column, path: str, base_path: str = "",
          built: dict[str, Column] | None = None) -> Column:
    """Own texts of every element at ``path`` below ``base`` (empty strings kept)."""
    full = "/".join(p for p in (base_path.strip("/"), path.strip("/")) if p)
    return _own_texts(elements(base, path, built), schema.node(full))


def attributes(base: Column, path: str, built: dict[str, Column] | None = None) -> Column:
    """Values of ``.../@name`` on every element at the path; missing attributes are left out."""
    steps = path.strip("/").split("/")
    attr = "@" + steps[-1].lstrip("@")
    if len(steps) == 1:
        return F.filter(F.array(base[attr]), lambda v: v.isNotNull())
    arr = elements(base, "/".join(steps[:-1]), built)
    return F.filter(F.transform(arr, lambda x: x[attr]), lambda v: v.isNotNull())


def join_texts(arr: Column) -> Column:
    """Non-empty texts joined by ','; NULL when there are none."""
    kept = F.filter(arr, lambda v: v.isNotNull() & (v != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, ","))


def join_values(arr: Column) -> Column:
    """Values ('' kept) joined by ','; NULL when there are none."""
    kept = F.filter(arr, lambda v: v.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, ","))


_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"))


def markup_text(raw: Column) -> Column:
    """All character data in a fragment of inner markup, in document order.

    Comments and processing instructions are dropped, CDATA content is kept
    verbatim and the predefined entities are decoded.
    """
    no_comments = F.regexp_replace(raw, r"(?s)<!--.*?-->|<\?.*?\?>", "")
    parts = F.split(no_comments, r"<!\[CDATA\[", -1)

    def decode(s: Column) -> Column:
        s = F.regexp_replace(s, r"<[^>]*>", "")
        for ent, ch in _ENTITIES:
            s = F.replace(s, F.lit(ent), F.lit(ch))
        return F.replace(s, F.lit("&amp;"), F.lit("&"))

    head = decode(F.element_at(parts, 1))
    tail = F.transform(
        F.slice(parts, 2, F.size(parts)),
        lambda p: F.concat(F.substring_index(p, "]]>", 1),
                           decode(F.substring(p, F.length(F.substring_index(p, "]]>", 1)) + 4, F.length(p)))),
    )
    return F.concat(head, F.array_join(tail, ""))
