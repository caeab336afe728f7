"""A small, independent evaluator of the path dialects over ElementTree, for brute-force comparison."""

from __future__ import annotations

import xml.etree.ElementTree as ET


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].rsplit(":", 1)[-1]


def parse(text: str) -> ET.Element:
    return ET.fromstring(text.lstrip("﻿").encode("utf-8"))


def match(root: ET.Element, path: str) -> list[ET.Element]:
    steps = path.strip("/").split("/")
    if local(root.tag) != steps[0]:
        return []
    nodes = [root]
    for step in steps[1:]:
        nodes = [c for n in nodes for c in n if isinstance(c.tag, str) and local(c.tag) == step]
    return nodes


def literal(root: ET.Element | None, path: str | None) -> str:
    """Comma dialect: own non-empty text nodes, or attribute values, joined by ','."""
    if root is None or not path or not path.startswith("/"):
        return ""
    steps = path.strip("/").split("/")
    if steps[-1].startswith("@"):
        attr = steps[-1][1:]
        vals = []
        for n in match(root, "/".join(steps[:-1])):
            for k, v in n.attrib.items():
                if local(k) == attr:
                    vals.append(v)
        return ",".join(vals)
    out = []
    for n in match(root, path):
        if n.text:
            out.append(n.text)
        out.extend(c.tail for c in n if c.tail)
    return ",".join(out)


def compact(root: ET.Element, path: str | None) -> str:
    """Concatenating dialect: subtree text of all matches, or a single element's attribute."""
    if not path or not path.startswith("/") or any(" " in s for s in path.split("/")):
        return ""
    steps = path.strip("/").split("/")
    if steps[-1].startswith("@"):
        nodes = match(root, "/".join(steps[:-1]))
        if len(nodes) != 1:
            return ""
        return next((v for k, v in nodes[0].attrib.items() if local(k) == steps[-1][1:]), "")
    return "".join("".join(n.itertext()) for n in match(root, path))
