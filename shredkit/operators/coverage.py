"""Which element and attribute paths messages hold, and which declared columns read them."""

from __future__ import annotations

import sys
import xml.parsers.expat
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredkit.operators.messages import RECORD_KEY, once, usable

# Python workers need not have this package installed; ship this module's functions with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def document_paths(doc: str) -> list[tuple[str, int, int]]:
    """Every path of a well-formed document: how often it occurs, and the most under one parent element."""
    found: dict[str, list[int]] = {}
    open_elements: list[tuple[str, dict[str, int]]] = [("", {})]

    def on_start(name: str, attributes: list[str]) -> None:
        parent, siblings = open_elements[-1]
        path = f"{parent}/{name.rsplit(':', 1)[-1]}"
        siblings[path] = siblings.get(path, 0) + 1
        seen = found.setdefault(path, [0, 0])
        seen[0] += 1
        seen[1] = max(seen[1], siblings[path])
        for attribute in attributes[::2]:
            if attribute != "xmlns" and not attribute.startswith("xmlns:"):
                found.setdefault(f"{path}/@{attribute.rsplit(':', 1)[-1]}", [0, 1])[0] += 1
        open_elements.append((path, {}))

    parser = xml.parsers.expat.ParserCreate(encoding="utf-8")
    parser.ordered_attributes = True
    parser.StartElementHandler = on_start
    parser.EndElementHandler = lambda _name: open_elements.pop()
    parser.Parse(doc.encode("utf-8"), True)
    return [(path, n, most) for path, (n, most) in found.items()]


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of documents, the ones that hold each path, how often it occurs in them, and the most under one parent.

    Only these sums leave the task: the paths of all documents take several times the room of the documents.
    """
    for batch in batches:
        sums: dict[str, list[int]] = {}
        for document in batch.column("value"):
            for path, n, most in document_paths(document.as_py().removeprefix(b"\xef\xbb\xbf").decode("utf-8")):
                own = sums.setdefault(path, [0, 0, 0])
                own[0] += 1
                own[1] += n
                own[2] = max(own[2], most)
        columns = [pa.array(sums, pa.string()), *(pa.array([own[i] for own in sums.values()], pa.int64()) for i in range(3))]
        yield pa.RecordBatch.from_arrays(columns, ["path", "records", "occurrences", "siblings"])


def path_coverage(prepared: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per path that occurs in usable records or that a column declares.

    Declared paths that never occur, such as misspelt ones, have zero records;
    paths that no column reads have zero ``mapped_columns``.
    """
    sums = once(usable(prepared).select(*RECORD_KEY, "value")).select("value").mapInArrow(
        count_paths, "path string, records long, occurrences long, siblings long")
    used = sums.groupBy("path").agg(F.sum("records").alias("records"), F.sum("occurrences").alias("occurrences"),
                                    F.max("siblings").alias("max_siblings"))
    declared = (catalog.dropDuplicates(["target_table", "ordinal"]).where(F.col("xml_path").isNotNull())
                .groupBy(F.col("xml_path").alias("path")).agg(F.count(F.lit(1)).alias("mapped_columns")))
    zero = F.lit(0).cast("bigint")
    return used.join(declared, "path", "full").select(
        "path", F.coalesce("records", zero).alias("records"), F.coalesce("occurrences", zero).alias("occurrences"),
        "max_siblings", F.coalesce("mapped_columns", zero).alias("mapped_columns"))
