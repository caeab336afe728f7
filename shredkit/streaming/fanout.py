"""Write many tables per micro-batch from one shared, parsed batch.

The batch is prepared once (checked, keyed, decoded), persisted and
materialised, then every table is projected from it and written by its own
Spark job on a bounded pool of driver threads.  Tables written side by side
share the cores, so each gets a few larger files instead of one per core.  The batch commits only when
every write has finished; a failure re-raises so the stream stops, and the
replay of that batch overwrites its own output folders.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.util import inheritable_thread_target

from shredkit.operators.messages import prepare, rejected

TableWriter = Callable[[DataFrame, int], None]
Projection = Callable[[DataFrame], DataFrame]


def fan_out(batch: DataFrame, batch_id: int, tables: dict[str, tuple[Projection, TableWriter]],
            max_writers: int = 8, rejects: TableWriter | None = None,
            metrics: Callable[[dict], None] | None = None, prepared_input: bool = False) -> None:
    """Project and write every table of one micro-batch."""
    started = time.time()
    shared = batch if prepared_input else prepare(batch)
    shared = shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = shared.count()
        jobs = dict(tables)
        side_by_side = max(1, min(max_writers, len(tables)))
        share = shared.coalesce(-(-shared.sparkSession.sparkContext.defaultParallelism // side_by_side))
        if rejects is not None:
            jobs["_rejects"] = (lambda d: rejected(d).select("topic", "partition", "offset", "PK", "reason", "value"),
                                rejects)

        def run(name: str) -> None:
            project, write = jobs[name]
            write(project(share), batch_id)

        with ThreadPoolExecutor(max_workers=max(1, min(max_writers, len(jobs)))) as pool:
            futures = [pool.submit(inheritable_thread_target(run), name) for name in jobs]
            for f in futures:
                f.result()
        if metrics is not None:
            metrics({"batch_id": batch_id, "rows": total, "seconds": max(time.time() - started, 1e-6)})
    finally:
        shared.unpersist()
