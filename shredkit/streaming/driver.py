"""Start ingest streams: a source, a per-batch handler, a checkpoint and a trigger."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shredkit.operators.checkpoints import checkpoint_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def start(source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, processing_time: str | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Run ``handler`` on every micro-batch with a checkpoint, so a restart resumes where it stopped."""
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` stream to drain its backlog; re-raise its failure if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
