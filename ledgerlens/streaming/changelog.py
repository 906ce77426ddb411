"""Exactly-once state tables for streaming aggregates.

Structured Streaming keeps the aggregation state in its checkpointed state
store; each micro-batch emits, in *update* mode, the keys whose aggregate
changed with their full current values. ``changelog_writer`` stores those
rows under ``<root>/batch_id=<n>``, overwriting that folder, so a batch
replayed after a failure writes the same rows again instead of adding new
ones. ``current_rows`` reads the changelog and keeps, per key, the row of
the latest batch: the current value of the streaming aggregate.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.storage import exists, list_children


def batch_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id:012d}")


def changelog_writer(root: str, then: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(root, batch_id))
        if then is not None:
            then(batch_id)

    return write


SNAPSHOT_PREFIX = "_snapshot_upto_"


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[str | None, int]:
    names = [n for n in list_children(spark, root) if n.startswith(SNAPSHOT_PREFIX)]
    done = [n for n in names if exists(spark, posixpath.join(root, n, "_SUCCESS"))]
    if not done:
        return None, -1
    best = max(done, key=lambda n: int(n[len(SNAPSHOT_PREFIX):]))
    return posixpath.join(root, best), int(best[len(SNAPSHOT_PREFIX):])


def current_rows(spark: SparkSession, root: str, keys: Sequence[str], schema_of: DataFrame | None = None) -> DataFrame:
    """Latest row per key: the newest compacted snapshot plus the batches after it."""
    if not exists(spark, root):
        if schema_of is None:
            raise FileNotFoundError(root)
        return schema_of.limit(0)
    log = spark.read.parquet(root)
    snapshot, upto = _latest_snapshot(spark, root)
    if snapshot is not None:
        # Folders starting with '_' (and without '=') are skipped by the changelog read above.
        log = log.where(F.col("batch_id") > upto).unionByName(spark.read.parquet(snapshot))
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: Sequence[str]) -> str:
    """Write the current rows as one snapshot, so readers skip the batches it covers.

    The snapshot keeps ``batch_id`` of each row's latest batch. Old batch
    folders are left in place; removing them is a retention decision for the
    table's owner, and readers no longer touch them once a snapshot exists.
    """
    upto = spark.read.parquet(root).agg(F.max("batch_id")).first()[0]
    log = spark.read.parquet(root)
    snapshot, done = _latest_snapshot(spark, root)
    if snapshot is not None:
        log = log.where(F.col("batch_id") > done).unionByName(spark.read.parquet(snapshot))
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
    rows = latest.select(*keys, *[F.col("_v")[c].alias(c) for c in (*values, "batch_id")])
    target = posixpath.join(root, f"{SNAPSHOT_PREFIX}{upto:012d}")
    rows.write.mode("overwrite").parquet(target)
    return target


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its source, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
