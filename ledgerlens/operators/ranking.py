"""Numbered top-k, globally or per group, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.storage import ensure_checkpoint_dir

# Above this many rows a global top-k is numbered by partition offsets
# instead of a window over the merged top rows.
LARGE_TOP = 100_000


def global_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add each row's place (1-based, in ``order``) as ``name`` without one task seeing them all.

    The rows are range-partitioned by the sort, each partition numbers its own
    rows, and a partition's offset is the row count of the partitions before
    it (a table with one row per partition). The sorted rows are checkpointed
    once, so both the counts and the numbering see the same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: a bounded broadcast.
    placed = local.join(F.broadcast(offsets), "_pid")
    return placed.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``rank`` (1-based, in ``order``) to every row."""
    return global_order(df, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, partition: Sequence[str] | None = None) -> DataFrame:
    """Keep the first ``n`` rows (per ``partition`` key) in ``order`` and number them from 1.

    Without partition keys and for moderate ``n`` this is a distributed top-k
    (every partition keeps its own first ``n`` before one merge) followed by
    a window over at most ``n`` rows; for large ``n`` it is ``global_rank``.
    With keys, Spark inserts a partial ``WindowGroupLimit`` before the
    shuffle, so each map task forwards at most ``n`` rows per key however
    skewed the key is.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    if n > LARGE_TOP:
        return global_rank(df, order).where(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
