"""Merge parsed CSV drops into an append-only, duplicate-free transfer table.

The merged table lives under a root folder as numbered parts
(``part=00001``, ...). A part is complete once Spark's ``_SUCCESS`` marker is
in it, and the table is the union of its complete parts. A merge:

1. builds part 1 from the raw transfer log, exact copies collapsed, if the
   table has no complete part yet; later merges take the log's rows as incoming ones;
2. keeps the incoming rows that are new: distinct over the twelve columns,
   then a NULL-safe anti-join on all twelve against the complete parts;
3. writes them, if there are any, as the next part.

Existing rows are never rewritten. A stop part-way leaves at most an
incomplete part, which the next run ignores and overwrites; rerunning with
the same drops finds nothing new and writes nothing, so the table never holds
a row twice.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import TRANSFER_COLUMNS
from ledgerlens.storage import exists, list_children, remove_own_output

PART_PREFIX = "part="


@dataclass(frozen=True)
class MergeResult:
    root: str
    parts: int
    rows_added: int


def _part_path(root: str, part: int) -> str:
    return posixpath.join(root, f"{PART_PREFIX}{part:05d}")


def complete_parts(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        if name.startswith(PART_PREFIX):
            n = int(name[len(PART_PREFIX):])
            if exists(spark, posixpath.join(_part_path(root, n), "_SUCCESS")):
                out.append(n)
    return sorted(out)


def distinct_transfers(df: DataFrame) -> DataFrame:
    """One row per distinct combination of the twelve columns, NULL equal to NULL."""
    return df.select(*TRANSFER_COLUMNS).distinct()


def new_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct incoming rows absent from ``current``, comparing all twelve columns null-safely."""
    inc = distinct_transfers(incoming)
    cur = current.select(*[F.col(c).alias(f"_cur_{c}") for c in TRANSFER_COLUMNS])
    cond = [inc[c].eqNullSafe(cur[f"_cur_{c}"]) for c in TRANSFER_COLUMNS]
    return inc.join(cur, cond, "left_anti")


def merge_transfers(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The merged table as a lazy frame: distinct current rows plus the new incoming ones."""
    base = distinct_transfers(current)
    return base.unionByName(new_rows(base, incoming))


def _read_parts(spark: SparkSession, root: str, parts: list[int]) -> DataFrame:
    return spark.read.parquet(*[_part_path(root, p) for p in parts]).select(*TRANSFER_COLUMNS)


def merge_into(spark: SparkSession, root: str, base: DataFrame, incoming: DataFrame) -> MergeResult:
    """Merge ``incoming`` and the log ``base`` into the table at ``root``; ``base`` seeds it when it is empty."""
    parts = complete_parts(spark, root)
    if parts:
        incoming = incoming.select(*TRANSFER_COLUMNS).unionByName(base.select(*TRANSFER_COLUMNS))
    else:
        distinct_transfers(base).write.mode("overwrite").parquet(_part_path(root, 1))
        parts = [1]
    current = _read_parts(spark, root, parts)
    target = _part_path(root, parts[-1] + 1)
    new_rows(current, incoming).write.mode("overwrite").parquet(target)
    added = spark.read.parquet(target).count()
    if added == 0:
        # Nothing new: drop the empty part this run just wrote.
        remove_own_output(spark, target)
        return MergeResult(root, len(parts), 0)
    return MergeResult(root, len(parts) + 1, added)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    parts = complete_parts(spark, root)
    if not parts:
        raise FileNotFoundError(f"no complete part under {root}")
    return _read_parts(spark, root, parts)
