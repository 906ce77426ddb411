"""Prefix trie of conversations: what they share from their first turn on, and what sharing saves.

A node stands for one sequence of first turns; the root for none. Its key is a
128-bit digest of the sequence, a running combination of the digests of its turns,
so equal beginnings meet in one aggregate whatever conversations they belong to.

Subtree sums go up by depth bands, about as high as the square root of the greatest
depth. Each node adds itself to its ancestors inside its band alone. Then the totals
of band roots pass from band to band, deepest first, and each finished total is added
to the ancestors in the band above. So neither the number of rounds nor the rows a
node adds grow beyond that root, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.storage import Scratch


def _paths(said: DataFrame, ids: DataFrame, band: int) -> DataFrame:
    """One row per conversation and depth: node, its trail, the size of its last turn, and whether the conversation ends there.

    ``trail`` runs from the band's root to the node; a band root's own runs from the
    root of the band above.
    """
    starts = ids.withColumn("step", F.lit(0))
    order = Window.partitionBy("conv_id").orderBy("step", F.col("turn").asc_nulls_first(), "digest")
    rows = starts.unionByName(said.withColumn("step", F.lit(1)), allowMissingColumns=True).withColumn(
        "depth", F.row_number().over(order) - 1
    )
    halves = []
    for seed in (1, 2):
        placed = F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "digest", "depth")).otherwise(F.lit(0))
        halves.append(F.lpad(F.hex(F.bit_xor(placed).over(order)), 16, "0"))
    rows = rows.withColumn("node", F.unhex(F.concat(*halves)))
    trail = F.collect_list("node").over(order.rowsBetween(-band, 0))
    above = F.col("depth") % band
    kept = F.when(above == 0, F.col("trail")).otherwise(F.slice("trail", -above - 1, above + 1))
    return rows.select(
        "conv_id",
        "depth",
        "node",
        trail.alias("trail"),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.lead("depth").over(order).isNull().alias("last"),
    ).withColumn("trail", kept)


def _digest_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined pieces; equal nodes follow each other, pieces in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"], batch["ids"]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of all conv_ids that end at a node, ascending and comma-joined.

    Ranges of (node, conv_id) are joined first, so that the copies of one popular
    conversation are spread over tasks; the digest then streams over few long pieces.
    """
    ranges = ends.repartitionByRange("node", "conv_id").withColumn("part", F.spark_partition_id())
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ranges.groupBy("node", "part").agg(ids.alias("ids"))
    return (
        pieces.repartition("node")
        .sortWithinPartitions("node", "part")
        .mapInPandas(_digest_pieces, "node binary, ends_sha256 string")
    )


def _band_totals(scratch: Scratch, nodes: DataFrame, band: int, depth: int) -> list[DataFrame]:
    """Whole subtree totals of the band roots below the trie's root, one frame per band, deepest first."""
    is_top = F.col("depth") % band == 0
    tops = scratch.write(
        nodes.groupBy(F.when(is_top, F.col("node")).otherwise(F.col("trail")[0]).alias("top")).agg(
            F.min("depth").alias("depth"),
            F.first(F.when(is_top, F.col("trail")), ignorenulls=True).alias("trail"),
            F.sum("leaves").alias("leaves"),
            F.sum("saved").alias("saved"),
        )
    )
    done: list[DataFrame] = []
    for level in range(depth // band, 0, -1):
        here = tops.where(F.col("depth") == level * band).drop("depth")
        if done:
            below = done[-1].select(F.col("trail")[0].alias("top"), "leaves", "saved")
            here = scratch.write(
                here.unionByName(below, allowMissingColumns=True)
                .groupBy("top")
                .agg(
                    F.first("trail", ignorenulls=True).alias("trail"),
                    F.sum("leaves").alias("leaves"),
                    F.sum("saved").alias("saved"),
                )
            )
        done.append(here)
    return done


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in (conv_id, turn, role, text) rows.

    A node's members are the conversations that begin with its turns. Columns:
    conv_id (least member), depth (number of turns), parent_conv_id (conv_id of the
    node one turn shorter; NULL at the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens (over the
    subtree, the size of each node's last turn for every member but one) and
    ends_sha256 (SHA-256 of the ids of members that end here, ascending, comma-joined).

    ``conversations`` may name further ids in ``conv_id``; those without turns belong
    to the root. ``size`` measures a turn, in code points of its text unless given.
    Turns follow their number, NULL first; equal numbers are ordered by a digest, so
    reruns agree. NULL roles and texts are empty, rows without conv_id are left out,
    and an empty table has no nodes. Repeated rows count as further turns.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where(F.col("conv_id").isNotNull())
    said = turns.select(
        "conv_id",
        "turn",
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        (F.length(text) if size is None else size).alias("size"),
    )
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    depth = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    band = max(2, math.isqrt(depth) + 1)

    paths = scratch.write(_paths(said, ids.distinct(), band))
    found = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("trail").alias("trail"),
        F.first("size").alias("size"),
        F.count("*").alias("n_convs"),
        F.count_if("last").alias("n_ends"),
    )
    # A node has children unless all its members end there.
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    saved = (F.col("n_convs") - 1) * F.col("size")
    nodes = scratch.write(found.withColumns({"leaves": leaf, "saved": saved}))

    in_band = F.when(F.col("depth") % band == 0, F.array("node")).otherwise(F.col("trail"))
    sums = nodes.select(F.explode(in_band).alias("node"), "leaves", "saved", F.lit(0).alias("children"))
    for tops in _band_totals(scratch, nodes, band, depth):
        passed_on = F.explode(F.slice("trail", 1, band)).alias("node")
        sums = sums.unionByName(tops.select(passed_on, "leaves", "saved", F.lit(0).alias("children")))
    below = nodes.where("depth > 0").withColumn("parent", F.element_at("trail", -2))
    sums = sums.unionByName(
        below.select(F.col("parent").alias("node"), F.lit(0).alias("leaves"), F.lit(0).alias("saved"), F.lit(1).alias("children"))
    )
    totals = sums.groupBy("node").agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    ends = _end_digests(paths.where("last").select("node", "conv_id"))
    whole = nodes.join(totals, "node").join(ends, "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.element_at("trail", F.when(F.col("depth") > 0, -2).otherwise(-1)))
    # The join on the parent comes last, so that a node with very many children can be dealt anew.
    return (
        whole.withColumn("parent", parent)
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
