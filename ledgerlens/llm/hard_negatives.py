"""Hard negatives for training embeddings: near rows of other labels, but not too near.

An anchor's positives are the best rows of its own label by inner product. Its hard
negatives are the best rows of other labels whose score lies in a window below a
positive's. Both searches are exact. All rows are dealt into parts, and every anchor
visits every part; a part's best rows per anchor are then ranked over all parts.

Within a part the rows are packed into an R-tree by sort-tile-recursive order. A
node's bounding box holds the least and greatest value of each coordinate, which bound
the inner product of a query with anything inside. Nodes wait in a queue, the highest
bound first. A node is skipped if its bounds miss the score window, if its labels don't
fit, or if its upper bound lies strictly below the query's last kept score. Queries
descend together, so a leaf costs one matrix product for those that still need it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import ranked_top
from ledgerlens.storage import Scratch

LEAF_ROWS, FANOUT, TILED_COORDINATES = 128, 16, 3
LARGE_PART, SMALL_PART = 65_536, 2_048
QUERIES_AT_ONCE = 512


def tiled(rows: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Rows in sort-tile-recursive order: slabs by the first key, tiled by the others, so leaves are compact."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if not keys or leaves <= 1:
        return rows
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    slab = -(-leaves // int(np.ceil(leaves ** (1 / len(keys))))) * LEAF_ROWS
    return np.concatenate([tiled(rows[i : i + slab], keys[1:]) for i in range(0, len(rows), slab)])


class PackedTree:
    """An R-tree over integer vectors; each level is an array of boxes, leaves first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        spread = np.argsort(-vectors.astype(np.float64).std(0), kind="stable")[:TILED_COORDINATES]
        order = tiled(np.arange(len(ids)), [labels, *(vectors[:, i] for i in spread)])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        marked = np.column_stack([self.labels, self.vectors])
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(marked, starts), np.maximum.reduceat(marked, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, window: np.ndarray, same_label: bool, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vec_id, score) of each query's first ``k`` other rows with a score in its window.

        Rows have the query's own label or all have another. Higher scores come first, then lower ids.
        """
        exact = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**53
        kind = np.float64 if exact else np.longdouble
        points, rows = vectors.astype(kind), self.vectors.astype(kind)
        up, down = np.maximum(points, 0), np.minimum(points, 0)
        least, most = window.astype(kind)
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind)]
        last = np.full(len(ids), -np.inf, kind)

        ticket, queue = count(), []
        everyone = np.flatnonzero(least <= most)

        def wait(level: int, first: int, end: int, who: np.ndarray) -> None:
            low, high = (side[first:end] for side in self.levels[level])
            box_low, box_high = low[:, 1:].T.astype(kind), high[:, 1:].T.astype(kind)
            upper = up[who] @ box_high + down[who] @ box_low
            lower = up[who] @ box_low + down[who] @ box_high
            own = labels[who, None]
            fits = (low[:, 0] <= own) & (own <= high[:, 0]) if same_label else (low[:, 0] != own) | (high[:, 0] != own)
            useful = fits & (upper >= np.maximum(last, least)[who, None]) & (lower <= most[who, None])
            for i in np.flatnonzero(useful.any(0)):
                some = useful[:, i]
                heapq.heappush(queue, (-upper[some, i].max(), next(ticket), level, first + i, who[some], upper[some, i]))

        wait(len(self.levels) - 1, 0, 1, everyone)
        while queue:
            _, _, level, node, who, upper = heapq.heappop(queue)
            who = who[upper >= last[who]]
            if not len(who):
                continue
            if level:
                wait(level - 1, node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0])), who)
                continue
            leaf = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = points[who] @ rows[leaf].T
            fits = (self.labels[leaf] == labels[who, None]) == same_label
            fits &= (self.ids[leaf] != ids[who, None]) & (scores >= np.maximum(last, least)[who, None]) & (scores <= most[who, None])
            query, row = np.nonzero(fits)
            if not len(query):
                continue
            new = [who[query], self.ids[leaf][row], scores[query, row]]
            found = [np.concatenate(pair) for pair in zip(found, new)]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [f[order] for f in found]
            begins = np.searchsorted(found[0], found[0])
            place = np.arange(len(begins)) - begins
            full = place == k - 1
            last[found[0][full]] = found[2][full]
            found = [f[place < k] for f in found]
        return found[0], found[1], found[2].astype(np.int64)


def _visits(batches: Iterator[pd.DataFrame], same_label: bool, k: int, window: tuple[int, int]) -> Iterator[pd.DataFrame]:
    """Search each part's tree for the queries that follow its rows."""
    part, held, tree = None, [], None
    for batch in batches:
        for (number, is_query), rows in batch.groupby(["part", "query"], sort=False):
            if number != part:
                part, held, tree = number, [], None
            columns = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_list()).astype(np.int64)
            if not is_query:
                held.append(columns)
                continue
            if not held:
                continue
            tree = tree or PackedTree(*(np.concatenate(c) for c in zip(*held)))
            if same_label:
                to_positive, scores, positives = np.arange(len(rows)), None, None
                limits = np.array([[-np.inf], [np.inf]]).repeat(len(rows), 1)
            else:
                pairs = [(i, p["score"], p["vec_id"]) for i, found in enumerate(rows["positives"]) for p in found]
                to_positive, scores, positives = np.array(pairs, np.int64).reshape(-1, 3).T
                limits = np.stack([-(-window[0] * scores // 100), window[1] * scores // 100])
            for i in range(0, len(to_positive), QUERIES_AT_ONCE):
                some = to_positive[i : i + QUERIES_AT_ONCE]
                query, ids, found = tree.search(*(c[some] for c in columns), limits[:, i : i + QUERIES_AT_ONCE], same_label, k)
                done = {"anchor_id": columns[0][some][query], "vec_id": ids, "score": found}
                if not same_label:
                    done |= {"positive_id": positives[i + query], "positive_score": scores[i + query]}
                yield pd.DataFrame(done)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """The hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and an integer ``vector``; ``anchors`` is a condition
    on its columns. Scores are integer inner products and must fit into 63 bits. A
    negative scores between ``window`` percent of the positive's score, ends included.
    Ranks start at 1; equal scores rank by id. An anchor without a positive, or a
    positive without a negative, has no rows.

    Rows with a NULL id, label, vector or component take no part. Of rows that repeat an
    id the least by label and vector stays. Shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(usable).select(
        "vec_id",
        F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"),
                 F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"),
    )
    rows = scratch.write(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(-(-n // LARGE_PART), min(-(-n // SMALL_PART), tasks), 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector")))
    ranges = rows.withColumn("vector", filled).repartitionByRange(parts, "label", F.get("vector", F.lit(0)), "vec_id")
    placed = scratch.write(ranges.withColumn("part", F.spark_partition_id()))
    parts = (placed.agg(F.max("part")).first()[0] or 0) + 1
    data = placed.select("part", F.lit(False).alias("query"), "vec_id", "label", "vector")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")

    def best(queries: DataFrame, same_label: bool, k: int, key: list[str], schema: str) -> DataFrame:
        asked = queries.select(every_part, F.lit(True).alias("query"), "vec_id", "label", "vector", "positives")
        # A part's rows come first, so a task holds one part and one batch of anchors at a time.
        together = data.unionByName(asked, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions("part", "query")
        found = together.mapInPandas(lambda batches: _visits(batches, same_label, k, window), schema)
        return ranked_top(found, [F.desc("score"), F.col("vec_id")], k, key)

    asking = placed.where("anchor").select("vec_id", "label", "vector")
    no_positives = F.lit(None).cast("array<struct<score: long, vec_id: long>>").alias("positives")
    near = best(asking.select("*", no_positives), True, positives, ["anchor_id"], "anchor_id long, vec_id long, score long")
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("positives"))
    asking = scratch.write(asking.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    schema = "anchor_id long, vec_id long, score long, positive_id long, positive_score long"
    return best(asking, False, negatives, ["anchor_id", "positive_id"], schema).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
