"""Mixing overlapping sources to target weights.

Documents are summed by membership pattern, the set of sources that hold them.
A small min-cost flow routes the words of each pattern to the quotas of its
sources; every further pass over the same documents costs more than the last,
so repetition spreads evenly. Seeded documents then fill each pattern's share.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerlens.storage import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Hash ranges per pattern whose sizes are summed before single documents are looked at.
HASH_BINS = 4096


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its size.

    What a capped source cannot take is shared anew among the others by
    weight, until none is above its cap.
    """
    targets, open_ = [0.0] * len(sizes), [i for i in range(len(sizes)) if sizes[i] > 0]
    rest = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        above = [i for i in open_ if rest * weights[i] / weight > max_repeats * sizes[i]]
        for i in above or open_:
            targets[i] = max_repeats * sizes[i] if above else rest * weights[i] / weight
        if not above:
            break
        rest -= sum(targets[i] for i in above)
        open_ = [i for i in open_ if i not in above]
    return targets


def route(capacities: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], passes: int) -> list[int]:
    """Words taken from each pattern by the cheapest flow that fills the quotas.

    Pattern p offers ``capacities[p]`` words per pass to the sources
    ``members[p]``, and its n-th pass costs n per word. Shortest augmenting
    paths; the graph has one node per pattern and per source.
    """
    n, m = len(capacities), len(quotas)
    start, end = n + m, n + m + 1
    to, room, cost, edges = [], [], [], [[] for _ in range(n + m + 2)]

    def edge(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, k in ((a, b, capacity, price), (b, a, 0, -price)):
            edges[x].append(len(to))
            to.append(y), room.append(c), cost.append(k)

    for p, size in enumerate(capacities):
        for turn in range(1, passes + 1):
            edge(start, p, size, turn)
        for s in members[p]:
            edge(p, n + s, size * passes, 0)
    for s, quota in enumerate(quotas):
        edge(n + s, end, quota, 0)
    while True:
        best, via, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] and best[a] + cost[e] < best.get(to[e], float("inf")):
                    best[to[e]], via[to[e]] = best[a] + cost[e], e
                    queue.append(to[e])
        if end not in via:
            break
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = to[via[at] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    return [sum(room[e ^ 1] for e in edges[start] if to[e] == p) for p in range(n)]


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    sources_col: str = "source",
) -> DataFrame:
    """(id, size, source_size, target, copies, taken) for every row of ``docs``.

    ``sources_col`` names a source or holds an array of them; a document in
    several counts in each. ``size`` is the number of words (NULL text: 0).
    Sources in code point order, NULL last, take ``weights`` in turn, and all
    targets together are ``share`` of all words. ``copies`` says how often the
    mix takes the document (0 to ``max_repeats``), ``taken`` how many words
    that gives; ``source_size`` and ``target`` are sums over the document's
    sources. The choice depends on the ids and ``seed`` only, so reruns agree;
    rows with equal ids are taken together unless the share ends among them.

    The driver holds one row per pattern, never documents: the number of
    sources and of their combinations must be small.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "source-mixing")
    source = F.col(sources_col)
    if isinstance(docs.schema[sources_col].dataType, T.ArrayType):
        held = F.when(F.size(source) > 0, F.array_sort(F.array_distinct(source))).otherwise(F.array(F.lit(None)))
    else:
        held = F.array(source)
    sized = scratch.write(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.to_json(held.cast("array<string>")).alias("pattern"),
        )
        .withColumn("draw", F.xxhash64("id", F.lit(seed)))
        .withColumn("bin", F.pmod("draw", F.lit(HASH_BINS)))
    )
    patterns = sorted((r.pattern, r.words) for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect())
    held_by = [json.loads(pattern) for pattern, _ in patterns]
    capacities = [words for _, words in patterns]
    names = sorted({s for held in held_by for s in held}, key=lambda s: (s is None, s or ""))
    members = [[names.index(s) for s in held] for held in held_by]
    sizes = [sum(c for c, m in zip(capacities, members) if i in m) for i in range(len(names))]
    shares = [weights[i % len(weights)] for i in range(len(names))]
    targets = capped_targets(sizes, shares, share * sum(capacities), max_repeats)
    flows = route(capacities, members, [round(t) for t in targets], max_repeats)
    plan = spark.createDataFrame(
        [
            (p, sum(sizes[i] for i in m), float(sum(targets[i] for i in m)), *divmod(flow, max(words, 1)))
            for (p, words), m, flow in zip(patterns, members, flows)
        ],
        "pattern string, source_size long, target double, passes long, rest long",
    )
    # The hash range in which the last, partial pass of each pattern ends.
    running = Window.partitionBy("pattern").orderBy("bin")
    ends = (
        sized.groupBy("pattern", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(running) - F.col("words"))
        .join(F.broadcast(plan.select("pattern", "rest")), "pattern")
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("pattern", F.col("bin").alias("last_bin"), (F.col("rest") - F.col("before")).alias("left"))
    )
    planned = sized.join(F.broadcast(scratch.write(plan.join(ends, "pattern", "left"))), "pattern")
    at_end = F.coalesce(F.col("bin") == F.col("last_bin"), F.lit(False))
    so_far = F.sum("size").over(Window.partitionBy("pattern").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0))
    # A document is taken if more than half of it fits into what is left.
    last = planned.where(at_end).withColumn("more", so_far - F.col("size") / 2 < F.col("left"))
    others = planned.where(~at_end).withColumn("more", F.coalesce(F.col("bin") < F.col("last_bin"), F.lit(False)))
    copies = F.col("passes") + F.when(F.col("more") & (F.col("size") > 0), 1).otherwise(0)
    return last.unionByName(others).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
