"""The transfer graph: PageRank, weakly connected components, two-hop reach.

Vertices are the non-NULL addresses, edges the transfers between them. The
iterative algorithms run as DataFrame joins and aggregates; after every round
the current state is checkpointed to the session's shared checkpoint folder,
which cuts the lineage and lets a lost executor resume from the last
checkpoint instead of from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.ranking import global_order
from ledgerlens.storage import Scratch, ensure_checkpoint_dir

# Above this many first-hop addresses the frontier is shuffled, not broadcast.
BROADCAST_FRONTIER = 1_000_000


def vertices(transfers: DataFrame) -> DataFrame:
    """Distinct non-NULL endpoints, as column ``address``."""
    ends = transfers.select(F.explode(F.array("fromAddress", "toAddress")).alias("address"))
    return ends.where(F.col("address").isNotNull()).distinct()


def weighted_edges(transfers: DataFrame) -> DataFrame:
    """(src, dst, w): rows from src to dst, both non-NULL and different."""
    return (
        transfers.where(
            F.col("fromAddress").isNotNull()
            & F.col("toAddress").isNotNull()
            & (F.col("fromAddress") != F.col("toAddress"))
        )
        .groupBy(F.col("fromAddress").alias("src"), F.col("toAddress").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def dealt(links: DataFrame, key: str) -> DataFrame:
    """``links`` held by the executors in partitions by ``key``.

    A join on ``key`` then moves only its other side, however many rounds repeat it.
    The caller releases them with ``unpersist``.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(parts, key).persist()


def address_pagerank(
    transfers: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
) -> DataFrame:
    """PageRank weighted by transfer counts, with dangling mass spread evenly.

    Power iteration on ``PR = (1-d)/N + d * (sum_u PR(u) w(u,v)/W(u) + D/N)``
    where ``D`` is the rank held by vertices without out-edges. Stops when the
    largest change of a rank, relative to the rank, is below ``tol``; the
    error is then below ``tol * d / (1 - d)`` relative. Addresses are numbered
    first, so a round moves two numbers per edge and not the text.
    """
    scratch = Scratch(transfers.sparkSession, "address-pagerank")
    numbered = scratch.write(global_order(vertices(transfers), [F.col("address")], "node"))
    n = numbered.count()
    if n == 0:
        return numbered.select("address", F.lit(0.0).alias("pagerank"))
    edges = scratch.write(
        weighted_edges(transfers)
        .join(numbered.select(F.col("address").alias("src"), F.col("node").alias("from")), "src")
        .join(numbered.select(F.col("address").alias("dst"), F.col("node").alias("to")), "dst")
        .select("from", "to", "w")
    )
    out_w = scratch.write(edges.groupBy(F.col("from").alias("node")).agg(F.sum("w").alias("out_weight")))
    edges = dealt(edges, "from")
    # Nodes without an out_weight send nothing.
    ranks = scratch.write(
        numbered.join(out_w, "node", "left").select("node", "out_weight", F.lit(1.0 / n).alias("old"), F.lit(1.0 / n).alias("pr"))
    )
    dangling = F.coalesce(F.sum(F.when(F.col("out_weight").isNull(), F.col("pr"))), F.lit(0.0))
    change = F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr"))
    held = ranks.agg(dangling).first()[0]
    for _ in range(max_iter):
        sent = ranks.where("out_weight is not null").select(F.col("node").alias("from"), (F.col("pr") / F.col("out_weight")).alias("share"))
        # Ranks grow with the log, so they are shuffled to the edges and never pass through the driver.
        inflow = edges.join(sent.hint("shuffle_hash"), "from").groupBy(F.col("to").alias("node")).agg(F.sum(F.col("share") * F.col("w")).alias("inflow"))
        pr = (1.0 - damping) / n + damping * (F.coalesce("inflow", F.lit(0.0)) + held / n)
        new = scratch.write(ranks.join(inflow.hint("merge"), "node", "left").select("node", "out_weight", F.col("pr").alias("old"), pr.alias("pr")))
        scratch.drop(ranks)
        ranks = new
        held, changed = ranks.agg(dangling, change).first()
        if changed < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    edges.unpersist()
    return numbered.join(ranks, "node").select("address", F.col("pr").alias("pagerank"))


def smallest_reachable(links: DataFrame, name: str = "components", max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``links``: the least node it is connected to.

    ``links`` has two columns of one orderable type; direction, repeats, loops
    and links with a NULL end do not matter. Nodes without a link to another
    node are absent. Large-star and small-star steps alternate: each node
    hands its larger neighbours, then its smaller ones, to the least of them.
    The number of links never grows and long chains halve, so the number of
    rounds follows the logarithm of the component size; the loop ends when
    nothing moves and raises an error rather than return unfinished groups.
    """
    spark = links.sparkSession
    scratch = Scratch(spark, name)
    a, b = (F.col(c) for c in links.columns)
    stars = scratch.write(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    )
    before = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        # The least neighbours are written first, so that the join back can
        # be dealt anew or broadcast by its true size when one node is a hub.
        least = scratch.write(
            both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        )
        large = scratch.write(
            both.where(F.col("to") > F.col("node"))
            .join(least, "node")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .distinct()
        )
        scratch.drop(stars, least)
        least = scratch.write(large.groupBy("node").agg(F.min("to").alias("least")))
        moved = large.join(least, "node")
        stars = scratch.write(
            moved.where(F.col("to") != F.col("least"))
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .unionByName(least.select("node", F.col("least").alias("to")))
            .distinct()
        )
        scratch.drop(large, least)
        state = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, to))")).first()
        if state == before:
            centres = stars.select("to").distinct()
            return stars.select("node", F.col("to").alias("component")).unionByName(
                centres.select(F.col("to").alias("node"), F.col("to").alias("component"))
            )
        before = state
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def address_components(transfers: DataFrame) -> DataFrame:
    """Weakly connected components, labelled by their least address."""
    linked = smallest_reachable(transfers.select("fromAddress", "toAddress"), "address-components")
    labels = (
        vertices(transfers)
        .join(linked.withColumnRenamed("node", "address"), "address", "left")
        .select("address", F.coalesce("component", "address").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("address", "component", "component_size")


def network_core(transfers: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """How deep each address sits in the network: address, links (distinct partners), coreness.

    Coreness is the greatest k for which the address belongs to a group whose members
    all have k partners inside it. Every address starts with its number of partners and
    falls, round by round, to the greatest h for which h partners stand at h or more;
    where nothing falls any more, the values are exact. Each address keeps a tally of its
    partners by value, and only partners that fell report to it, summed before they are
    sent: a hub's partners never meet in one task, and late rounds move little.
    """
    scratch = Scratch(transfers.sparkSession, "network-core")
    numbered = scratch.write(global_order(vertices(transfers), [F.col("address")], "node"))
    one_way = (
        transfers.where("fromAddress != toAddress")
        .select(F.least("fromAddress", "toAddress").alias("a"), F.greatest("fromAddress", "toAddress").alias("b"))
        .distinct()
        .join(numbered.select(F.col("address").alias("a"), F.col("node").alias("low")), "a")
        .join(numbered.select(F.col("address").alias("b"), F.col("node").alias("high")), "b")
    )
    ends = F.array(F.struct(F.col("low").alias("node"), F.col("high").alias("partner")), F.struct(F.col("high").alias("node"), F.col("low").alias("partner")))
    links = scratch.write(one_way.select(F.inline(ends)))
    degrees = scratch.write(links.groupBy("node").agg(F.count("*").alias("links")))
    # A partner that stands above the node's own number of links counts as much as one at it.
    links = dealt(links.join(degrees.withColumnRenamed("links", "most").hint("merge"), "node"), "partner")
    values = degrees.select("node", F.lit(None).cast("long").alias("before"), F.col("links").alias("core"))
    tally, written = None, []
    highest_first = Window.partitionBy("node").orderBy(F.desc("value"))
    for _ in range(max_rounds):
        fallen = values.where("before is null or core < before").withColumnRenamed("node", "partner")
        left = F.struct(F.least("before", "most").alias("value"), F.lit(-1).alias("n"))
        joined = F.struct(F.least("core", "most").alias("value"), F.lit(1).alias("n"))
        # Values grow in number with the log, so they are shuffled to the links and never pass through the driver.
        reports = (
            links.join(fallen.hint("shuffle_hash"), "partner")
            .where("before is null or core < most")
            .select("node", F.inline(F.when(F.col("before").isNull(), F.array(joined)).otherwise(F.array(left, joined))))
            .groupBy("node", "value")
            .agg(F.sum("n").alias("n"))
        )
        tally = scratch.write((tally.unionByName(reports) if tally else reports).groupBy("node", "value").agg(F.sum("n").alias("n")).where("n != 0"))
        reached = tally.withColumn("reached", F.least("value", F.sum("n").over(highest_first)))
        reached = reached.groupBy("node").agg(F.max("reached").alias("core"))
        stood = values.select("node", F.col("core").alias("before"))
        values = scratch.write(stood.join(reached.hint("merge"), "node"))
        scratch.drop(*written)
        written = [tally, values]
        if values.where("core < before").isEmpty():
            break
    else:
        raise RuntimeError(f"values still fall after {max_rounds} rounds")
    links.unpersist()
    known = numbered.join(degrees, "node", "left").join(values, "node", "left")
    return known.select("address", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("core", F.lit(0)).alias("coreness"))


def two_hop_neighbourhood(transfers: DataFrame, source: str) -> DataFrame:
    """Addresses reached from ``source`` in one or two directed hops, with direct row counts."""
    ensure_checkpoint_dir(transfers.sparkSession)
    edges = transfers.where(F.col("fromAddress").isNotNull() & F.col("toAddress").isNotNull()).select(
        F.col("fromAddress").alias("src"), F.col("toAddress").alias("dst")
    )
    first = (
        edges.where(F.col("src") == F.lit(source))
        .groupBy(F.col("dst").alias("address"))
        .agg(F.count(F.lit(1)).alias("paths_1"))
        .checkpoint()
    )
    n_first = first.count()
    frontier = first.select(F.col("address").alias("src"))
    if n_first <= BROADCAST_FRONTIER:
        frontier = F.broadcast(frontier)
    second = (
        edges.join(frontier, "src", "left_semi")
        .select(F.col("dst").alias("address"))
        .distinct()
        .join(first.select("address"), "address", "left_anti")
    )
    one = first.where(F.col("address") != F.lit(source)).select(
        "address", F.lit(1).alias("hops"), "paths_1"
    )
    two = second.where(F.col("address") != F.lit(source)).select(
        "address", F.lit(2).alias("hops"), F.lit(0).cast("bigint").alias("paths_1")
    )
    return one.unionByName(two)
