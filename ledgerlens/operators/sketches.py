"""Approximate answers with bounded state: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's HyperLogLog++ aggregate (per sender refined by a
hash-threshold sample, see ``approx_counterparties``) and quantiles its
Greenwald-Khanna summary, both mergeable across partitions. Heavy hitters
use a Misra-Gries summary per partition (``mapInPandas``): each partition
keeps at most ``capacity`` counters, the summaries are merged by a grouped
sum, and every estimate is low by at most ``rows / (capacity + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.functions.time import utc_date
from ledgerlens.storage import ensure_checkpoint_dir

# Senders' sampling thresholds are broadcast up to this many rows.
BROADCAST_SENDERS = 2_000_000


def approx_counterparties(transfers: DataFrame, sample_target: int = 4096, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct receivers per non-NULL sender, exact for all but the busiest.

    A distinct-value sample with a threshold per sender (a theta sketch):

    1. a coarse HyperLogLog++ estimate ``n`` per sender, in a few hundred
       bytes of state per sender;
    2. each sender keeps the receivers whose hash falls below
       ``theta = min(1, sample_target / n)``, and counts them exactly; the
       estimate is that count divided by ``theta``.

    A sender with up to about ``sample_target`` receivers is counted
    exactly; above that the relative error is about ``1/sqrt(sample_target)``
    (1.6 % by default), and the shuffle carries at most that many receivers
    per sender instead of every distinct (sender, receiver) pair.
    """
    senders = transfers.where(F.col("fromAddress").isNotNull())
    coarse = senders.groupBy("fromAddress").agg(F.approx_count_distinct("toAddress", rsd).alias("_n"))
    theta = coarse.select(
        F.col("fromAddress").alias("_sender"),
        F.least(F.lit(1.0), F.lit(float(sample_target)) / F.greatest(F.col("_n"), F.lit(1))).alias("_theta"),
    )
    unit = F.xxhash64("toAddress").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    # One threshold row per sender: broadcast it when counted small enough, so
    # a wallet with a large share of the rows is not shuffled to one task;
    # otherwise adaptive execution splits the skewed side of the join.
    ensure_checkpoint_dir(transfers.sparkSession)
    theta = theta.checkpoint()
    if theta.count() <= BROADCAST_SENDERS:
        theta = F.broadcast(theta)
    sampled = (
        senders.where(F.col("toAddress").isNotNull())
        .join(theta, F.col("fromAddress") == F.col("_sender"))
        .where(unit < F.col("_theta"))
        .groupBy("fromAddress", "_theta")
        .agg(F.count_distinct("toAddress").alias("_kept"))
    )
    est = sampled.select("fromAddress", F.round(F.col("_kept") / F.col("_theta")).cast("bigint").alias("approx_counterparties"))
    # Senders that only ever sent to NULL keep their row, with 0.
    every = coarse.select("fromAddress")
    return every.join(est, "fromAddress", "left").select(
        "fromAddress", F.coalesce("approx_counterparties", F.lit(0).cast("bigint")).alias("approx_counterparties")
    )


def approx_amount_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per source chain.

    Rank error is at most ``n / accuracy``; every value is an observed amount.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        transfers.where(F.col("fromChain").isNotNull() & F.col("amount").isNotNull())
        .groupBy("fromChain")
        .agg(F.count("amount").alias("n"), q.alias("q"))
        .select("fromChain", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_daily_active_addresses(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders or receivers per UTC day."""
    ends = transfers.where(F.col("timestamp").isNotNull()).select(
        utc_date("timestamp").alias("date"), F.explode(F.array("fromAddress", "toAddress")).alias("address")
    )
    return ends.groupBy("date").agg(F.approx_count_distinct("address", rsd).alias("approx_active"))


_SUMMARY = StructType([StructField("key", StringType(), True), StructField("count", LongType(), False)])


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["key"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"key": counters.index.astype(object), "count": counters.values.astype("int64")})

    return summarise


def heavy_hitters(keys: DataFrame, capacity: int = 2000) -> DataFrame:
    """Misra-Gries estimates (``key``, ``count``) of a single-column frame of keys."""
    summaries = keys.toDF("key").mapInPandas(_misra_gries(capacity), _SUMMARY)
    return summaries.groupBy("key").agg(F.sum("count").alias("count"))


def approx_top_senders(transfers: DataFrame, n: int = 10, capacity: int = 2000) -> DataFrame:
    """The ``n`` senders with the most transactions, from a bounded-memory summary."""
    keys = transfers.where(F.col("fromAddress").isNotNull() & F.col("txhash").isNotNull()).select("fromAddress")
    est = heavy_hitters(keys, capacity)
    top = est.orderBy(F.col("count").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("key").alias("fromAddress"),
        F.col("count").alias("est_count"),
    )
