"""Summaries of the transfer log: per sender, receiver, hour, week, chain and denomination.

Counts are ``count(txhash)``: a NULL hash is skipped and a repeated hash counts
again. Amount sums mix denominations exactly as the log stores them and stay
NULL for a group without any amount. Every aggregation is a two-phase hash
aggregate, so a busy key is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import MS_PER_HOUR, day_start_ms, local_millis, to_date, utc_date, utc_hour, week_start
from ledgerlens.operators.filters import DateLike, external_condition, filter_date_range
from ledgerlens.operators.ranking import ranked_top


def sender_stats(transfers: DataFrame) -> DataFrame:
    """Count, total and mean amount per sender, busiest first, ties by address."""
    stats = transfers.groupBy("fromAddress").agg(
        F.count("txhash").alias("tx_count"),
        F.sum("amount").alias("total_value"),
        F.avg("amount").alias("avg_value"),
    )
    return stats.orderBy(F.col("tx_count").desc(), F.col("fromAddress").asc_nulls_last())


def graph_nodes(transfers: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows of the sender statistics; 0 gives no rows."""
    return sender_stats(transfers).limit(max(int(limit), 0))


def hourly_activity(transfers: DataFrame, unit: str = "ms", time_zone: str | None = None) -> DataFrame:
    """Transactions per hour of day, in UTC or ``time_zone``; the NULL hour is a row of its own.

    ``unit`` is the timestamp's resolution: ``"ms"`` (the log's own) or
    ``"s"`` for epoch seconds.
    """
    if unit not in ("ms", "s"):
        raise ValueError("unit is 'ms' or 's'")
    ts = F.col("timestamp") if unit == "ms" else F.col("timestamp") * F.lit(1000)
    return (
        transfers.groupBy(utc_hour(local_millis(ts, time_zone)).alias("hour"))
        .agg(F.count("txhash").alias("tx_count"))
        .orderBy(F.col("hour").asc_nulls_last())
    )


def local_activity_calendar(transfers: DataFrame, start: DateLike, end: DateLike, time_zone: str) -> DataFrame:
    """How busy each hour of the week is in a zone: weekday (1 Monday), hour, occurrences, tx_count, mean_tx_count.

    All 168 hours are there. ``occurrences`` counts how often the local dates from
    ``start`` to ``end`` held the hour: one that clocks skip is missing once, one that
    they repeat counts twice.
    """
    spark = transfers.sparkSession

    def hour_of_week(ts) -> list:
        local = local_millis(ts, time_zone)
        return [(F.weekday(utc_date(local)) + 1).alias("weekday"), utc_hour(local).alias("hour")]

    begin, stop = day_start_ms(to_date(start), time_zone), day_start_ms(to_date(end) + dt.timedelta(days=1), time_zone)
    hours = spark.range(begin, max(begin, stop), MS_PER_HOUR).groupBy(*hour_of_week("id")).agg(F.count("*").alias("occurrences"))
    sent = filter_date_range(transfers, start, end, time_zone).groupBy(*hour_of_week("timestamp")).agg(F.count("txhash").alias("tx_count"))
    week = spark.range(7 * 24).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    counts = week.join(hours, ["weekday", "hour"], "left").join(sent, ["weekday", "hour"], "left")
    occurrences, tx_count = F.coalesce("occurrences", F.lit(0)).cast("int"), F.coalesce("tx_count", F.lit(0))
    return counts.select(
        "weekday",
        "hour",
        occurrences.alias("occurrences"),
        tx_count.alias("tx_count"),
        F.when(occurrences > 0, tx_count / occurrences).alias("mean_tx_count"),
    )


def _top_by_count(transfers: DataFrame, key: str, n: int) -> DataFrame:
    grouped = transfers.groupBy(key).agg(
        F.count("txhash").alias("tx_count"), F.sum("amount").alias("total_value")
    )
    return grouped.orderBy(F.col("tx_count").desc(), F.col(key).asc_nulls_last()).limit(int(n))


def top_senders(transfers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` senders with the most transactions (by count, not amount)."""
    return _top_by_count(transfers, "fromAddress", n)


def top_receivers(transfers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` receivers with the most transactions; self-transfers count."""
    return _top_by_count(transfers, "toAddress", n)


def weekly_top_senders(transfers: DataFrame, n: int = 10) -> DataFrame:
    """Per Monday-based UTC week, the ``n`` busiest senders with rank 1..n."""
    weekly = (
        transfers.where(F.col("timestamp").isNotNull())
        .groupBy(week_start(utc_date("timestamp")).alias("week_start"), "fromAddress")
        .agg(F.count("txhash").alias("tx_count"), F.sum("amount").alias("total_value"))
    )
    order = [F.col("tx_count").desc(), F.col("fromAddress").asc_nulls_last()]
    return ranked_top(weekly, order, n, ["week_start"]).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "fromAddress", "tx_count", "total_value"
    )


def chain_flow_matrix(transfers: DataFrame) -> DataFrame:
    """Counts and amounts per (source chain, destination chain) pair."""
    flows = transfers.groupBy("fromChain", "toChain").agg(
        F.count("txhash").alias("tx_count"), F.sum("amount").alias("total_amount")
    )
    return flows.withColumn("external", external_condition())


def daily_chain_activity(transfers: DataFrame) -> DataFrame:
    """Per UTC day and source chain: transactions, amount and distinct senders.

    The distinct count is planned as an aggregate on (day, chain, sender)
    first, so one busy day-chain group is spread over its senders.
    """
    return transfers.groupBy(utc_date("timestamp").alias("date"), "fromChain").agg(
        F.count("txhash").alias("tx_count"),
        F.sum("amount").alias("total_sent"),
        F.count_distinct("fromAddress").alias("distinct_senders"),
    )


def volume_by_denom(transfers: DataFrame, denoms: DataFrame) -> DataFrame:
    """Volume per denomination in base units, and in display units when registered.

    The registry is joined after aggregation, so the join sees one row per
    denomination on each side.
    """
    volume = transfers.groupBy("denom").agg(
        F.count("txhash").alias("tx_count"), F.sum("amount").alias("base_amount")
    )
    registry = denoms.select(
        F.col("denom").alias("registered_denom"),
        F.col("display_denom"),
        F.col("exponent"),
    )
    joined = volume.join(registry, volume["denom"] == registry["registered_denom"], "left")
    known = F.col("registered_denom").isNotNull()
    return joined.select(
        "denom",
        "tx_count",
        "base_amount",
        known.alias("known"),
        F.when(known, F.col("display_denom")).alias("display_denom"),
        F.when(known, F.col("base_amount") / F.pow(F.lit(10.0), F.col("exponent"))).alias(
            "display_amount"
        ),
    )


def counterparty_pairs(transfers: DataFrame) -> DataFrame:
    """The weighted edge list: one row per (sender, receiver) pair, self-pairs included."""
    return (
        transfers.where(F.col("fromAddress").isNotNull() & F.col("toAddress").isNotNull())
        .groupBy("fromAddress", "toAddress")
        .agg(
            F.count("txhash").alias("tx_count"),
            F.sum("amount").alias("total_amount"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def address_activity_span(transfers: DataFrame) -> DataFrame:
    """First and last UTC day each address appears, as sender or receiver, and its days active.

    For cohort and dormancy reports. Rows without a timestamp are left out;
    the NULL endpoint is not an address here.
    """
    ends = transfers.where(F.col("timestamp").isNotNull()).select(
        F.explode(F.array("fromAddress", "toAddress")).alias("address"), utc_date("timestamp").alias("date")
    )
    per_day = ends.where(F.col("address").isNotNull()).groupBy("address", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("address").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days_active"),
        F.sum("n").alias("appearances"),
    )


def display_volume_by_chain(transfers: DataFrame, denoms: DataFrame) -> DataFrame:
    """Per source chain and registered ticker: transactions and volume in display units.

    Base amounts are only comparable within a denomination; converting each
    registered denomination by its exponent makes chains comparable. Rows
    whose denomination is not registered are counted in ``unregistered_rows``
    of their chain's NULL-ticker row.
    """
    by_denom = transfers.groupBy("fromChain", "denom").agg(
        F.count("txhash").alias("tx_count"), F.sum("amount").alias("base_amount"), F.count(F.lit(1)).alias("rows")
    )
    registry = denoms.select(F.col("denom").alias("_denom"), "display_denom", "exponent")
    joined = by_denom.join(registry, by_denom["denom"] == registry["_denom"], "left")
    known = F.col("_denom").isNotNull()
    return joined.groupBy("fromChain", F.when(known, F.col("display_denom")).alias("display_denom")).agg(
        F.sum(F.when(known, F.col("tx_count"))).alias("tx_count"),
        F.sum(F.when(known, F.col("base_amount") / F.pow(F.lit(10.0), F.col("exponent")))).alias("display_amount"),
        F.sum(F.when(~known, F.col("rows"))).alias("unregistered_rows"),
    )
