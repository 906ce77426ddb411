"""Wallets emptied step by step, with nothing coming in between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.time import MS_PER_DAY
from ledgerlens.schema import TRANSFER_COLUMNS


def drained_wallets(transfers: DataFrame, least_moves: int = 3, gap_ms: int = MS_PER_DAY, left: float = 0.1) -> DataFrame:
    """Runs of payments that left a wallet with at most ``left`` of what it held of a denomination.

    Equal rows count once. A move is a moment at which an address gained or lost something;
    a drain is a longest run of at least ``least_moves`` losses, each within ``gap_ms`` of the
    one before. Balances are what the log itself brought in, so they may fall below 0.
    """
    usable = transfers.select(*TRANSFER_COLUMNS).distinct().where(
        "denom is not null and timestamp is not null and amount > 0 and amount < double('infinity') "
        "and not fromAddress <=> toAddress"
    )
    legs = F.array(
        F.struct(F.col("toAddress").alias("address"), F.col("amount").alias("change")),
        F.struct(F.col("fromAddress").alias("address"), (-F.col("amount")).alias("change")),
    )
    moves = (
        usable.select("denom", "timestamp", F.explode(legs).alias("leg"))
        .where("leg.address is not null")
        .groupBy("leg.address", "denom", "timestamp")
        .agg(F.sum("leg.change").alias("change"))
        .where("change != 0")
    )
    in_time = Window.partitionBy("address", "denom").orderBy("timestamp")
    goes_on = (
        (F.col("change") < 0) & (F.lag("change").over(in_time) < 0)
        & (F.col("timestamp") - F.lag("timestamp").over(in_time) <= gap_ms)
    )
    runs = moves.withColumns({"balance": F.sum("change").over(in_time), "begins": F.when(goes_on, 0).otherwise(1)})
    runs = runs.withColumn("run", F.sum("begins").over(in_time)).where("change < 0")
    return (
        runs.groupBy("address", "denom", "run")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("moves"),
            F.min_by(F.col("balance") - F.col("change"), "timestamp").alias("balance_before"),
            F.max_by("balance", "timestamp").alias("balance_after"),
        )
        .where((F.col("moves") >= least_moves) & (F.col("balance_before") > 0))
        .where(F.col("balance_after") <= left * F.col("balance_before"))
        .drop("run")
    )
