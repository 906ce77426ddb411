"""Alerts on wallets that depart from their own past, raised while transfers arrive.

State is kept per address and denomination: what it usually pays, what it holds as far
as the log tells, and the highest holding. Wallets that stay silent are forgotten, so
state follows the active ones. It is a table written with every micro-batch: a task reads
many wallets in order, each with its state first, in frames of bounded size. Nothing is
called once per wallet, as there are far more wallets than rows of a usual one.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import MS_PER_DAY
from ledgerlens.storage import exists, remove_own_output
from ledgerlens.streaming.changelog import batch_path, changelog_writer, run_available

# Payments a wallet must have made before its behaviour counts as known.
KNOWN_AFTER = 10
# A payment is unusual beyond this many standard deviations of the logarithm of past ones.
DEVIATIONS, LEAST_DEVIATION = 4.0, 0.25
# Drained: this share or less of the highest holding is left within a day of it.
LEFT = 0.1
QUIET_MS, FORGOTTEN_MS = 3 * MS_PER_DAY, 60 * MS_PER_DAY

ALERTS = "address string, denom string, timestamp long, txhash string, reason string, amount double, usual_amount double"
STATE = "payments long, mean double, squares double, held double, highest double, highest_at long, last_at long, emptied boolean, alerted boolean"


class Wallet(NamedTuple):
    payments: int = 0
    mean: float = 0.0
    squares: float = 0.0
    held: float = 0.0
    highest: float = 0.0
    highest_at: int = 0
    last_at: int = 0
    emptied: bool = False
    alerted: bool = False

    def after(self, at: int, amount: float) -> tuple[Wallet, str | None]:
        """The wallet after it received (or, below 0, sent) an amount, and why that deserves an alert.

        A wallet raises one alert, then none until it has rested for ``QUIET_MS``. One that
        ran empty before its behaviour was known does so by habit, and may go on.
        """
        alerted = self.alerted and at - self.last_at < QUIET_MS
        held, last_at = self.held + amount, max(at, self.last_at)
        if amount > 0:
            top = {"highest": held, "highest_at": at} if held >= self.highest else {}
            return self._replace(held=held, last_at=last_at, alerted=alerted, **top), None
        size, known, reason = math.log10(-amount), self.payments >= KNOWN_AFTER, None
        spread = max(math.sqrt(self.squares / self.payments), LEAST_DEVIATION) if known else 0.0
        empty = self.highest > 0 and held <= LEFT * self.highest
        if known and size > self.mean + DEVIATIONS * spread:
            reason = "unusual_amount"
        elif known and empty and not self.emptied and at - self.highest_at <= MS_PER_DAY:
            reason = "drained"
        payments, step = self.payments + 1, size - self.mean
        mean = self.mean + step / payments
        # An emptied wallet starts again from what it holds now.
        top = {"highest": max(held, 0.0), "highest_at": at} if empty else {}
        wallet = self._replace(
            payments=payments, mean=mean, squares=self.squares + step * (size - mean), held=held, last_at=last_at,
            emptied=self.emptied or empty, alerted=alerted or reason is not None, **top,
        )
        return wallet, None if alerted else reason


# Rows of a task: a wallet's state (``known``), then its transfers in order.
ROWS = ["address", "denom", "known", "timestamp", "amount", "txhash", *Wallet._fields]
WATCHED = f"{ALERTS}, {STATE}"


def _watch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Alerts, and each wallet's new state as a row without a reason."""
    columns = [c.split()[0] for c in WATCHED.split(", ")]
    key, wallet = None, Wallet()
    for frame in frames:
        found = []
        for address, denom, known, at, amount, txhash, *state in zip(*(frame[c].tolist() for c in ROWS)):
            if (address, denom) != key:
                if key is not None:
                    found.append((*key, 0, None, None, 0.0, 0.0, *wallet))
                key, wallet = (address, denom), Wallet()
            if known:
                wallet = Wallet(*state)
                continue
            usual = 10**wallet.mean
            wallet, reason = wallet.after(at, amount)
            if reason:
                found.append((*key, at, txhash, reason, -amount, usual, *Wallet()))
        yield pd.DataFrame(found, columns=columns)
    if key is not None:
        yield pd.DataFrame([(*key, 0, None, None, 0.0, 0.0, *wallet)], columns=columns)


def _watch_batch(moves: DataFrame, before: DataFrame, lateness: str) -> DataFrame:
    """``WATCHED`` rows of a batch of moves, given the wallets before it."""
    latest = before.agg(F.max("last_at")).first()[0]
    if latest is not None:
        since = F.timestamp_millis(F.lit(latest)) - F.expr(f"interval {lateness}")
        moves = moves.where(F.timestamp_millis("timestamp") > since)
        before = before.where(F.timestamp_millis(F.col("last_at") + FORGOTTEN_MS) > since)
    unknown = [F.lit(v).cast(c.split()[1]).alias(c.split()[0]) for c, v in zip(STATE.split(", "), Wallet())]
    moves = moves.select("address", "denom", F.lit(False).alias("known"), "timestamp", "amount", "txhash", *unknown)
    states = before.select("address", "denom", F.lit(True).alias("known"), "timestamp", "amount", "txhash", *Wallet._fields)
    order = ("address", "denom", F.desc("known"), "timestamp", "amount", F.asc_nulls_last("txhash"))
    return moves.unionByName(states).repartition("address", "denom").sortWithinPartitions(*order).mapInPandas(_watch, WATCHED)


def run_activity_alerts(stream: DataFrame, root: str, lateness: str = "7 days"):
    """Watch arriving transfers; write each batch's alerts below ``root``, once however often it is replayed.

    Takes rows with a time, a denomination and a finite amount above 0; transfers to
    oneself move nothing. Rows later than ``lateness`` behind the latest are dropped.
    """
    usable = stream.where(
        "timestamp is not null and denom is not null and amount > 0 and amount < double('infinity') "
        "and not fromAddress <=> toAddress"
    )
    legs = F.array(
        F.struct(F.col("fromAddress").alias("address"), (-F.col("amount")).alias("amount")),
        F.struct(F.col("toAddress").alias("address"), F.col("amount").alias("amount")),
    )
    moves = usable.select("timestamp", "denom", "txhash", F.explode(legs).alias("leg"))
    moves = moves.select("timestamp", "denom", "txhash", "leg.*").where("address is not null")
    wallets, own = posixpath.join(root, "wallets"), []
    write_alerts = changelog_writer(posixpath.join(root, "alerts"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, batch_path(wallets, batch_id)
        known = spark.read.schema(WATCHED)
        before = known.parquet(batch_path(wallets, batch_id - 1)) if batch_id else spark.createDataFrame([], WATCHED)
        _watch_batch(batch, before.where("reason is null"), lateness).write.mode("overwrite").parquet(path)
        write_alerts(known.parquet(path).where("reason is not null").select(*[c.split()[0] for c in ALERTS.split(", ")]), batch_id)
        # A batch may be repeated after a stop, so the state before it stays.
        own.append(path)
        if len(own) > 2:
            remove_own_output(spark, own.pop(0))

    query = (
        moves.writeStream.foreachBatch(watch)
        .option("checkpointLocation", posixpath.join(root, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    path = posixpath.join(root, "alerts")
    if not exists(spark, path):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(path)
