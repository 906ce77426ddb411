"""Alerts of the activity stream on made-up wallets, across a restart."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from ledgerlens.functions.time import MS_PER_DAY
from ledgerlens.schema import TRANSFER_SCHEMA
from ledgerlens.streaming import alerts
from ledgerlens.streaming.jobs import transfer_stream

START = 1_740_960_000_000


def made_up_log() -> list[tuple]:
    """Every wallet gets 100 and pays about 10 a day. On day 30 some are emptied at once, some in many payments.

    Others empty themselves every day, or grow slowly.
    """
    rng, rows = random.Random(4), []

    def pay(a, b, amount, at):
        rows.append((f"{len(rows):064d}", a, b, float(amount), START + int(at), "send", "u", "U", "a", "a-1", "b", "b-1"))

    for w in range(24):
        kind = ("once", "steps", "steady", "habit")[w % 4]
        for day in range(45):
            at = day * MS_PER_DAY + rng.randint(0, 1000)
            pay("pool", f"{kind}{w}", 100, at)
            pay(f"{kind}{w}", "shop", 100 if kind == "habit" else rng.uniform(8, 12), at + 5000)
            if day == 30 and kind == "once":
                pay(f"{kind}{w}", "thief", 2700, at + 9000)
            if day == 30 and kind == "steps":
                for i in range(35):
                    pay(f"{kind}{w}", "thief", 80, at + 9000 + i)
    return sorted(rows, key=lambda r: r[4])


def test_drained_wallets_raise_one_alert_each(spark):
    rows = made_up_log()
    folder, root = (tempfile.mkdtemp(prefix=f"alerts-{name}-", dir="/tmp") for name in ("in", "out"))
    # The first stop falls between two of the payments that empty wallets step by step.
    middle = [i for i, r in enumerate(rows) if r[2] == "thief"][100]
    for i, part in enumerate((rows[:700], rows[700:middle], rows[middle:])):
        spark.createDataFrame(part, TRANSFER_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        alerts.run_activity_alerts(transfer_stream(spark, os.path.join(folder, "*")), root)
    alerts.run_activity_alerts(transfer_stream(spark, os.path.join(folder, "*")), root)
    found = sorted((r.address, r.reason) for r in alerts.raised_alerts(spark, root).collect())
    expected = [(f"once{w}", "unusual_amount") for w in range(0, 24, 4)] + [(f"steps{w}", "drained") for w in range(1, 24, 4)]
    assert found == sorted(expected)


def test_a_task_reads_many_wallets_in_one_frame(spark):
    """Wallets' states come back one row each, and a later batch goes on from them. All rows are made up."""
    moves = spark.range(3000).selectExpr(
        "concat('w', id % 1000) as address", "'u' as denom", f"{START} + id as timestamp", "-10.0D as amount", "'h' as txhash"
    )
    nothing = spark.createDataFrame([], alerts.WATCHED)
    first = alerts._watch_batch(moves, nothing, "7 days").cache()
    assert first.count() == 1000 and {r.payments for r in first.collect()} == {3}
    late = moves.withColumn("timestamp", F.lit(START - 8 * MS_PER_DAY))
    again = alerts._watch_batch(moves.unionByName(late), first, "7 days")
    assert [tuple(r) for r in again.groupBy("payments").count().collect()] == [(6, 1000)]
    much_later = alerts._watch_batch(moves.withColumn("timestamp", F.lit(START + 90 * MS_PER_DAY)).limit(1), first, "7 days")
    assert much_later.count() == 1000


def test_wallet_rests_before_the_next_alert():
    wallet = alerts.Wallet()
    for i in range(20):
        wallet, reason = wallet.after(i, -10.0)
        assert reason is None
    reasons = []
    for at, amount in ((20, 1e9), (30, 1e9), (40 + alerts.QUIET_MS, 1e15)):
        wallet, reason = wallet.after(at, -amount)
        reasons.append(reason)
    assert reasons == ["unusual_amount", None, "unusual_amount"]
