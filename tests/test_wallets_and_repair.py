"""Wallet reports, the repaired log and drop reconciliation against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import analysis
from ledgerlens.operators import report, scoring, wallets
from ledgerlens.plans.repair import repair_transfer_log
from ledgerlens.sources.tables import read_table, read_transfers


def test_separation_counts_every_pair(spark):
    rows = [("a", 0.5, "bot"), ("b", 0.5, "person"), ("c", 0.1, "exchange"), ("d", 0.5004, "bot"), ("e", 0.5002, "person"), ("f", -0.2, "bot")]
    scored = spark.createDataFrame([(a, s) for a, s, _ in rows], "address string, s double")
    scored = scored.select("address", *[F.col("s").alias(name) for name in wallets.SCORES])
    labels = spark.createDataFrame([(a, kind) for a, _, kind in rows], "address string, label string")
    bots = [s for _, s, kind in rows if kind == "bot"]
    others = [s for _, s, kind in rows if kind != "bot"]
    expected = sum((b > o) + (b == o) / 2 for b in bots for o in others) / 9
    got = wallets.score_bot_separation(scored, labels).collect()
    assert {r.score for r in got} == set(wallets.SCORES)
    assert all((r.bots, r.others) == (3, 3) and r.separation == pytest.approx(expected) for r in got)
    empty = wallets.score_bot_separation(scored, labels.where("label = 'none'")).collect()
    assert len(empty) == 4 and all(r.bots == 0 and r.separation is None for r in empty)


def test_local_report_equals_a_report_over_local_times(spark, sf_dir):
    """Moving every timestamp by hand and asking for UTC dates gives the same nodes."""
    zone = ZoneInfo("Europe/Berlin")

    @F.udf("long")
    def moved(ms):
        if ms is None:
            return None
        return ms + int(dt.datetime.fromtimestamp(ms / 1000, zone).utcoffset().total_seconds()) * 1000

    local = read_transfers(spark, sf_dir).withColumn("timestamp", moved("timestamp"))
    expected = report.top_nodes_report(local, "2025-03-24", "2025-04-06").nodes.drop("tier").collect()
    got = analysis.localized_ranking_report(spark, sf_dir)
    assert got.drop("tier").collect() == expected
    assert {r.tier for r in got.collect()} <= {"Diamant", "Gold", "Silber", "Bronze"}
    listed = report.top_nodes_report(
        read_transfers(spark, sf_dir), "2025-03-30", "2025-03-30", time_zone="Europe/Berlin", tier_bounds=scoring.TIER_BOUNDS
    ).transfers.collect()
    assert listed and {r.date for r in listed} == {dt.date(2025, 3, 30)}
    # The day has 23 hours, as clocks go forward.
    assert all(1743289200000 <= r.timestamp < 1743289200000 + 23 * 3_600_000 for r in listed)


def test_repairing_twice_changes_nothing(spark, odd_dir):
    chains, denoms = read_table(spark, odd_dir, "chains"), read_table(spark, odd_dir, "denoms")
    once = repair_transfer_log(read_transfers(spark, odd_dir), chains, denoms)
    twice = repair_transfer_log(once.transfers, chains, denoms)
    assert once.quarantined.count() > 0 and twice.quarantined.isEmpty()
    assert once.transfers.exceptAll(twice.transfers).isEmpty() and twice.transfers.exceptAll(once.transfers).isEmpty()
