"""Exact rules for text that nearly fits: one made-up row for each."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import analysis
from ledgerlens.operators import forecast, graph
from ledgerlens.operators.labels import label_resolution
from ledgerlens.plans import periods
from ledgerlens.plans.snapshot import snapshot_path
from ledgerlens.sources.tables import read_table, read_transfers


def test_labels_lose_all_white_space(spark):
    day = dt.datetime(2025, 3, 3)
    rows = spark.createDataFrame([("a", "\tBot \n", "manual", day)], "address string, label string, source string, labeled_at timestamp")
    assert label_resolution(rows).first().label == "bot"


def test_components_of_a_shuffled_path(spark):
    import random

    ids = [f"n{i:04d}" for i in range(3000)]
    random.Random(1).shuffle(ids)
    groups = graph.smallest_reachable(spark.createDataFrame(list(zip(ids, ids[1:])), "a string, b string"))
    assert [tuple(r) for r in groups.groupBy("component").count().collect()] == [("n0000", 3000)]


def test_forecast_starts_after_the_log_ends(spark, odd_dir):
    transfers = read_transfers(spark, odd_dir)
    last = transfers.agg(F.max(F.expr("date_from_unix_date(cast(floor(timestamp / 86400000) as int))"))).first()[0]
    starts = forecast.daily_volume_forecast(transfers).groupBy("fromChain").agg(F.min("date").alias("d")).collect()
    assert {r.d for r in starts} == {last + dt.timedelta(days=1)}


def test_snapshots_and_merged_tables_of_two_sources_coexist(spark, small_dir, odd_dir):
    first = analysis.scored_address_snapshot(spark, small_dir)
    n = first.count()
    analysis.scored_address_snapshot(spark, odd_dir)
    assert first.count() == n
    assert snapshot_path("r", None, None, (50.0000001, 50, 50)) != snapshot_path("r", None, None, (50, 50, 50))
    merged = analysis.transfer_incremental_merge(spark, small_dir).count()
    assert analysis.transfer_incremental_merge(spark, small_dir).count() == merged


def test_period_dates_reach_the_scan(spark, small_dir):
    changes = periods.tier_changes_between_periods(
        read_transfers(spark, small_dir), ("2025-03-03", "2025-03-30"), ("2025-03-31", "2025-04-27")
    )
    plan = changes._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(timestamp" in plan
