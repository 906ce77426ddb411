"""Streaming jobs bound to a warehouse folder.

Each job streams its table as it stands, drains it with an ``availableNow``
trigger, and returns the stream's current result. Progress and state live
below the session's checkpoint folder, in a folder of their own for each
source path, so calling a job again reads only what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import table_path
from ledgerlens.storage import source_key, work_dir
from ledgerlens.streaming import alerts
from ledgerlens.streaming import jobs as sj


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.transfer_stream(spark, table_path(tables_dir, "transfers"))


def stream_hourly_activity(spark, tables_dir):
    root = work_dir(spark, "streams", "hourly_activity", source_key(tables_dir))
    sj.run_hourly_activity(_transfers(spark, tables_dir), root)
    return sj.hourly_activity_now(spark, root)


def stream_sender_stats(spark, tables_dir):
    root = work_dir(spark, "streams", "sender_stats", source_key(tables_dir))
    sj.run_sender_stats(_transfers(spark, tables_dir), root)
    return sj.sender_stats_now(spark, root)


def stream_daily_chain_activity(spark, tables_dir):
    root = work_dir(spark, "streams", "daily_chain_activity", source_key(tables_dir))
    sj.run_daily_chain_activity(_transfers(spark, tables_dir), root)
    return sj.daily_chain_activity_now(spark, root)


def stream_address_features(spark, tables_dir):
    root = work_dir(spark, "streams", "address_features", source_key(tables_dir))
    sj.run_address_features(_transfers(spark, tables_dir), root)
    return sj.address_features_now(spark, root)


def stream_top_nodes(spark, tables_dir):
    root = work_dir(spark, "streams", "top_nodes", source_key(tables_dir))
    sj.run_address_features(_transfers(spark, tables_dir), root, refresh_report=True)
    return sj.latest_report(spark, root)


def stream_windowed_volume_watermarked(spark, tables_dir, lateness="2 hours"):
    root = work_dir(spark, "streams", "windowed_volume", source_key(tables_dir))
    sj.run_windowed_volume(_transfers(spark, tables_dir), root, lateness=lateness)
    return sj.windowed_volume_now(spark, root)


def stream_wallet_sessions(spark, tables_dir):
    root = work_dir(spark, "streams", "wallet_sessions", source_key(tables_dir))
    sj.run_wallet_sessions(_transfers(spark, tables_dir), root)
    return sj.wallet_sessions_now(spark, root)


def stream_unusual_activity_alerts(spark, tables_dir):
    root = work_dir(spark, "streams", "activity_alerts", source_key(tables_dir))
    alerts.run_activity_alerts(_transfers(spark, tables_dir), root)
    return alerts.raised_alerts(spark, root)


def stream_transfer_ingest(spark, tables_dir):
    root = work_dir(spark, "streams", "csv_ingest", source_key(tables_dir))
    sj.run_csv_ingest(sj.csv_line_stream(spark, table_path(tables_dir, "transfer_csv_lines")), root)
    return sj.ingested_rows(spark, root)
