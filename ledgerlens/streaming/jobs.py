"""Streaming jobs over arriving transfers and CSV lines.

Every job keeps its progress and aggregation state in a checkpoint folder
and writes its output idempotently per micro-batch, so it can be stopped and
restarted at any point without losing or double-counting a row. Aggregates
keep state without a watermark, because rows arriving days late must still
count in their own hour or day; their state is one row per key (hour,
sender, day-chain-sender, feature grain), which grows with the keys, not
with the rows. The windowed volume job is the exception: it emits each hour
once final and drops rows later than its lateness limit.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.functions.time import utc_date, utc_hour
from ledgerlens.operators.features import GRAIN_KEYS, fold_features, leg_grain, transfer_legs
from ledgerlens.operators.report import report_nodes
from ledgerlens.operators.scoring import scored_addresses, top_weighted_nodes
from ledgerlens.plans.ingest import CURATED_COLUMNS
from ledgerlens.schema import TRANSFER_SCHEMA
from ledgerlens.sources.csv_lines import (
    NO_HEADER,
    QUARANTINED,
    classify_lines,
    header_lines,
    quarantined_lines,
    typed_rows,
)
from ledgerlens.storage import exists
from ledgerlens.streaming.changelog import changelog_writer, current_rows, run_available, batch_path

LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)


def _stream_path(path: str) -> str:
    """A file stream source needs a folder or a glob; a single file becomes a glob."""
    if os.path.isfile(path):
        head, tail = posixpath.split(path)
        return posixpath.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def transfer_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transfers arriving as Parquet files under ``path``, with the fixed schema."""
    reader = spark.readStream.schema(TRANSFER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def csv_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def _run_update(agg: DataFrame, root: str, name: str, then=None):
    query = (
        agg.writeStream.queryName(f"{name}_{abs(hash(root)) % 10**8}")
        .outputMode("update")
        .foreachBatch(changelog_writer(posixpath.join(root, "state"), then))
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


# Hourly histogram -----------------------------------------------------------

def run_hourly_activity(stream: DataFrame, root: str):
    agg = stream.groupBy(utc_hour("timestamp").alias("hour")).agg(F.count("txhash").alias("tx_count"))
    return _run_update(agg, root, "hourly_activity")


def hourly_activity_now(spark: SparkSession, root: str) -> DataFrame:
    state = current_rows(spark, posixpath.join(root, "state"), ["hour"])
    return state.select("hour", "tx_count").orderBy(F.col("hour").asc_nulls_last())


# Sender statistics ----------------------------------------------------------

def run_sender_stats(stream: DataFrame, root: str):
    agg = stream.groupBy("fromAddress").agg(
        F.count("txhash").alias("tx_count"),
        F.sum("amount").alias("total_value"),
        F.count("amount").alias("amounts"),
    )
    return _run_update(agg, root, "sender_stats")


def sender_stats_now(spark: SparkSession, root: str) -> DataFrame:
    state = current_rows(spark, posixpath.join(root, "state"), ["fromAddress"])
    avg = F.when(F.col("amounts") > 0, F.col("total_value") / F.col("amounts"))
    return state.select("fromAddress", "tx_count", "total_value", avg.alias("avg_value")).orderBy(
        F.col("tx_count").desc(), F.col("fromAddress").asc_nulls_last()
    )


# Daily chain activity -------------------------------------------------------

def run_daily_chain_activity(stream: DataFrame, root: str):
    """State per (day, chain, sender), so distinct senders stay exact under late rows."""
    agg = stream.groupBy(utc_date("timestamp").alias("date"), "fromChain", "fromAddress").agg(
        F.count("txhash").alias("tx_count"), F.sum("amount").alias("total_sent")
    )
    return _run_update(agg, root, "daily_chain_activity")


def daily_chain_activity_now(spark: SparkSession, root: str) -> DataFrame:
    state = current_rows(spark, posixpath.join(root, "state"), ["date", "fromChain", "fromAddress"])
    return state.groupBy("date", "fromChain").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("total_sent").alias("total_sent"),
        F.count("fromAddress").alias("distinct_senders"),
    )


# Address features and the ranking -------------------------------------------

def run_address_features(stream: DataFrame, root: str, refresh_report: bool = False):
    """Keep the feature grain in the state store; optionally refresh the top ten per batch."""
    agg = leg_grain(transfer_legs(stream))
    then = None
    if refresh_report:
        spark = stream.sparkSession

        def then(batch_id: int) -> None:
            report = top_nodes_now(spark, root)
            report.write.mode("overwrite").parquet(batch_path(posixpath.join(root, "report"), batch_id))

    return _run_update(agg, root, "address_features", then)


def address_features_now(spark: SparkSession, root: str) -> DataFrame:
    return fold_features(current_rows(spark, posixpath.join(root, "state"), list(GRAIN_KEYS)))


def top_nodes_now(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    scored = scored_addresses(address_features_now(spark, root))
    return report_nodes(top_weighted_nodes(scored, top_n))


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The top ten as refreshed after the last completed batch."""
    reports = spark.read.parquet(posixpath.join(root, "report"))
    last = reports.agg(F.max("batch_id")).first()[0]
    return reports.where(F.col("batch_id") == last).drop("batch_id")


# Sending sessions -----------------------------------------------------------

# Payments of one sender at most this far apart belong to one session.
SESSION_GAP_MS = 1_800_000


def run_wallet_sessions(stream: DataFrame, root: str):
    """State per (sender, slot, receiver), where a slot is as long as the gap that ends a session.

    Two payments in one slot lie closer than the gap, so a slot never spans two sessions.
    Sessions are put together from slots when they are read: a row that comes days late
    changes its own slot only, yet may extend a session or join two.
    """
    slot = F.col("timestamp") - F.pmod("timestamp", F.lit(SESSION_GAP_MS))
    sent = stream.where(F.col("fromAddress").isNotNull() & F.col("timestamp").isNotNull())
    agg = sent.groupBy(F.col("fromAddress").alias("address"), slot.alias("slot"), F.col("toAddress").alias("receiver")).agg(
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"), F.count("txhash").alias("transfers")
    )
    return _run_update(agg, root, "wallet_sessions")


def wallet_sessions_now(spark: SparkSession, root: str) -> DataFrame:
    """One row per sender and session: its bounds, transfers and distinct receivers.

    A sender's slots are ordered in one window; there are at most 48 a day, however
    busy the sender is.
    """
    state = current_rows(spark, posixpath.join(root, "state"), ["address", "slot", "receiver"])
    slots = state.groupBy("address", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    in_time = Window.partitionBy("address").orderBy("slot")
    goes_on = F.col("first_at") - F.lag("last_at").over(in_time) <= SESSION_GAP_MS
    opened = slots.withColumn("opened_at", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("first_at")))
    started = opened.select("address", "slot", F.last("opened_at", ignorenulls=True).over(in_time).alias("started_at"))
    # Grouped by receiver first, so a session with many receivers is counted by many tasks.
    per_receiver = state.join(started, ["address", "slot"]).groupBy("address", "started_at", "receiver").agg(
        F.max("last_at").alias("last_at"), F.sum("transfers").alias("transfers")
    )
    return per_receiver.groupBy("address", "started_at").agg(
        F.max("last_at").alias("ended_at"), F.sum("transfers").alias("transfers"), F.count("receiver").alias("receivers")
    )


# Watermarked hourly windows -------------------------------------------------

def run_windowed_volume(stream: DataFrame, root: str, lateness: str = "2 hours", window: str = "1 hour"):
    """Hourly event-time windows, each emitted once when the watermark passes its end.

    Rows older than the watermark (latest event time seen minus
    ``lateness``) are dropped, which bounds the state to the open windows.
    """
    events = stream.where(F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("timestamp")
    )
    agg = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("txhash").alias("tx_count"),
            F.sum("amount").alias("total_amount"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "rows",
            "tx_count",
            "total_amount",
        )
    )
    query = (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("path", posixpath.join(root, "windows"))
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def windowed_volume_now(spark: SparkSession, root: str) -> DataFrame:
    path = posixpath.join(root, "windows")
    schema = "window_start timestamp, window_end timestamp, rows bigint, tx_count bigint, total_amount double"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# CSV ingest -----------------------------------------------------------------

def run_csv_ingest(stream: DataFrame, root: str):
    """Parse arriving CSV lines by the headers seen so far; append rows and quarantine.

    Each batch first records its header lines, then parses its other lines against every
    header recorded up to and including this batch. A line that arrives before its file's
    header waits for it: each batch takes up the lines that the one before left waiting.
    Outputs are written per batch id, so a replayed batch overwrites its own output.
    """
    headers_root, waiting_root = (posixpath.join(root, name) for name in ("headers", "waiting"))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        header_lines(batch).write.mode("overwrite").parquet(batch_path(headers_root, batch_id))
        known = spark.read.parquet(headers_root).where(F.col("batch_id") <= batch_id).drop("batch_id")
        if exists(spark, batch_path(waiting_root, batch_id - 1)):
            batch = batch.unionByName(spark.read.schema(LINES_SCHEMA).parquet(batch_path(waiting_root, batch_id - 1)))
        classified = classify_lines(batch, known.dropDuplicates(["file_name"]))
        rows = typed_rows(classified, with_memo=False, with_date=True)
        rows.write.mode("overwrite").parquet(batch_path(posixpath.join(root, "curated"), batch_id))
        bad = quarantined_lines(classified)
        early = F.col("reason") == NO_HEADER
        bad.where(~early).write.mode("overwrite").parquet(batch_path(posixpath.join(root, QUARANTINED), batch_id))
        bad.where(early).drop("reason").write.mode("overwrite").parquet(batch_path(waiting_root, batch_id))

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, "curated")).select(*CURATED_COLUMNS)
