"""Streaming jobs: results equal the batch answers, across batches and restarts."""

from __future__ import annotations

import os
import tempfile
from importlib import resources

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import summaries as summ
from ledgerlens.schema import TRANSFER_SCHEMA
from ledgerlens.sources.tables import read_table, read_transfers
from ledgerlens.streaming import jobs as sj
from tests.conftest import duck
from tests.helpers import assert_same_rows


def _drop_folder(table: pa.Table, parts: int) -> tuple[str, list[pa.Table]]:
    """Split rows in arrival (file) order into ``parts`` chunks; the folder starts empty."""
    folder = tempfile.mkdtemp(prefix="drops-", dir="/tmp")
    size = -(-table.num_rows // parts)
    return folder, [table.slice(i, size) for i in range(0, table.num_rows, size)]


def _deliver(folder: str, chunk: pa.Table, n: int) -> None:
    pq.write_table(chunk, os.path.join(folder, f"part-{n:04d}.parquet"))


@pytest.fixture(scope="module")
def transfers_pdf(spark, small_dir):
    return read_transfers(spark, small_dir), pq.read_table(os.path.join(small_dir, "transfers.parquet"))


def test_aggregates_survive_restart(spark, transfers_pdf):
    batch, pdf = transfers_pdf
    folder, chunks = _drop_folder(pdf, 4)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    roots = {name: os.path.join(root, name) for name in ("hours", "senders", "days", "features")}

    def stream():
        return sj.transfer_stream(spark, folder, max_files_per_trigger=1)

    def run() -> None:
        sj.run_hourly_activity(stream(), roots["hours"])
        sj.run_sender_stats(stream(), roots["senders"])
        sj.run_daily_chain_activity(stream(), roots["days"])
        sj.run_address_features(stream(), roots["features"])

    for i, chunk in enumerate(chunks[:2]):
        _deliver(folder, chunk, i)
    run()  # first run sees half the drops, then stops
    for i, chunk in enumerate(chunks[2:], start=2):
        _deliver(folder, chunk, i)
    run()  # the restart resumes from its checkpoints
    run()  # nothing new: nothing may be counted twice
    assert_same_rows(sj.hourly_activity_now(spark, roots["hours"]), summ.hourly_activity(batch).toPandas())
    assert_same_rows(sj.sender_stats_now(spark, roots["senders"]), summ.sender_stats(batch).toPandas())
    assert_same_rows(
        sj.daily_chain_activity_now(spark, roots["days"]), summ.daily_chain_activity(batch).toPandas()
    )
    assert_same_rows(sj.address_features_now(spark, roots["features"]), feat.address_features(batch).toPandas())


def test_watermark_drops_rows_later_than_the_limit(spark):
    hour = 3_600_000
    base = 1_740_960_000_000
    # Made-up arrivals: three on-time rows, then one row two hours too late.
    first = [("A", "a.x", "b.y", 1.0, base + 10), ("B", "a.x", "b.y", 2.0, base + hour + 10),
             ("C", "a.x", "b.y", 3.0, base + 5 * hour)]
    late = [("D", "a.x", "b.y", 4.0, base + 20)]
    folder = tempfile.mkdtemp(prefix="drops-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-win-", dir="/tmp")

    def write(rows, n):
        full = [(h, f, t, a, ts, "send", "u", "U", "a", "a-1", "b", "b-1") for h, f, t, a, ts in rows]
        spark.createDataFrame(full, TRANSFER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch{n}")
        )

    write(first, 0)
    sj.run_windowed_volume(sj.transfer_stream(spark, os.path.join(folder, "*")), root, lateness="1 hour")
    write(late, 1)
    sj.run_windowed_volume(sj.transfer_stream(spark, os.path.join(folder, "*")), root, lateness="1 hour")
    out = sj.windowed_volume_now(spark, root).orderBy("window_start").collect()
    # The first two hours are final; the row for hour 0 arrived after that and is dropped.
    assert [(r.tx_count, r.total_amount) for r in out][:2] == [(1, 1.0), (1, 2.0)]
    assert all(r.total_amount != 5.0 for r in out)


def test_stream_top_nodes_refreshes_report(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-top-", dir="/tmp")
    sj.run_address_features(sj.transfer_stream(spark, os.path.join(small_dir, "transfers.parquet")), root, refresh_report=True)
    from ledgerlens.operators.report import top_nodes_report

    expected = top_nodes_report(read_transfers(spark, small_dir)).nodes.toPandas()
    got = sj.latest_report(spark, root)
    assert_same_rows(got.select(*expected.columns), expected)
    assert got.where(F.col("rank") == 1).count() == 1


def test_compaction_keeps_current_rows(spark, transfers_pdf):
    from ledgerlens.streaming import changelog

    batch, table = transfers_pdf
    folder, chunks = _drop_folder(table, 3)
    root = tempfile.mkdtemp(prefix="stream-compact-", dir="/tmp")
    _deliver(folder, chunks[0], 0)
    sj.run_sender_stats(sj.transfer_stream(spark, folder, 1), root)
    changelog.compact(spark, os.path.join(root, "state"), ["fromAddress"])
    for i, chunk in enumerate(chunks[1:], start=1):
        _deliver(folder, chunk, i)
    sj.run_sender_stats(sj.transfer_stream(spark, folder, 1), root)
    assert_same_rows(sj.sender_stats_now(spark, root), summ.sender_stats(batch).toPandas())
    changelog.compact(spark, os.path.join(root, "state"), ["fromAddress"])
    assert_same_rows(sj.sender_stats_now(spark, root), summ.sender_stats(batch).toPandas())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sessions_grow_and_join_as_rows_arrive_late(spark, small_dir, odd_dir, which):
    """The last half of the table arrives first, over a restart; sessions equal those of the whole table."""
    tables = small_dir if which == "small" else odd_dir
    folder, chunks = _drop_folder(pq.read_table(os.path.join(tables, "transfers.parquet")), 4)
    root = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    for part in ((3, 1), (0, 2)):
        for i in part:
            _deliver(folder, chunks[i], i)
        sj.run_wallet_sessions(sj.transfer_stream(spark, folder, max_files_per_trigger=1), root)
    sql = resources.files("ledgerlens.streaming").joinpath("wallet_sessions.sql").read_text()
    assert_same_rows(sj.wallet_sessions_now(spark, root), duck(tables).sql(sql).df())
