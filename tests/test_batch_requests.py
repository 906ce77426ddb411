"""Batched request answering agrees with answering each request on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import report as rep
from ledgerlens.operators import summaries as summ
from ledgerlens.operators.features import address_features
from ledgerlens.operators.scoring import normalized_features
from ledgerlens.sources.tables import read_table, read_transfers
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read_transfers(spark, small_dir), read_table(spark, small_dir, "report_requests")


def test_touching_paths_agree(spark, tables):
    transfers, _ = tables
    from ledgerlens.operators import features as feat
    from ledgerlens.operators import scoring as sc

    top = sc.top_weighted_nodes(sc.scored_addresses(feat.address_features(transfers)), 40).select("address")
    small = rep.transfers_touching(transfers, top, 40)
    large = rep.transfers_touching(transfers, top, rep.SEMI_JOIN_ADDRESSES + 1)
    assert_same_rows(large, small.toPandas())


def test_large_topk_ranks_by_partition_offsets(spark, tables, monkeypatch):
    transfers, _ = tables
    from ledgerlens.operators import ranking

    order = [F.col("tx_count").desc(), F.col("fromAddress").asc_nulls_last()]
    stats = summ.sender_stats(transfers).repartition(5)
    small = ranking.ranked_top(stats, order, 40).toPandas()
    monkeypatch.setattr(ranking, "LARGE_TOP", 10)
    large = ranking.ranked_top(stats, order, 40)
    assert_same_rows(large.select(*small.columns), small)
    assert sorted(r["rank"] for r in large.collect()) == list(range(1, 41))
