"""A ten-row transfer table worked out by hand: NULLs, a repeated hash, a
self-transfer, the midnight boundary, a receive-only address and an address
without a dot. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import filters as flt
from ledgerlens.operators import report as rep
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as summ
from ledgerlens.schema import TRANSFER_COLUMNS, TRANSFER_SCHEMA, MissingColumnsError

# txhash, timestamp, fromAddress, toAddress, amount, fromChain, toChain
EDGE_ROWS = [
    ("AAAAA01", 1613606400000, "cosmos.aaaa", "cosmos.bbbb", 100.0, "cosmos", "cosmos"),
    ("AAAAA02", 1613692799999, "cosmos.aaaa", "iris.cccc", 50.0, "cosmos", "iris"),
    ("BBBBB03", 1613692800000, "cosmos.aaaa", "cosmos.bbbb", 30.0, "cosmos", "cosmos"),
    ("BBBBB04", 1613736000000, "cosmos.aaaa", "kava.dddd", 20.0, "cosmos", "kava"),
    ("CCCCC05", 1613710800000, "cosmos.bbbb", "cosmos.bbbb", 10.0, "cosmos", "cosmos"),
    ("CCCCC05", 1613710800000, "cosmos.bbbb", "iris.cccc", None, "cosmos", "iris"),
    (None, 1613808000000, "iris.cccc", "cosmos.aaaa", 40.0, "iris", "cosmos"),
    ("DDDDD08", 1613811600000, "nodot", "cosmos.aaaa", 5.0, None, "cosmos"),
    ("EEEEE09", None, "iris.cccc", "kava.dddd", 8.0, "iris", "kava"),
    ("FFFFF10", 1613815200000, None, "kava.dddd", 7.0, "kava", "kava"),
]

# address -> twelve features in report order
EXPECTED_FEATURES = {
    "cosmos.aaaa": (4, 200, 1, 45, 1.5, 2, 3, 2, 2, 70, 0, 40),
    "cosmos.bbbb": (2, 10, 3, 140, 0, 1, 2, 2, 1, 0, 0, 0),
    "iris.cccc": (1, 48, 2, 50, 1, 1, 2, 2, 1, 48, 2, 50),
    "kava.dddd": (0, 0, 3, 35, 0, 0, 0, 2, 0, 0, 2, 28),
    "nodot": (1, 5, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0),
    None: (0,) * 12,
}

# address -> batch, count, amount, final score, English tier, chain; in rank order
EXPECTED_RANKING = [
    ("cosmos.bbbb", 0.799775, 0.750000, 0.525000, 1.037388, "diamond", "cosmos"),
    ("cosmos.aaaa", 0.499800, 0.666667, 0.660714, 0.913591, "diamond", "cosmos"),
    ("iris.cccc", 0.391554, 0.458333, 0.298571, 0.574230, "gold", "iris"),
    ("kava.dddd", 0.500000, 0.500000, 0.125000, 0.562500, "gold", "kava"),
    ("nodot", 0.799551, 0.125000, 0.012500, 0.468526, "silver", "nodot"),
    (None, 0.500000, 0.000000, 0.000000, 0.250000, "silver", None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for h, ts, frm, to, amt, fc, tc in EDGE_ROWS:
        rows.append((h, frm, to, amt, ts, "send", None, None, fc, None, tc, None))
    return spark.createDataFrame(rows, TRANSFER_SCHEMA)


def hashes(df):
    return sorted((r.txhash, r.timestamp) for r in df.select("txhash", "timestamp").collect())


def row_ids(df):
    """1-based positions in EDGE_ROWS of the rows in ``df``."""
    keys = [(h, ts, f, t) for h, ts, f, t, *_ in EDGE_ROWS]
    return sorted(keys.index((r.txhash, r.timestamp, r.fromAddress, r.toAddress)) + 1 for r in df.collect())


def test_features(edge):
    got = {r.address: tuple(r[c] for c in sc.FEATURE_COLUMNS) for r in feat.address_features(edge).collect()}
    assert set(got) == set(EXPECTED_FEATURES)
    for address, values in EXPECTED_FEATURES.items():
        assert got[address] == pytest.approx(values, abs=1e-9), address


def test_ranking(edge):
    scored = sc.scored_addresses(feat.address_features(edge))
    top = sc.top_weighted_nodes(scored, 10).orderBy("rank").collect()
    assert [r.address for r in top] == [e[0] for e in EXPECTED_RANKING]
    for r, e in zip(top, EXPECTED_RANKING):
        assert (r.batch_quant_score, r.tx_count_score, r.tx_amount_score, r.final_score) == pytest.approx(
            e[1:5], abs=1e-6
        )
        assert sc.ENGLISH_TIERS[r.tier] == e[5]
        assert r.chain == e[6]


def test_single_hour_entropy_is_positive_zero(edge):
    rows = {r.fromAddress: r.hour_entropy for r in feat.hour_entropy(edge).collect()}
    assert str(rows["cosmos.bbbb"]) == "0.0"


def test_filters(edge):
    assert row_ids(flt.filter_date_range(edge, "2021-02-18", "2021-02-18")) == [1, 2]
    assert row_ids(flt.filter_chain(edge, "iris")) == [2, 6, 7, 9]
    assert row_ids(flt.address_transfers(edge, "cosmos.bbbb")) == [1, 3, 5, 6]
    assert row_ids(flt.cross_chain_transfers(edge)) == [2, 4, 6, 7, 9]
    assert flt.filter_date_range(edge, "2021-02-19", "2021-02-18").count() == 0
    assert flt.filter_date_range(edge, None, None).count() == 10
    assert row_ids(flt.filter_date_range(edge, "2021-02-20", None)) == [7, 8, 10]
    assert row_ids(flt.filter_date_range(edge, None, "2021-02-18")) == [1, 2]
    assert flt.filter_chain(edge, "").count() == 10


def test_summaries(edge):
    stats = {r.fromAddress: (r.tx_count, r.total_value, r.avg_value) for r in summ.sender_stats(edge).collect()}
    assert stats == {
        "cosmos.aaaa": (4, 200, 50),
        "cosmos.bbbb": (2, 10, 10),
        "iris.cccc": (1, 48, 24),
        "nodot": (1, 5, 5),
        None: (1, 7, 7),
    }
    hours = {r.hour: r.tx_count for r in summ.hourly_activity(edge).collect()}
    assert hours == {0: 2, 5: 2, 8: 0, 9: 1, 10: 1, 12: 1, 23: 1, None: 1}
    receivers = [(r.toAddress, r.tx_count, r.total_value) for r in summ.top_receivers(edge, 4).collect()]
    assert receivers == [
        ("cosmos.bbbb", 3, 140),
        ("kava.dddd", 3, 35),
        ("iris.cccc", 2, 50),
        ("cosmos.aaaa", 1, 45),
    ]
    assert summ.graph_nodes(edge, 0).count() == 0


def test_related_transfers_each_once(edge):
    scored = sc.scored_addresses(feat.address_features(edge))
    top = sc.top_weighted_nodes(scored, 2)
    related = rep.related_transfers(edge, top, 2)
    assert row_ids(related) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_report_abbreviates(edge):
    report = rep.top_nodes_report(edge)
    nodes = report.nodes.orderBy("rank").collect()
    assert [n.address for n in nodes][:2] == ["cosmo", "cosmo"]
    assert nodes[0].chain == "cosmos"
    assert {len(r.txhash) for r in report.transfers.collect() if r.txhash} == {5}
    assert report.transfers.columns == list(TRANSFER_COLUMNS) + ["date"]


def test_constant_features(edge):
    one = edge.where(F.col("txhash") == "CCCCC05").where(F.col("amount").isNotNull())
    scored = sc.scored_addresses(feat.address_features(one)).collect()
    assert len(scored) == 1
    assert all(scored[0][c] == 0 for c in sc.NORM_COLUMNS)
    assert scored[0].batch_quant_score == pytest.approx(0.5)
    assert scored[0].final_score == pytest.approx(0.25)


def test_zero_weights_are_bronze_in_address_order(edge):
    scored = sc.scored_addresses(feat.address_features(edge), 0.0, 0.0, 0.0)
    top = sc.top_weighted_nodes(scored, 10).orderBy("rank").collect()
    assert {r.final_score for r in top} == {0.0}
    assert {sc.ENGLISH_TIERS[r.tier] for r in top} == {"bronze"}
    assert [r.address for r in top] == ["cosmos.aaaa", "cosmos.bbbb", "iris.cccc", "kava.dddd", "nodot", None]


def test_doubling_weights_keeps_order(edge):
    base = sc.top_weighted_nodes(sc.scored_addresses(feat.address_features(edge)), 10)
    double = sc.top_weighted_nodes(sc.scored_addresses(feat.address_features(edge), 100.0, 100.0, 100.0), 10)
    a = base.orderBy("rank").collect()
    b = double.orderBy("rank").collect()
    assert [r.address for r in a] == [r.address for r in b]
    assert [2 * r.final_score for r in a] == pytest.approx([r.final_score for r in b])


def test_empty_input_keeps_schema(edge):
    report = rep.top_nodes_report(edge, "2030-01-02", "2030-01-01")
    assert report.nodes.count() == 0 and report.transfers.count() == 0
    assert report.nodes.columns[0] == "rank"


def test_time_columns_are_utc(edge):
    rows = flt.transfer_time_columns(edge).where(F.col("txhash").isin("AAAAA02", "BBBBB03")).collect()
    got = sorted((r.txhash, r.date, r.hour) for r in rows)
    assert got == [("AAAAA02", dt.date(2021, 2, 18), 23), ("BBBBB03", dt.date(2021, 2, 19), 0)]


def test_missing_timestamp_is_named(edge):
    with pytest.raises(MissingColumnsError, match="timestamp"):
        feat.address_features(edge.drop("timestamp"))


def test_hourly_activity_in_seconds_reads_like_the_old_service(spark):
    rows = [("H", "a.x", "b.y", 1.0, 1613651332000, "send", None, None, "a", None, "b", None)]
    one = spark.createDataFrame(rows, TRANSFER_SCHEMA)
    assert [r.hour for r in summ.hourly_activity(one).collect()] == [12]
    assert [r.hour for r in summ.hourly_activity(one, unit="s").collect()] == [1]
