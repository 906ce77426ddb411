"""Shared receivers on a dense made-up log, and the ranking under other weights."""

from __future__ import annotations

import random
from collections import Counter
from importlib import resources

import duckdb

from ledgerlens.operators import scoring
from ledgerlens.operators.features import address_features
from ledgerlens.operators.similarity import shared_receiver_wallets
from ledgerlens.schema import TRANSFER_SCHEMA
from ledgerlens.sources.tables import read_transfers
from ledgerlens.storage import Scratch
from tests.helpers import assert_same_rows


def test_pairs_of_a_dense_log_match_check_sql(spark):
    # Made-up groups of wallets that pay mostly the same receivers; "hub" pays nearly all, "shadow" about half of those.
    rng, paid = random.Random(8), []
    everyone = [f"r{i:03d}" for i in range(300)]
    for group in range(12):
        base = rng.sample(everyone[: 40 + 20 * group], rng.randint(5, 30))
        paid += [(f"w{group}.{i}", r) for i in range(8) for r in rng.sample(base, max(4, len(base) - rng.randint(0, 8))) + rng.sample(everyone, i % 4)]
    paid += [("hub", r) for r in everyone[5:]] + [("shadow", r) for r in everyone[:150]] + [("hub", "hub"), (None, "r1"), ("w0.0", None)]
    log = spark.createDataFrame([(str(i), a, b, 1.0, i, "send", *"uUabcd") for i, (a, b) in enumerate(paid * 2)], TRANSFER_SCHEMA)
    transfers = log.toPandas()
    con = duckdb.connect()
    con.register("transfers", transfers)
    expected = con.execute(resources.files("ledgerlens.operators").joinpath("shared_receiver_wallets.sql").read_text()).df()
    assert len(expected) > 100
    assert_same_rows(shared_receiver_wallets(log), expected)


def test_wallets_that_meet_by_chance_are_not_compared(spark, monkeypatch):
    # Made-up wallets of two kinds: each shares one rare receiver with one of the other kind; one has a twin.
    paid = [(f"{kind}{i}", r) for i in range(20) for kind in "ab" for r in [f"rare{i}", *[f"{kind}-shop{k}" for k in range(9)]]]
    paid += [("twin", r) for a, r in paid if a == "a0"]
    log = spark.createDataFrame([(str(i), a, b, 1.0, i, "send", *"uUabcd") for i, (a, b) in enumerate(paid)], TRANSFER_SCHEMA)
    compared, write = [], Scratch.write

    def noted(scratch, df):
        written = write(scratch, df)
        if "address_l" in df.columns:
            compared.append(written.count())
        return written

    monkeypatch.setattr(Scratch, "write", noted)
    found = shared_receiver_wallets(log, similarity=0.9).collect()
    assert [(r.address_a, r.address_b, r.shared) for r in found] == [("a0", "twin", 10)]
    assert compared == [1]


def test_top_ten_under_every_weighting(spark, small_dir):
    scored = scoring.scored_addresses(address_features(read_transfers(spark, small_dir))).cache()
    rows = scored.select("address", "batch_quant_score", "tx_count_score", "tx_amount_score").collect()
    times, best = Counter(), {}
    for a in range(0, 101, 10):
        for b in range(0, 101 - a, 10):
            scores = [(-round(r[1] * (a / 100) + r[2] * (b / 100) + r[3] * ((100 - a - b) / 100), 6), r[0] is None, r[0] or "") for r in rows]
            for rank, (_, missing, address) in enumerate(sorted(scores)[:10], 1):
                key = None if missing else address
                times[key] += 1
                best[key] = min(best.get(key, rank), rank)
    found = scoring.ranking_weight_sensitivity(scored).collect()
    assert {r.address: (r.weightings, r.best_rank) for r in found} == {k: (n, best[k]) for k, n in times.items()}
    assert sum(r.weightings for r in found) == 660
