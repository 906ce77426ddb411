"""Graph algorithms and sketches against brute-force answers computed in Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.operators import graph, sketches
from ledgerlens.sources.tables import read_transfers
from ledgerlens.storage import Scratch


@pytest.fixture(scope="module")
def rows(spark, sf_dir):
    t = read_transfers(spark, sf_dir)
    return t, t.select("txhash", "fromAddress", "toAddress", "amount", "fromChain", "timestamp").toPandas()


def test_pagerank_matches_power_iteration(rows):
    t, pdf = rows
    got = {r.address: r.pagerank for r in graph.address_pagerank(t).collect()}
    verts = sorted({a for a in pdf.fromAddress.dropna()} | {a for a in pdf.toAddress.dropna()})
    idx = {a: i for i, a in enumerate(verts)}
    n = len(verts)
    m, out = np.zeros((n, n)), np.zeros(n)
    for f, to in zip(pdf.fromAddress, pdf.toAddress):
        if f is not None and to is not None and f != to:
            m[idx[to], idx[f]] += 1
            out[idx[f]] += 1
    p = m / np.where(out > 0, out, 1)
    pr = np.full(n, 1 / n)
    for _ in range(2000):
        pr = 0.15 / n + 0.85 * (p @ pr + pr[out == 0].sum() / n)
    assert set(got) == set(verts)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(abs(got[a] - pr[idx[a]]) / pr[idx[a]] for a in verts) < 1e-6


def test_components_match_union_find(rows):
    t, pdf = rows
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a in list(pdf.fromAddress.dropna()) + list(pdf.toAddress.dropna()):
        parent.setdefault(a, a)
    for f, to in zip(pdf.fromAddress, pdf.toAddress):
        if f is not None and to is not None:
            ra, rb = find(f), find(to)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: (min(ms), len(ms)) for ms in members.values() for a in ms}
    got = {r.address: (r.component, r.component_size) for r in graph.address_components(t).collect()}
    assert got == want


def test_two_hop_matches_python(rows):
    t, pdf = rows
    source = "kestrel.fpbwaiudwqenf"
    edges = [(f, to) for f, to in zip(pdf.fromAddress, pdf.toAddress) if f is not None and to is not None]
    first = defaultdict(int)
    for f, to in edges:
        if f == source:
            first[to] += 1
    second = {to for f, to in edges if f in first} - set(first)
    want = {a: (1, c) for a, c in first.items() if a != source}
    want |= {a: (2, 0) for a in second if a != source}
    got = {r.address: (r.hops, r.paths_1) for r in graph.two_hop_neighbourhood(t, source).collect()}
    assert got == want


def test_approx_counterparties_within_ten_percent(rows):
    t, pdf = rows
    exact = pdf.dropna(subset=["fromAddress"]).groupby("fromAddress").toAddress.nunique()
    got = {r.fromAddress: r.approx_counterparties for r in sketches.approx_counterparties(t).collect()}
    assert set(got) == set(exact.index)
    for a, c in exact.items():
        assert abs(got[a] - c) <= 0.1 * c, a


def test_approx_top_senders_error_bounds(rows):
    t, pdf = rows
    c = pdf.dropna(subset=["fromAddress", "txhash"]).groupby("fromAddress").size()
    total = int(c.sum())
    tenth = int(c.sort_values(ascending=False).iloc[9])
    got = sketches.approx_top_senders(t).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.est_count - c[r.fromAddress]) <= 0.001 * total
        assert c[r.fromAddress] >= tenth - 0.002 * total
    listed = {r.fromAddress for r in got}
    for a, n in c.items():
        if n > tenth + 0.002 * total:
            assert a in listed


def test_heavy_hitters_are_exact_with_room(spark):
    keys = spark.createDataFrame([(k,) for k in "aaabbc" * 50], "k string")
    got = {r.key: r["count"] for r in sketches.heavy_hitters(keys, capacity=10).collect()}
    assert got == {"a": 150, "b": 100, "c": 50}


def test_approx_quantiles_are_observed_values_near_target_ranks(rows):
    t, pdf = rows
    got = {r.fromChain: r for r in sketches.approx_amount_quantiles(t).collect()}
    groups = pdf.dropna(subset=["fromChain", "amount"]).groupby("fromChain").amount
    assert set(got) == set(groups.groups)
    for chain, values in groups:
        v = np.sort(values.to_numpy())
        n = len(v)
        assert got[chain].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[chain], name)
            target = int(np.ceil(q * n))
            lo, hi = np.searchsorted(v, value, "left") + 1, np.searchsorted(v, value, "right")
            assert lo <= hi, "an observed amount"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or min(abs(lo - target), abs(hi - target)) <= 0.01 * n


def test_approx_daily_active_within_five_percent(rows):
    t, pdf = rows
    got = {r.date: r.approx_active for r in sketches.approx_daily_active_addresses(t).collect()}
    d = pdf.dropna(subset=["timestamp"]).copy()
    d["date"] = (d.timestamp // 86_400_000).astype("int64")
    exact = {}
    for day, g in d.groupby("date"):
        exact[day] = len(set(g.fromAddress.dropna()) | set(g.toAddress.dropna()))
    import datetime as dt

    epoch = dt.date(1970, 1, 1)
    assert {(k - epoch).days for k in got} == set(exact)
    for k, v in got.items():
        e = exact[(k - epoch).days]
        assert abs(v - e) <= 0.05 * e


def test_components_on_a_long_path(spark):
    # A made-up chain of 300 addresses, linked in scrambled order, plus a self-transfer loner.
    names = [f"c.{i:04d}" for i in range(300)]
    order = list(range(299))
    order = order[::7] + order[1::7] + order[2::7] + order[3::7] + order[4::7] + order[5::7] + order[6::7]
    rows = [(names[i + 1], names[i]) for i in order] + [("z.loner", "z.loner")]
    t = spark.createDataFrame(rows, "fromAddress string, toAddress string")
    got = {r.address: (r.component, r.component_size) for r in graph.address_components(t).collect()}
    assert got["z.loner"] == ("z.loner", 1)
    assert {got[n] for n in names} == {("c.0000", 300)}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_network_core_equals_a_plain_peel(spark, sf_dir, odd_dir, which):
    log = read_transfers(spark, sf_dir if which == "sf" else odd_dir)
    partners: dict[str, set[str]] = {}
    for a, b in log.select("fromAddress", "toAddress").collect():
        for one, other in ((a, b), (b, a)):
            if one is not None:
                partners.setdefault(one, set()).update({other} - {None, one})
    links, left, core, k = {a: len(p) for a, p in partners.items()}, {a: set(p) for a, p in partners.items()}, {}, 0
    while left:
        least = min(left, key=lambda a: len(left[a]))
        k = max(k, len(left[least]))
        core[least] = k
        for other in left.pop(least):
            left[other].discard(least)
    rows = graph.network_core(log).collect()
    assert sorted(tuple(r) for r in rows) == sorted((a, links[a], core[a]) for a in partners)


@pytest.mark.parametrize(
    "algorithm, column",
    [(graph.address_pagerank, "pr"), (graph.network_core, "core")],
)
def test_rounds_send_no_table_through_the_driver(spark, small_dir, monkeypatch, algorithm, column):
    rounds, write = [], Scratch.write

    def noted(scratch, df):
        if column in df.columns:
            rounds.append(df._jdf.queryExecution().executedPlan().toString())
        return write(scratch, df)

    monkeypatch.setattr(Scratch, "write", noted)
    algorithm(read_transfers(spark, small_dir))
    assert len(rounds) > 2
    assert not any("Broadcast" in plan for plan in rounds[1:])
