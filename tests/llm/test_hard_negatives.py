"""Hard negatives against an exhaustive search in Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives as hn

ROWS = "vec_id long, label int, vector array<int>"


def plain(rows, is_anchor, positives=5, negatives=3):
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows if b != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(a, positive, i + 1, b, -p, -n) for i, (n, b, _) in enumerate(window[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("leaf, part, spread", [(128, 2048, 40), (4, 60, 40), (2, 30, 2)])
def test_negatives_equal_an_exhaustive_search(spark, monkeypatch, leaf, part, spread):
    monkeypatch.setattr(hn, "SMALL_PART", part)
    rng = random.Random(leaf)
    centres = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(4)]
    # A small spread makes many equal scores; every tenth row repeats an earlier vector.
    rows = [(i, rng.choice([i % 4, i % 4, 9]), [c + rng.randint(-spread, spread) for c in centres[i % 4]]) for i in range(300)]
    rows = [(i, label, rows[i // 2][2] if i % 10 == 0 else v) for i, label, v in rows]
    found = hn.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 7 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, lambda a: a % 7 == 0)


def test_tree_skips_nothing_it_needs(monkeypatch):
    monkeypatch.setattr(hn, "LEAF_ROWS", 3)
    monkeypatch.setattr(hn, "FANOUT", 2)
    rng = np.random.default_rng(3)
    ids, labels, vectors = np.arange(200), rng.integers(0, 3, 200), rng.integers(-9, 9, (200, 4)) * 2**27
    window = np.stack([np.full(200, -(2.0**60)), rng.integers(0, 2**60, 200)])
    query, found, score = hn.PackedTree(ids, labels, vectors).search(ids, labels, vectors, window, False, 4)
    for q in range(200):
        scores = [(-int(vectors[q] @ vectors[r]), r) for r in range(200) if labels[r] != labels[q]]
        expected = sorted(s for s in scores if window[0][q] <= -s[0] <= window[1][q])[:4]
        assert [(-int(s), int(r)) for s, r in zip(score[query == q], found[query == q])] == expected


def test_odd_rows(spark):
    # Made-up rows: NULLs, a repeated id, a shorter vector, and a column whose name the result also has.
    rows = [(0, 1, [2, 2]), (1, 1, [9, 9]), (2, 2, [5, 5]), (2, 2, [5, 5]), (3, 2, [17]), (4, None, [8, 8]), (5, 2, None), (6, 2, [8, None]), (None, 2, [8, 8])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], ROWS + ", rank string")
    found = hn.hard_negatives(frame, F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 3, 36, 34), (0, 1, 2, 2, 36, 20)]
    assert hn.hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
