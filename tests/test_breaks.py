"""Volume breaks against all possible divisions, and planted ones."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.functions.time import MS_PER_DAY
from ledgerlens.operators import breaks
from ledgerlens.schema import TRANSFER_SCHEMA


@pytest.mark.parametrize("seed", range(12))
def test_division_is_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.poisson(rng.integers(0, 30), rng.integers(1, 5)) for _ in range(3)]).astype(float)
    n = len(x)
    noise = (np.diff(x) ** 2).sum() / (2 * (n - 1))

    def total(cuts):
        parts = np.split(x, cuts)
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * noise * np.log(n) * len(cuts)

    every = [c for k in range(n) for c in combinations(range(1, n), k)]
    found = [a for a, _ in breaks.level_periods(x)][1:]
    assert total(found) == pytest.approx(min(map(total, every)))
    assert breaks.level_periods(np.full(5, 2.0)) == [(0, 4)] and breaks.level_periods(np.ones(1)) == [(0, 0)]


def test_planted_outage_is_dated(spark):
    # Made-up traffic: one chain stops for days 10 to 14, the other is steady; each row is delivered twice.
    rows = []
    for day in range(30):
        for chain, n in (("A ", 0 if 10 <= day < 15 else 20 + day % 3), ("b", 7)):
            rows += [(f"{chain}{day}-{i}", "x", "y", 1.0, day * MS_PER_DAY + i, "send", "u", "U", chain, "c", "d", "e") for i in range(n)]
    log = spark.createDataFrame(rows * 2, TRANSFER_SCHEMA)
    found = breaks.chain_volume_breaks(log).orderBy("chain", "started_on").collect()
    day = [dt.date(1970, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    assert [r[:3] for r in found] == [("a", day[0], day[9]), ("a", day[10], day[14]), ("a", day[15], day[29]), ("b", day[0], day[29])]
    assert breaks.chain_volume_breaks(log.limit(0)).count() == 0
