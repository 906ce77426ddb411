"""Days on which a chain's daily traffic moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import epoch_day
from ledgerlens.schema import TRANSFER_COLUMNS

# What a further period must save, in units of noise and the logarithm of the number of days.
PENALTY = 3.0
ROUNDING = 1e-9


def level_periods(x: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of the periods into which a series falls, by least squares and a price per period.

    Noise is read off the steps from day to day, so a series sets its own price. Of equally
    good divisions one with the fewest periods is taken.
    """
    n = len(x)
    price = PENALTY * np.log(n) * (np.diff(x) ** 2).sum() / (2 * (n - 1)) if n > 1 else 0.0
    sums, squares = np.cumsum([0, *x]), np.cumsum([0, *(x**2)])
    cost, periods, begins = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + spread + price
        good = np.flatnonzero(total <= total.min() + ROUNDING * (1 + squares[end]))
        best = good[np.argmin(periods[good])]
        cost[end], periods[end], begins[end] = total[best], periods[best] + 1, best
    found, end = [], n
    while end:
        found.append((int(begins[end]), end - 1))
        end = begins[end]
    return found[::-1]


def chain_volume_breaks(arrivals: DataFrame) -> DataFrame:
    """Periods of steady daily traffic per chain: chain, started_on, ended_on, daily_transfers (their mean).

    Repeated deliveries count once. All chains share the span from the first to the last
    day of any. Spark counts the days; a task then divides one chain's row of daily counts.
    """
    sent = arrivals.select(*TRANSFER_COLUMNS).distinct().where("timestamp is not null and fromChain is not null")
    daily = sent.groupBy(F.lower(F.trim("fromChain")).alias("chain"), epoch_day("timestamp").alias("day")).agg(F.count("*").alias("n"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        first, last = int(days["first"].iloc[0]), int(days["last"].iloc[0])
        x = np.zeros(last - first + 1)
        x[days["day"] - first] = days["n"]
        rows = [(days["chain"].iloc[0], first + a, first + b, x[a : b + 1].mean()) for a, b in level_periods(x)]
        return pd.DataFrame(rows, columns=["chain", "a", "b", "daily_transfers"])

    # The span is one row.
    periods = daily.join(F.broadcast(span)).groupBy("chain").applyInPandas(divide, "chain string, a int, b int, daily_transfers double")
    return periods.select(
        "chain",
        F.date_from_unix_date("a").alias("started_on"),
        F.date_from_unix_date("b").alias("ended_on"),
        "daily_transfers",
    )
