"""Dates and hours in a zone of one's own, across the day on which clocks go forward."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from zoneinfo import ZoneInfo

from ledgerlens.operators import filters, summaries
from ledgerlens.sources.tables import read_transfers

BERLIN = "Europe/Berlin"


def local_times(log):
    rows = [(r.txhash, r.timestamp) for r in log.select("txhash", "timestamp").collect()]
    return [(h, dt.datetime.fromtimestamp(t // 1000, ZoneInfo(BERLIN)) if t is not None else None) for h, t in rows]


def test_local_dates_and_hours(spark, sf_dir):
    log = read_transfers(spark, sf_dir)
    times = local_times(log)
    kept = filters.filter_date_range(log, "2025-03-29", "2025-03-31", BERLIN)
    days = {dt.date(2025, 3, d) for d in (29, 30, 31)}
    expected = Counter((t.date(), t.hour) for _, t in times if t and t.date() in days)
    found = filters.transfer_time_columns(kept, BERLIN).groupBy("date", "hour").count().collect()
    assert {(r.date, r.hour): r["count"] for r in found} == expected
    hours = Counter(t.hour if t else None for h, t in times if h is not None)
    assert {r.hour: r.tx_count for r in summaries.hourly_activity(log, time_zone=BERLIN).collect()} == hours


def test_calendar_counts_every_hour_of_the_week(spark, sf_dir):
    log = read_transfers(spark, sf_dir)
    first, last = dt.date(2025, 3, 10), dt.date(2025, 5, 4)
    sent = Counter((t.isoweekday(), t.hour) for h, t in local_times(log) if h is not None and t and first <= t.date() <= last)
    rows = summaries.local_activity_calendar(log, first, last, BERLIN).collect()
    assert {(r.weekday, r.hour): r.tx_count for r in rows} == {(d, h): sent[d, h] for d in range(1, 8) for h in range(24)}
    assert {(r.weekday, r.hour): r.occurrences for r in rows if r.occurrences != 8} == {(7, 2): 7}
    assert all(r.mean_tx_count == r.tx_count / r.occurrences for r in rows)
