"""The forecast against a numpy fit, the replay against the batched answers,
and the bot classifier on addresses it did not learn from."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import forecast, labels, learning
from ledgerlens.sources.tables import read_table, read_transfers


def test_forecast_matches_numpy_fit(spark, sf_dir):
    t = read_transfers(spark, sf_dir)
    pdf = t.select("fromChain", "timestamp", "txhash", "amount").toPandas()
    pdf = pdf.dropna(subset=["timestamp"])
    pdf["day"] = (pdf.timestamp // 86_400_000).astype("int64")
    last = int(pdf.day.max())
    pdf = pdf.dropna(subset=["fromChain"])
    got = {(r.fromChain, r.date): r for r in forecast.daily_volume_forecast(t).collect()}
    epoch = dt.date(1970, 1, 1)
    for chain, g in pdf.groupby("fromChain"):
        daily = g.groupby("day").agg(n=("txhash", "count"), amt=("amount", "sum"))
        daily = daily.reindex(range(int(daily.index.min()), last + 1), fill_value=0)
        days = daily.index.to_numpy(dtype=float)
        for col, name in (("n", "tx_count_forecast"), ("amt", "amount_forecast")):
            y = daily[col].to_numpy(dtype=float)
            slope, intercept = np.polyfit(days, y, 1) if len(days) > 1 else (0.0, y.mean())
            resid = y - (intercept + slope * days)
            weekday = [(epoch + dt.timedelta(days=int(d))).isoweekday() % 7 for d in days]
            offsets = {w: resid[[i for i, x in enumerate(weekday) if x == w]].mean() for w in set(weekday)}
            for k in range(1, 8):
                d = last + k
                w = (epoch + dt.timedelta(days=d)).isoweekday() % 7
                want = max(0.0, intercept + slope * d + offsets.get(w, 0.0))
                row = got[(chain, epoch + dt.timedelta(days=d))]
                assert getattr(row, name) == pytest.approx(want, rel=1e-6, abs=1e-6 * max(1.0, abs(y).max()))


def test_bot_classifier_on_held_out_addresses(spark, sf_dir):
    t = read_transfers(spark, sf_dir)
    resolved = labels.label_resolution(read_table(spark, sf_dir, "address_labels"))
    # Learn from about two thirds of the labelled addresses, judge on the rest.
    fold = F.pmod(F.xxhash64("address"), F.lit(3))
    train, held_out = resolved.where(fold != 0), resolved.where(fold == 0)
    scored = learning.bot_address_classifier(feat.address_features(t), train)
    judged = scored.join(held_out, "address").select("is_bot", (F.col("label") == "bot").alias("bot")).toPandas()
    bots, others = judged[judged.bot], judged[~judged.bot]
    assert len(bots) and len(others)
    assert 0.5 * (bots.is_bot.mean() + (~others.is_bot).mean()) >= 0.8
