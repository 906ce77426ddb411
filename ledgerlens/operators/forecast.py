"""Forecast daily transfer counts and amounts per source chain.

A trend-plus-weekday model fitted with plain aggregates: per chain, an
ordinary least-squares line through the daily values (from the sums of
t, y, t*t and t*y), and a weekday offset equal to the mean residual of that
weekday. The fit is a grouped aggregate, so it scales with the number of
chains and days, not with the number of transfers after the first pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date


def daily_chain_series(transfers: DataFrame) -> DataFrame:
    """(fromChain, date, tx_count, amount) for every day with rows, NULL chain excluded."""
    dated = transfers.where(F.col("timestamp").isNotNull()).withColumn("date", utc_date("timestamp"))
    series = (
        dated.where(F.col("fromChain").isNotNull())
        .groupBy("fromChain", "date")
        .agg(F.count("txhash").alias("tx_count"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    )
    # One row with the last day of the whole log.
    end = dated.agg(F.max("date").alias("end"))
    days = (
        series.groupBy("fromChain")
        .agg(F.min("date").alias("first"))
        .join(F.broadcast(end), how="inner")
        .select("fromChain", F.explode(F.sequence("first", "end")).alias("date"))
    )
    return days.join(series, ["fromChain", "date"], "left").na.fill(0, ["tx_count", "amount"])


def _fit(series: DataFrame, y: str) -> DataFrame:
    t = F.unix_date("date").cast("double")
    s = series.select("fromChain", "date", t.alias("t"), F.col(y).cast("double").alias("y"))
    agg = s.groupBy("fromChain").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("date").alias("last_date"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    line = agg.select(
        "fromChain", "last_date", slope.alias("slope"), ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept")
    )
    resid = (
        s.join(line, "fromChain")
        .select("fromChain", F.dayofweek("date").alias("dow"), (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"))
        .groupBy("fromChain", "dow")
        .agg(F.avg("r").alias("offset"))
    )
    return line, resid


def daily_volume_forecast(transfers: DataFrame, horizon: int = 7) -> DataFrame:
    """The ``horizon`` days after the last day of the log: forecast count and amount per chain.

    Columns: ``fromChain``, ``date``, ``tx_count_forecast``, ``amount_forecast``;
    forecasts are floored at zero.
    """
    series = daily_chain_series(transfers)
    out = None
    for y, name in (("tx_count", "tx_count_forecast"), ("amount", "amount_forecast")):
        line, resid = _fit(series, y)
        future = line.select(
            "fromChain", "slope", "intercept",
            F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("date"),
        ).withColumn("dow", F.dayofweek("date"))
        pred = future.join(resid, ["fromChain", "dow"], "left").select(
            "fromChain",
            "date",
            F.greatest(
                F.lit(0.0),
                F.col("intercept") + F.col("slope") * F.unix_date("date").cast("double") + F.coalesce("offset", F.lit(0.0)),
            ).alias(name),
        )
        out = pred if out is None else out.join(pred, ["fromChain", "date"], "full_outer")
    return out.select("fromChain", "date", "tx_count_forecast", "amount_forecast")
