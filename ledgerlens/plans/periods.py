"""Scores per period: weekly rankings, per-chain rankings, tier moves between periods.

Each period is scored on its own transfers only, so one pass over the log
computes every period at once: the period is a key on every feature leg,
bounds are taken per period, and the per-period top-k uses a window with a
partial group limit before its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import score_order
from ledgerlens.functions.time import utc_date, week_start
from ledgerlens.operators.features import address_features_by, features_sql
from ledgerlens.operators.filters import date_range_condition
from ledgerlens.operators.scoring import DEFAULT_WEIGHT, scored_addresses, scored_sql, top_weighted_nodes
from ledgerlens.operators.ranking import ranked_top


def weekly_top_nodes(transfers: DataFrame, top_n: int = 10, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Top addresses of each Monday-based UTC week, scored on that week alone."""
    weekly = transfers.where(F.col("timestamp").isNotNull()).withColumn(
        "week_start", week_start(utc_date("timestamp"))
    )
    feats = address_features_by(weekly, ["week_start"])
    scored = scored_addresses(feats, weight, weight, weight, keys=["week_start"])
    top = top_weighted_nodes(scored, top_n, keys=["week_start"])
    return top.select("week_start", "rank", "address", "final_score", "tier")


def top_nodes_per_chain(scored: DataFrame, n: int = 5) -> DataFrame:
    """Best ``n`` addresses of each address-prefix chain, by the global score."""
    ranked = ranked_top(scored, score_order(), n, ["chain"])
    return ranked.select("chain", F.col("rank").cast("int").alias("rank"), "address", "final_score", "tier")


def tier_changes_between_periods(
    transfers: DataFrame,
    before: tuple[dt.date | str, dt.date | str],
    after: tuple[dt.date | str, dt.date | str],
    weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Tier and score of each address in two periods, and whether the tier moved.

    Both periods are scored in one plan; the full outer join on the address
    is null-safe so the NULL address is matched with itself.
    """
    in_before = date_range_condition(*before)
    in_after = date_range_condition(*after)
    period = F.when(in_before, F.lit("before")).when(in_after, F.lit("after"))
    tagged = transfers.where(in_before | in_after).withColumn("period", period)
    feats = address_features_by(tagged, ["period"])
    scored = scored_addresses(feats, weight, weight, weight, keys=["period"]).select(
        "period", "address", "final_score", "tier"
    )
    b = scored.where(F.col("period") == "before").select(
        F.col("address").alias("b_address"), F.col("tier").alias("tier_before"), F.col("final_score").alias("score_before")
    )
    a = scored.where(F.col("period") == "after").select(
        F.col("address").alias("a_address"), F.col("tier").alias("tier_after"), F.col("final_score").alias("score_after")
    )
    joined = b.join(a, b["b_address"].eqNullSafe(a["a_address"]), "full_outer")
    address = F.when(F.col("b_address").isNotNull() | F.col("score_before").isNotNull(), F.col("b_address")).otherwise(
        F.col("a_address")
    )
    changed = F.coalesce(
        F.col("tier_before").isNotNull() & F.col("tier_after").isNotNull() & (F.col("tier_before") != F.col("tier_after")),
        F.lit(False),
    )
    return joined.select(
        address.alias("address"), "tier_before", "score_before", "tier_after", "score_after", changed.alias("changed")
    )


_WEEKLY_SOURCE = """(SELECT *, CAST(date_trunc('week', DATE '1970-01-01'
    + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS DATE) AS week_start
  FROM transfers WHERE "timestamp" IS NOT NULL)"""

# Check SQL (DuckDB): each week scored on its own rows.
WEEKLY_TOP_NODES_SQL = f"""
SELECT week_start, rank, address, final_score, tier FROM (
  SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start
         ORDER BY round(final_score, 6) DESC, address ASC NULLS LAST) AS INTEGER) AS rank,
         address, final_score, tier
  FROM ({scored_sql(features_sql(_WEEKLY_SOURCE, "week_start"), key="week_start")})
) WHERE rank <= 10
"""

_PERIOD_SOURCE = """(SELECT *, CASE
    WHEN "timestamp" >= 1740960000000 AND "timestamp" < 1743379200000 THEN 'before'
    WHEN "timestamp" >= 1743379200000 AND "timestamp" < 1745798400000 THEN 'after' END AS period
  FROM transfers)"""

# Check SQL (DuckDB): tiers in 2025-03-03..2025-03-30 against 2025-03-31..2025-04-27.
TIER_CHANGES_BETWEEN_PERIODS_SQL = f"""
WITH s AS ({scored_sql(features_sql("(SELECT * FROM " + _PERIOD_SOURCE + " WHERE period IS NOT NULL)", "period"), key="period")}),
b AS (SELECT address, tier, final_score FROM s WHERE period = 'before'),
a AS (SELECT address, tier, final_score FROM s WHERE period = 'after')
SELECT coalesce(b.address, a.address) AS address, b.tier AS tier_before, b.final_score AS score_before,
       a.tier AS tier_after, a.final_score AS score_after,
       coalesce(b.tier IS NOT NULL AND a.tier IS NOT NULL AND b.tier <> a.tier, false) AS changed
FROM b FULL OUTER JOIN a ON b.address IS NOT DISTINCT FROM a.address
"""
