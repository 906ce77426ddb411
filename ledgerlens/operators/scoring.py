"""Min-max scaling, the three part scores, the weighted final score and the tier.

Scaling is global: the bounds of each feature are taken over every address of
the input, NULL address included, after zero-filling. They are computed by one
global aggregate whose single row is broadcast to the feature rows, so the
plan stays lazy and the feature table is shuffled once (Spark reuses the
exchange for the bounds branch).

Scores are not clamped and weights are neither checked nor rescaled; the
defaults of 50 each total 150. A receive-only address has entropy 0, which
scales to perfectly regular timing, so it scores at least 0.5 on automation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import score_order
from ledgerlens.functions.text import chain_prefix
from ledgerlens.operators.features import ADDRESS_FEATURES_SQL
from ledgerlens.operators.ranking import ranked_top
from ledgerlens.schema import FEATURE_COLUMNS, NORM_COLUMNS, SCORED_COLUMNS

DEFAULT_WEIGHT = 50.0

# Trust tiers, highest first: (lower bound of final_score, label). The labels
# are the report's Korean tier names: diamond, gold, silver; bronze is the rest.
TIER_BOUNDS: tuple[tuple[float, str], ...] = (
    (0.75, "다이아몬드"),
    (0.5, "골드"),
    (0.25, "실버"),
)
LOWEST_TIER = "브론즈"

# English names of the same tiers, for callers that want them.
ENGLISH_TIERS: Mapping[str, str] = {
    "다이아몬드": "diamond",
    "골드": "gold",
    "실버": "silver",
    "브론즈": "bronze",
}


def feature_bounds(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``min_<f>`` and ``max_<f>`` of each feature: one row, or one row per group."""
    aggs = []
    for c in FEATURE_COLUMNS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return features.groupBy(*keys).agg(*aggs)


def normalized_features(features: DataFrame, keys: Sequence[str] = (), bounds: DataFrame | None = None) -> DataFrame:
    """Add ``norm_<f> = (f - min) / (max - min)``, divisor 1 when max equals min.

    Bounds are global, or per group of ``keys`` (a week, a date range). Where ``features``
    are only some of the rows, ``bounds`` has those of all.
    """
    bounds = feature_bounds(features, keys) if bounds is None else bounds
    if keys:
        # One bounds row per group; adaptive execution broadcasts it when small.
        joined = features.join(bounds, list(keys), "inner")
    else:
        # A global aggregate always has exactly one row, so this broadcast is bounded.
        joined = features.join(F.broadcast(bounds), how="inner")
    norms = []
    for c in FEATURE_COLUMNS:
        lo, hi = F.col(f"min_{c}"), F.col(f"max_{c}")
        span = F.when(hi == lo, F.lit(1.0)).otherwise((hi - lo).cast("double"))
        norms.append(((F.col(c) - lo) / span).cast("double").alias(f"norm_{c}"))
    return joined.select(*features.columns, *norms)


def _norm(name: str) -> Column:
    return F.col(f"norm_{name}")


# The part scores take scaled features by name: columns, or arrays of numbers.

def batch_quant_expr(norm: Callable = _norm):
    """Regular hours, many active days and repeated sends per counterparty."""
    return (
        0.5 * (1.0 - norm("hour_entropy"))
        + 0.3 * norm("active_days_count")
        + 0.2 * norm("sent_tx_count") / (norm("counterparty_count_sent") + 0.001)
    )


def tx_count_expr(norm: Callable = _norm):
    return 0.5 * norm("sent_tx_count") + 0.5 * norm("recv_tx_count")


def tx_amount_expr(norm: Callable = _norm):
    return 0.5 * norm("total_sent") + 0.5 * norm("total_received")


def tier_expr(score: Column, bounds: Sequence[tuple[float, str]] = TIER_BOUNDS, lowest: str = LOWEST_TIER) -> Column:
    """Tier of an unrounded score; a boundary value belongs to the higher tier.

    A NULL score (possible only when a weight is NULL) gets no tier.
    """
    expr = None
    for bound, label in bounds:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(lowest)))


Weight = float | Column


def _weight(w: Weight) -> Column:
    return w if isinstance(w, Column) else F.lit(float(w))


def final_score_expr(batch: Weight, count: Weight, amount: Weight) -> Column:
    """Weighted sum of the three part scores; each weight is divided by 100."""
    return (
        F.col("batch_quant_score") * (_weight(batch) / F.lit(100.0))
        + F.col("tx_count_score") * (_weight(count) / F.lit(100.0))
        + F.col("tx_amount_score") * (_weight(amount) / F.lit(100.0))
    )


def with_part_scores(normed: DataFrame) -> DataFrame:
    return normed.select(
        "*",
        batch_quant_expr().alias("batch_quant_score"),
        tx_count_expr().alias("tx_count_score"),
        tx_amount_expr().alias("tx_amount_score"),
    )


def with_final_score(
    parts: DataFrame,
    batch_quant_weight: Weight = DEFAULT_WEIGHT,
    tx_count_weight: Weight = DEFAULT_WEIGHT,
    tx_amount_weight: Weight = DEFAULT_WEIGHT,
    tier_bounds: Sequence[tuple[float, str]] = TIER_BOUNDS,
    lowest_tier: str = LOWEST_TIER,
) -> DataFrame:
    """Add ``final_score``, ``tier`` and ``chain``; weights may be columns."""
    final = final_score_expr(batch_quant_weight, tx_count_weight, tx_amount_weight)
    return parts.withColumn("final_score", final).select(
        "*",
        tier_expr(F.col("final_score"), tier_bounds, lowest_tier).alias("tier"),
        chain_prefix("address").alias("chain"),
    )


def scored_addresses(
    features: DataFrame,
    batch_quant_weight: Weight = DEFAULT_WEIGHT,
    tx_count_weight: Weight = DEFAULT_WEIGHT,
    tx_amount_weight: Weight = DEFAULT_WEIGHT,
    tier_bounds: Sequence[tuple[float, str]] = TIER_BOUNDS,
    lowest_tier: str = LOWEST_TIER,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Features + twelve ``norm_`` columns + four scores + tier + chain (31 columns).

    With ``keys`` the scaling is done per group and the keys lead the columns.
    """
    parts = with_part_scores(normalized_features(features, keys))
    scored = with_final_score(
        parts, batch_quant_weight, tx_count_weight, tx_amount_weight, tier_bounds, lowest_tier
    )
    return scored.select(*keys, *SCORED_COLUMNS)


def weighted_scores(scored: DataFrame) -> DataFrame:
    return scored.select("address", "batch_quant_score", "tx_count_score", "tx_amount_score", "final_score")


def address_chain(universe: DataFrame) -> DataFrame:
    """Chain label of each address: its prefix before the first dot."""
    return universe.select("address", chain_prefix("address").alias("chain"))


def top_weighted_nodes(scored: DataFrame, top_n: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The ``top_n`` best addresses (per group of ``keys``) with rank, then all 31 columns.

    Ranked by final score rounded to six decimals, descending, then address
    ascending with NULL last.
    """
    ranked = ranked_top(scored, score_order(), int(top_n), list(keys) or None)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), *SCORED_COLUMNS)


def tier_distribution(scored: DataFrame) -> DataFrame:
    """Addresses per tier; tiers without an address are absent."""
    return scored.groupBy("tier").agg(F.count(F.lit(1)).alias("addresses"))


def scored_sql(features_sql: str, w_batch: float = 50.0, w_count: float = 50.0, w_amount: float = 50.0,
               key: str | None = None) -> str:
    """DuckDB text of the scored table over a feature query, scaled globally or per ``key``."""
    feats = list(FEATURE_COLUMNS)
    bounds = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in feats)
    norms = ",\n  ".join(
        f"({c} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1.0 ELSE CAST(hi_{c} - lo_{c} AS DOUBLE) END AS norm_{c}"
        for c in feats
    )
    group = f" GROUP BY {key}" if key else ""
    select_key = f"{key}, " if key else ""
    join = f"f JOIN b USING ({key})" if key else "f, b"
    return f"""
WITH f AS ({features_sql}),
b AS (SELECT {select_key}{bounds} FROM f{group}),
n AS (SELECT f.*, {norms} FROM {join}),
s AS (
  SELECT n.*,
    0.5 * (1 - norm_hour_entropy) + 0.3 * norm_active_days_count
      + 0.2 * norm_sent_tx_count / (norm_counterparty_count_sent + 0.001) AS batch_quant_score,
    0.5 * norm_sent_tx_count + 0.5 * norm_recv_tx_count AS tx_count_score,
    0.5 * norm_total_sent + 0.5 * norm_total_received AS tx_amount_score
  FROM n
),
w AS (
  SELECT s.*, batch_quant_score * {w_batch / 100!r} + tx_count_score * {w_count / 100!r}
              + tx_amount_score * {w_amount / 100!r} AS final_score
  FROM s
)
SELECT w.*,
  CASE WHEN final_score >= 0.75 THEN '다이아몬드' WHEN final_score >= 0.5 THEN '골드'
       WHEN final_score >= 0.25 THEN '실버' ELSE '브론즈' END AS tier,
  CASE WHEN address IS NULL THEN NULL WHEN strpos(address, '.') = 0 THEN address
       ELSE substr(address, 1, strpos(address, '.') - 1) END AS chain
FROM w
"""


# Check SQL (DuckDB) of the scored table and of the queries built on it.
SCORED_ADDRESSES_SQL = scored_sql(ADDRESS_FEATURES_SQL)

NORMALIZED_FEATURES_SQL = f"""
SELECT address, {", ".join(FEATURE_COLUMNS)}, {", ".join(NORM_COLUMNS)}
FROM ({SCORED_ADDRESSES_SQL})
"""

BATCH_QUANT_SCORE_SQL = f"SELECT address, batch_quant_score FROM ({SCORED_ADDRESSES_SQL})"
TX_COUNT_SCORE_SQL = f"SELECT address, tx_count_score FROM ({SCORED_ADDRESSES_SQL})"
TX_AMOUNT_SCORE_SQL = f"SELECT address, tx_amount_score FROM ({SCORED_ADDRESSES_SQL})"
WEIGHTED_FINAL_SCORE_SQL = f"""
SELECT address, batch_quant_score, tx_count_score, tx_amount_score, final_score
FROM ({SCORED_ADDRESSES_SQL})
"""
ADDRESS_TIER_SQL = f"SELECT address, final_score, tier FROM ({SCORED_ADDRESSES_SQL})"
ADDRESS_CHAIN_SQL = f"SELECT address, chain FROM ({SCORED_ADDRESSES_SQL})"
TIER_DISTRIBUTION_SQL = f"""
SELECT tier, count(*) AS addresses FROM ({SCORED_ADDRESSES_SQL}) GROUP BY tier
"""
TOP_WEIGHTED_NODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(final_score, 6) DESC, address ASC NULLS LAST) AS INTEGER) AS rank,
       {", ".join(SCORED_COLUMNS)}
FROM ({SCORED_ADDRESSES_SQL})
ORDER BY rank
LIMIT 10
"""

TOP_NODES_PER_CHAIN_SQL = f"""
SELECT chain, rank, address, final_score, tier FROM (
  SELECT chain, CAST(row_number() OVER (PARTITION BY chain ORDER BY round(final_score, 6) DESC, address ASC NULLS LAST)
         AS INTEGER) AS rank, address, final_score, tier
  FROM ({SCORED_ADDRESSES_SQL})
) WHERE rank <= 5
"""


def ranking_weight_sensitivity(scored: DataFrame, step: int = 10, top_n: int = 10) -> DataFrame:
    """Which addresses reach the top under which weights: address, weightings, best_rank.

    Tries every split of 100 over the three part scores in steps of ``step``.
    ``weightings`` counts those under which the address is among the first ``top_n``.
    """
    splits = [(a, b, 100 - a - b) for a in range(0, 101, step) for b in range(0, 101 - a, step)]
    weights = F.array(*[F.struct(*[F.lit(float(w)).alias(n) for w, n in zip(split, ("batch", "count", "amount"))]) for split in splits])
    tried = scored.select("address", "batch_quant_score", "tx_count_score", "tx_amount_score", F.explode(weights).alias("w"))
    tried = tried.select("address", "w", final_score_expr(F.col("w.batch"), F.col("w.count"), F.col("w.amount")).alias("final_score"))
    top = ranked_top(tried, score_order(), top_n, ["w"])
    return top.groupBy("address").agg(F.count("*").cast("int").alias("weightings"), F.min("rank").alias("best_rank"))
