"""Behavioural features per address.

The single-feature operators (``sent_totals`` ... ``external_received``) are
plain grouped aggregates keyed by the address as exact text, with NULL as a
group of its own. ``address_features`` computes all twelve together without a
single join:

1. Every transfer is turned into four *legs* by one ``inline`` generator:
   a sent leg (sender, receiver), a received leg (receiver, sender), an hour
   leg (sender, UTC hour) and a day leg (sender, UTC date).
2. One hash aggregate groups the legs by their full key. Map-side partial
   aggregation collapses a busy address before the shuffle, and the key
   spreads one address over its counterparties, hours and days.
3. A second aggregate by address folds the legs with conditional sums. Each
   surviving grain row is unique, so counting rows gives exact distinct
   counterparties and days, and the hour rows (at most 25 per address) give
   the entropy from three order-independent sums.

So the whole table costs one scan and two shuffles, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date, utc_hour
from ledgerlens.operators.filters import cross_chain_transfers, external_condition
from ledgerlens.schema import FEATURE_COLUMNS, COUNT_FEATURES, require_columns

SENT, RECEIVED, HOUR, DAY = 0, 1, 2, 3


# Exact decimal type for the bucket terms c*log2(c): decimal addition is
# associative, so the sum, and with it the entropy, does not depend on the
# order in which partitions are merged.
_TERM = "decimal(38,14)"


def bucket_term(count: Column) -> Column:
    """``c * log2(c)`` of one histogram bucket, as an exact decimal."""
    c = count.cast("double")
    return (c * F.log2(c)).cast(_TERM)


def entropy_from_sums(total: Column, terms: Column, buckets: Column) -> Column:
    """Shannon entropy in bits, ``log2(T) - sum(c log2 c) / T``, from bucket sums.

    Equal to ``-sum p log2 p`` with ``p = c / T``. A histogram with at most
    one bucket has exactly 0.0 (never -0.0); equal histograms give equal bits.
    """
    t = total.cast("double")
    return F.when(F.coalesce(buckets, F.lit(0)) <= 1, F.lit(0.0)).otherwise(F.log2(t) - terms.cast("double") / t)


def entropy_aggregates(count: Column, prefix: str = "hour") -> list[Column]:
    """The three bucket sums ``entropy_from_sums`` needs, as aggregate columns."""
    return [
        F.sum(count).alias(f"{prefix}_total"),
        F.sum(bucket_term(count)).alias(f"{prefix}_terms"),
        F.count(count).alias(f"{prefix}_buckets"),
    ]


def entropy_of(prefix: str = "hour") -> Column:
    return entropy_from_sums(F.col(f"{prefix}_total"), F.col(f"{prefix}_terms"), F.col(f"{prefix}_buckets"))


def sent_totals(transfers: DataFrame) -> DataFrame:
    """Outgoing count (non-NULL hashes) and amount per sender; self-transfers count."""
    return transfers.groupBy("fromAddress").agg(
        F.count("txhash").alias("sent_tx_count"), F.sum("amount").alias("total_sent")
    )


def received_totals(transfers: DataFrame) -> DataFrame:
    """Incoming count and amount per receiver; self-transfers count too."""
    return transfers.groupBy("toAddress").agg(
        F.count("txhash").alias("recv_tx_count"), F.sum("amount").alias("total_received")
    )


def _sender_hours(transfers: DataFrame) -> DataFrame:
    """Rows (not hashes) per (sender, UTC hour); the NULL hour is its own bucket."""
    return transfers.groupBy("fromAddress", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("count")
    )


def sender_hour_shares(transfers: DataFrame) -> DataFrame:
    """Share of each sender's rows in each UTC hour; shares of a sender sum to 1.

    The window runs over the aggregated buckets, at most 25 rows per sender.
    """
    total = F.sum("count").over(Window.partitionBy("fromAddress"))
    return (
        _sender_hours(transfers)
        .withColumn("total", total)
        .withColumn("probability", F.col("count") / F.col("total"))
    )


def hour_entropy(transfers: DataFrame) -> DataFrame:
    """Entropy in bits of each sender's hour-of-day histogram (0 to log2 25)."""
    return (
        _sender_hours(transfers)
        .groupBy("fromAddress")
        .agg(*entropy_aggregates(F.col("count")))
        .select("fromAddress", entropy_of().alias("hour_entropy"))
    )


def active_days(transfers: DataFrame) -> DataFrame:
    """Distinct UTC dates on which each address sent; receiving does not count."""
    return transfers.groupBy("fromAddress").agg(
        F.count_distinct(utc_date("timestamp")).alias("active_days_count")
    )


def counterparties_sent(transfers: DataFrame) -> DataFrame:
    """Out-degree: distinct non-NULL receivers per sender, itself included."""
    return transfers.groupBy("fromAddress").agg(
        F.count_distinct("toAddress").alias("counterparty_count_sent")
    )


def counterparties_received(transfers: DataFrame) -> DataFrame:
    """In-degree: distinct non-NULL senders per receiver."""
    return transfers.groupBy("toAddress").agg(
        F.count_distinct("fromAddress").alias("counterparty_count_recv")
    )


def external_sent(transfers: DataFrame) -> DataFrame:
    """Cross-chain outgoing count and amount, for senders with an external row."""
    return (
        cross_chain_transfers(transfers)
        .groupBy("fromAddress")
        .agg(
            F.count("txhash").alias("external_sent_tx_count"),
            F.sum("amount").alias("external_sent_tx_amount"),
        )
    )


def external_received(transfers: DataFrame) -> DataFrame:
    """Cross-chain incoming count and amount, for receivers with an external row."""
    return (
        cross_chain_transfers(transfers)
        .groupBy("toAddress")
        .agg(
            F.count("txhash").alias("external_recv_tx_count"),
            F.sum("amount").alias("external_recv_tx_amount"),
        )
    )


def address_universe(transfers: DataFrame) -> DataFrame:
    """Every sender or receiver once, exact text; NULL once if any endpoint is NULL."""
    return (
        transfers.select(F.explode(F.array("fromAddress", "toAddress")).alias("address"))
        .distinct()
    )


def transfer_legs(transfers: DataFrame, keys: Sequence[str] = (), dated: bool = False) -> DataFrame:
    """Four legs per transfer, see the module docstring.

    ``keys`` are columns of ``transfers`` (a week, a period) carried on every
    leg. With ``dated`` every leg keeps the transfer's UTC date, so the grain
    can later be restricted to any date range before it is folded.
    """
    ext = external_condition()
    txhash, amount = F.col("txhash"), F.col("amount")
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    none_i = F.lit(None).cast("int")
    date = utc_date("timestamp")
    flow_date = date if dated else F.lit(None).cast("date")

    def leg(kind, address, cp, hour, day, hashv, amountv, extv):
        return F.struct(
            F.lit(kind).cast("tinyint").alias("kind"),
            address.alias("address"),
            cp.alias("cp"),
            hour.alias("hour"),
            day.alias("date"),
            hashv.alias("txhash"),
            amountv.alias("amount"),
            extv.alias("ext"),
        )

    frm, to = F.col("fromAddress"), F.col("toAddress")
    hour = utc_hour("timestamp")
    legs = F.array(
        leg(SENT, frm, to, none_i, flow_date, txhash, amount, ext),
        leg(RECEIVED, to, frm, none_i, flow_date, txhash, amount, ext),
        leg(HOUR, frm, none_s, hour, flow_date, none_s, none_d, F.lit(False)),
        leg(DAY, frm, none_s, none_i, date, none_s, none_d, F.lit(False)),
    )
    return transfers.select(*keys, F.inline(legs))


GRAIN_KEYS = ("address", "kind", "cp", "hour", "date")


def leg_grain(legs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Legs aggregated by ``keys`` + their full key: the only shuffle of the raw rows."""
    ext = F.col("ext")
    return legs.groupBy(*keys, *GRAIN_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("txhash").alias("n"),
        F.sum("amount").alias("amt"),
        F.count(F.when(ext, F.col("txhash"))).alias("ext_n"),
        F.sum(F.when(ext, F.col("amount"))).alias("ext_amt"),
    )


def fold_features(grain: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fold grain rows into the twelve zero-filled features per ``keys`` + address."""
    kind = F.col("kind")

    def on(k: int, value: str) -> Column:
        return F.when(kind == k, F.col(value))

    def distinct_rows(k: int, key: str) -> Column:
        return F.count(F.when((kind == k) & F.col(key).isNotNull(), F.lit(1)))

    folded = grain.groupBy(*keys, "address").agg(
        F.sum(on(SENT, "n")).alias("sent_tx_count"),
        F.sum(on(SENT, "amt")).alias("total_sent"),
        F.sum(on(RECEIVED, "n")).alias("recv_tx_count"),
        F.sum(on(RECEIVED, "amt")).alias("total_received"),
        *entropy_aggregates(on(HOUR, "rows")),
        distinct_rows(DAY, "date").alias("active_days_count"),
        distinct_rows(SENT, "cp").alias("counterparty_count_sent"),
        distinct_rows(RECEIVED, "cp").alias("counterparty_count_recv"),
        F.sum(on(SENT, "ext_n")).alias("external_sent_tx_count"),
        F.sum(on(SENT, "ext_amt")).alias("external_sent_tx_amount"),
        F.sum(on(RECEIVED, "ext_n")).alias("external_recv_tx_count"),
        F.sum(on(RECEIVED, "ext_amt")).alias("external_recv_tx_amount"),
    )
    folded = folded.withColumn("hour_entropy", entropy_of())
    return zero_filled(folded, keys)


def zero_filled(folded: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The twelve features in order, missing values 0, all 0 for the NULL address."""
    is_null_address = F.col("address").isNull()

    def filled(name: str) -> Column:
        kind_of = "bigint" if name in COUNT_FEATURES else "double"
        zero = F.lit(0).cast(kind_of)
        value = F.coalesce(F.col(name).cast(kind_of), zero)
        return F.when(is_null_address, zero).otherwise(value).alias(name)

    return folded.select(*keys, "address", *[filled(c) for c in FEATURE_COLUMNS])


_NEEDED = ["txhash", "fromAddress", "toAddress", "amount", "timestamp", "fromChain", "toChain"]


def address_features(transfers: DataFrame) -> DataFrame:
    """All twelve features per address, zero-filled, in report column order.

    One row per address of ``address_universe``. A self-transfer counts as
    both sent and received. The NULL address keeps its row with every feature
    0, since it still takes part in the min-max scaling of the scores.
    """
    require_columns(transfers, _NEEDED, "transfer log")
    return fold_features(leg_grain(transfer_legs(transfers)))


def address_features_by(transfers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``address_features`` computed separately for each value of ``keys``.

    Each transfer belongs to one group (its week, its period), so this is the
    same two-shuffle plan with the group columns added to every key.
    """
    require_columns(transfers, [*_NEEDED, *keys], "transfer log")
    return fold_features(leg_grain(transfer_legs(transfers, keys), keys), keys)


def features_sql(source: str = "transfers", key: str | None = None) -> str:
    """Check SQL (DuckDB) of the zero-filled feature table over ``source``.

    Written as separate aggregates joined to the address universe, unlike the
    plan above. With ``key`` (a column of ``source``) the table is computed
    per key value and the key leads the columns.
    """
    kk = "k, " if key else ""
    kx = f"{key} AS k, " if key else ""

    def on(t: str) -> str:
        return f"u.k = {t}.k AND " if key else ""

    return f"""
WITH t AS (
  SELECT *, {kx}DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS d,
         CAST(floor((("timestamp" % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS h,
         (fromChain IS NOT NULL AND toChain IS NOT NULL AND fromChain <> toChain) AS ext
  FROM {source}
), u AS (
  SELECT {kk}fromAddress AS address FROM t UNION SELECT {kk}toAddress FROM t
), s AS (
  SELECT {kk}fromAddress AS a, count(txhash) AS n, sum(amount) AS amt, count(DISTINCT d) AS days,
         count(DISTINCT toAddress) AS cps,
         count(CASE WHEN ext THEN txhash END) AS en, sum(CASE WHEN ext THEN amount END) AS ea
  FROM t GROUP BY ALL
), r AS (
  SELECT {kk}toAddress AS a, count(txhash) AS n, sum(amount) AS amt, count(DISTINCT fromAddress) AS cps,
         count(CASE WHEN ext THEN txhash END) AS en, sum(CASE WHEN ext THEN amount END) AS ea
  FROM t GROUP BY ALL
), hb AS (
  SELECT {kk}fromAddress AS a, h, count(*) AS c FROM t GROUP BY ALL
), e AS (
  SELECT {kk}a, 0.0 - sum(p * log2(p)) AS ent
  FROM (SELECT {kk}a, c / sum(c) OVER (PARTITION BY {kk}a) AS p FROM hb) GROUP BY ALL
)
SELECT {"u.k AS " + key + ", " if key else ""}u.address,
  CAST(coalesce(s.n, 0) AS BIGINT) AS sent_tx_count,
  CAST(coalesce(s.amt, 0) AS DOUBLE) AS total_sent,
  CAST(coalesce(r.n, 0) AS BIGINT) AS recv_tx_count,
  CAST(coalesce(r.amt, 0) AS DOUBLE) AS total_received,
  CAST(coalesce(e.ent, 0) AS DOUBLE) AS hour_entropy,
  CAST(coalesce(s.days, 0) AS BIGINT) AS active_days_count,
  CAST(coalesce(s.cps, 0) AS BIGINT) AS counterparty_count_sent,
  CAST(coalesce(r.cps, 0) AS BIGINT) AS counterparty_count_recv,
  CAST(coalesce(s.en, 0) AS BIGINT) AS external_sent_tx_count,
  CAST(coalesce(s.ea, 0) AS DOUBLE) AS external_sent_tx_amount,
  CAST(coalesce(r.en, 0) AS BIGINT) AS external_recv_tx_count,
  CAST(coalesce(r.ea, 0) AS DOUBLE) AS external_recv_tx_amount
FROM u
LEFT JOIN s ON {on("s")}u.address = s.a
LEFT JOIN r ON {on("r")}u.address = r.a
LEFT JOIN e ON {on("e")}u.address = e.a
"""


ADDRESS_FEATURES_SQL = features_sql()
