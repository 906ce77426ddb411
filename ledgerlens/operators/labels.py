"""Resolve the opinions recorded about each address into one current label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Preference between sources of opinions recorded at the same time, best first.
SOURCE_PREFERENCE = ("manual", "partner_feed", "heuristic")


def _usable(labels: DataFrame) -> tuple[DataFrame, Column]:
    """Normalised opinions that say something, and the key whose least value wins."""
    norm = F.lower(F.regexp_replace("label", r"(?U)^\s+|\s+\z", ""))
    usable = (
        labels.dropDuplicates()
        .withColumn("label", norm)
        .where(F.col("label").isNotNull() & (F.col("label") != ""))
    )
    pref = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SOURCE_PREFERENCE]), F.col("source")), F.lit(0))
    rank_source = F.when(pref == 0, F.lit(len(SOURCE_PREFERENCE) + 1)).otherwise(pref)
    # The smallest key is the latest time, then the preferred source, then the
    # first label: one grouped aggregate, combined map-side, picks it.
    key = F.struct(
        (F.lit(0) - F.unix_micros(F.col("labeled_at"))).alias("t"), rank_source.alias("s"), F.col("label").alias("l")
    )
    return usable, key


def label_resolution(labels: DataFrame) -> DataFrame:
    """Latest usable label per address, with the number of distinct opinions.

    Labels are trimmed and lower-cased; NULL or empty ones are ignored and
    exact copies of a row count once. Ties in time prefer the source order
    above, then the alphabetically first label.
    """
    usable, key = _usable(labels)
    chosen = usable.groupBy("address").agg(
        F.min_by(F.struct("label", "labeled_at"), key).alias("_c"),
        F.count_distinct("label").alias("opinions"),
    )
    return chosen.select(
        "address",
        F.col("_c.label").alias("label"),
        F.col("_c.labeled_at").alias("labeled_at"),
        "opinions",
        (F.col("opinions") > 1).alias("conflicting"),
    )


def labels_at_transfer_time(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Every transfer with ``sender_label`` and ``receiver_label`` as they were known when it happened.

    An opinion holds from the moment it was recorded until a later one of another label.
    A label is NULL before the first usable opinion, and without an address or a time.
    """
    usable, key = _usable(labels)
    opinions = usable.where("address is not null").groupBy("address", "labeled_at").agg(F.min_by("label", key).alias("label"))
    in_time = Window.partitionBy("address").orderBy("labeled_at")
    changes = opinions.withColumn("before", F.lag("label").over(in_time)).where("before is null or before != label")
    since = F.unix_micros("labeled_at")
    periods = changes.select("address", "label", since.alias("since"), F.lead(since).over(in_time).alias("until"))
    found = transfers.withColumn("_at", F.col("timestamp").cast("decimal(38,0)") * 1000)
    for address, name in (("fromAddress", "sender_label"), ("toAddress", "receiver_label")):
        known = periods.select(
            F.col("address").alias("_address"), F.col("since").alias("_since"), F.col("until").alias("_until"), F.col("label").alias(name)
        )
        in_force = (F.col("_at") >= F.col("_since")) & (F.col("_until").isNull() | (F.col("_at") < F.col("_until")))
        found = found.join(known, (F.col(address) == F.col("_address")) & in_force, "left").drop("_address", "_since", "_until")
    return found.drop("_at")
