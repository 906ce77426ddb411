"""Pairs of wallets that pay largely the same receivers.

A set-similarity join: each wallet's receivers are put in one common order, the rarest
first. Two similar sets must share a receiver within a prefix of each, and their sizes
can't differ much, so only wallets that meet there are compared. Each wallet also has a
sketch of its receivers, which rules out most pairs that meet by chance before they leave
their task. Nothing gathers a wallet's receivers in one row or one task, so the busiest
take part like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_order
from ledgerlens.storage import Scratch

# Absorbs rounding where a pair lies exactly at the limit.
ROUNDING = 1e-9
# A sketch has this many words of 64 bits; each receiver flips one bit.
SKETCH_WORDS = 4


def _sketch() -> list[Column]:
    """Columns ``bits0``, ``bits1`` ...: two sets differ in at least as many receivers as their bits do."""
    word = f"pmod(shiftright(xxhash64(receiver), 6), {SKETCH_WORDS})"
    bit = "shiftleft(1L, cast(pmod(xxhash64(receiver), 64) as int))"
    return [F.expr(f"bit_xor(if({word} = {i}, {bit}, 0L))").alias(f"bits{i}") for i in range(SKETCH_WORDS)]


def shared_receiver_wallets(transfers: DataFrame, similarity: float = 0.5, least_receivers: int = 5) -> DataFrame:
    """Pairs of senders by the receivers they share: address_a, address_b, shared, similarity.

    ``similarity`` is shared receivers divided by receivers of either. Payments to
    oneself, NULL addresses and senders with fewer than ``least_receivers`` are left out.
    """
    scratch = Scratch(transfers.sparkSession, "shared-receivers")
    paid = transfers.where("fromAddress is not null and toAddress is not null and fromAddress != toAddress")
    paid = paid.select(F.col("fromAddress").alias("address"), F.col("toAddress").alias("receiver")).distinct()
    sizes = paid.groupBy("address").agg(F.count("*").alias("n")).where(F.col("n") >= least_receivers)
    sets = scratch.write(paid.join(sizes, "address"))
    payers = sets.groupBy("receiver").agg(F.count("*").alias("payers"))
    # The place in one global order, less that of the wallet's first row, is the place within the wallet.
    ordered = scratch.write(global_order(sets.join(payers, "receiver"), [F.col(c) for c in ("address", "payers", "receiver")], "at"))
    firsts = ordered.groupBy("address").agg(F.min("at").alias("first"), *_sketch())
    n, place = F.col("n"), F.col("at") - F.col("first") + 1
    prefix = n - F.ceil(n * similarity - ROUNDING) + 1
    prefixes = ordered.join(firsts, "address").withColumn("place", place).where(F.col("place") <= prefix)
    kept = ["address", "n", "place", *[f"bits{i}" for i in range(SKETCH_WORDS)]]
    prefixes = scratch.write(prefixes.select("receiver", *kept))

    # The smaller set looks for partners in its own size band and in those that larger partners can reach.
    def band(size):
        return F.floor(F.log2(size + 0.5) / -F.log2(F.lit(similarity))).cast("int")

    small = prefixes.select("receiver", F.explode(F.array(band(n), band(n) + 1)).alias("band"),
                            *[F.col(c).alias(f"{c}_s") for c in kept])
    large = prefixes.select("receiver", band(n).alias("band"), *[F.col(c).alias(f"{c}_l") for c in kept])
    ordered_sizes = F.struct("n_s", "address_s") < F.struct("n_l", "address_l")
    # At the first receiver they share, what is left of both must still suffice.
    most = 1 + F.least(F.col("n_s") - F.col("place_s"), F.col("n_l") - F.col("place_l"))
    enough = similarity / (1 + similarity) * (F.col("n_s") + F.col("n_l")) - ROUNDING
    differing = sum(F.bit_count(F.col(f"bits{i}_s").bitwiseXOR(F.col(f"bits{i}_l"))) for i in range(SKETCH_WORDS))
    pairs = scratch.write(
        small.join(large, ["receiver", "band"])
        .where(ordered_sizes & (F.col("n_s") >= F.col("n_l") * similarity - ROUNDING) & (most >= enough))
        .where(F.col("n_s") + F.col("n_l") - differing >= 2 * enough)
        .select("address_s", "address_l", "n_s", "n_l")
        .distinct()
    )
    of_small = pairs.join(sets.select(F.col("address").alias("address_s"), "receiver"), "address_s")
    shared = of_small.join(sets.select(F.col("address").alias("address_l"), "receiver"), ["address_l", "receiver"])
    shared = shared.groupBy("address_s", "address_l", "n_s", "n_l").agg(F.count("*").alias("shared"))
    return shared.where(F.col("shared") >= enough).select(
        F.least("address_s", "address_l").alias("address_a"),
        F.greatest("address_s", "address_l").alias("address_b"),
        "shared",
        (F.col("shared") / (F.col("n_s") + F.col("n_l") - F.col("shared"))).alias("similarity"),
    )
