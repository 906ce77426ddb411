"""Money sent round in a circle among three wallets.

Triangles of wallets are found first, from the wallet with the fewest partners, so that
hubs never pair all of theirs. Only the transfers of triangles are then put in order of
time, in which running minima find when a round that began with each of them closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.time import MS_PER_DAY
from ledgerlens.storage import Scratch


def _cycles(pairs: DataFrame) -> DataFrame:
    """(denom, a, b, c) with payments from a to b, b to c and c to a, a being the least.

    ``pairs`` has denom, low and high address, and whether ``up`` (low to high) and ``down`` occur.
    """
    ends = pairs.select("denom", F.explode(F.array("low", "high")).alias("address"))
    degrees = ends.groupBy("denom", "address").agg(F.count("*").alias("degree"))
    ranked = pairs
    for end in ("low", "high"):
        ranked = ranked.join(degrees.withColumnsRenamed({"address": end, "degree": f"{end}_degree"}), ["denom", end])
    low_first = F.struct("low_degree", "low") < F.struct("high_degree", "high")
    out = ranked.select(
        "denom",
        F.when(low_first, F.col("low")).otherwise(F.col("high")).alias("x"),
        F.when(low_first, F.col("high")).otherwise(F.col("low")).alias("y"),
        F.when(low_first, F.col("up")).otherwise(F.col("down")).alias("there"),
        F.when(low_first, F.col("down")).otherwise(F.col("up")).alias("back"),
    )
    other = out.withColumnsRenamed({"y": "z", "there": "there_z", "back": "back_z"})
    third = pairs.withColumnsRenamed({"low": "y", "high": "z"})
    found = out.join(other, ["denom", "x"]).where("y < z").join(third, ["denom", "y", "z"])

    def turned(a: str, b: str, c: str) -> Column:
        """The circle a, b, c from its least wallet on."""
        first = F.least(a, b, c)
        turns = [F.struct(*[F.col(n).alias(m) for n, m in zip(names, "abc")]) for names in ((a, b, c), (b, c, a), (c, a, b))]
        return F.when(F.col(a) == first, turns[0]).when(F.col(b) == first, turns[1]).otherwise(turns[2])

    ways = F.array(
        F.when(F.col("there") & F.col("up") & F.col("back_z"), turned("x", "y", "z")),
        F.when(F.col("there_z") & F.col("down") & F.col("back"), turned("x", "z", "y")),
    )
    return found.select("denom", F.explode(ways).alias("way")).where("way is not null").select("denom", "way.*")


def circular_payments(transfers: DataFrame, within_ms: int = 7 * MS_PER_DAY) -> DataFrame:
    """Circles that money went round: wallet_a (the least), wallet_b (whom it pays), wallet_c, first_closed_at.

    A round is three transfers of one denomination from wallet to wallet and back to the
    first, none before the one it follows, the last within ``within_ms`` of the first.
    """
    scratch = Scratch(transfers.sparkSession, "circular-payments")
    number = "amount > 0 and not isnan(amount)"
    moves = scratch.write(
        transfers.where(f"fromAddress != toAddress and denom is not null and timestamp is not null and {number}")
        .select("denom", F.col("fromAddress").alias("payer"), F.col("toAddress").alias("payee"), F.col("timestamp").alias("at"))
        .distinct()
    )
    up = F.col("payer") < F.col("payee")
    pairs = moves.groupBy("denom", F.least("payer", "payee").alias("low"), F.greatest("payer", "payee").alias("high")).agg(
        F.bool_or(up).alias("up"), F.bool_or(~up).alias("down")
    )
    cycles = scratch.write(_cycles(scratch.write(pairs)))
    legs = F.array(*[
        F.struct(F.lit(i).alias("leg"), F.col(payer).alias("payer"), F.col(payee).alias("payee"))
        for i, (payer, payee) in enumerate(("ab", "bc", "ca"))
    ])
    events = cycles.select("denom", "a", "b", "c", F.explode(legs).alias("l")).select("denom", "a", "b", "c", "l.*")
    events = events.join(moves, ["denom", "payer", "payee"])
    # From the latest back, equal times together: what still follows each transfer.
    later = Window.partitionBy("denom", "a", "b", "c").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    for i in range(3):
        events = events.withColumn(f"next{i}", F.min(F.when(F.col("leg") == i, F.col("at"))).over(later))
    for i in range(3):
        closed = F.when(F.col("leg") == (i + 1) % 3, F.col(f"next{(i + 2) % 3}"))
        events = events.withColumn(f"closed{i}", F.min(closed).over(later))
    closing = F.when(F.col("leg") == 0, F.col("closed0")).when(F.col("leg") == 1, F.col("closed1")).otherwise(F.col("closed2"))
    rounds = events.withColumn("closing", closing).where(F.col("closing") - F.col("at") <= within_ms)
    return rounds.groupBy(F.col("a").alias("wallet_a"), F.col("b").alias("wallet_b"), F.col("c").alias("wallet_c")).agg(
        F.min("closing").alias("first_closed_at")
    )
