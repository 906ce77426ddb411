"""What single wallets do over time: retention, balances, counterparties by kind,
money that comes back, and where traced funds can have gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.time import MS_PER_DAY, utc_date, week_start
from ledgerlens.schema import TRANSFER_COLUMNS
from ledgerlens.storage import Scratch

MS_PER_WEEK = 7 * MS_PER_DAY
SCORES = ("batch_quant_score", "tx_count_score", "tx_amount_score", "final_score")
# Scores are counted in bins of this width first, so no task sorts all values.
SCORE_BIN = 0.001


def cohort_retention(transfers: DataFrame) -> DataFrame:
    """Addresses first active in a week, and how many are active again in each later week.

    A week starts on Monday, UTC. Every cohort has a row for each week up to
    the last one in which any address is active.
    """
    ends = transfers.select(
        F.explode(F.array("fromAddress", "toAddress")).alias("address"), week_start(utc_date("timestamp")).alias("week")
    ).where("address is not null and week is not null")
    # One array per address, no longer than the log has weeks.
    weeks = ends.groupBy("address").agg(F.collect_set("week").alias("weeks"))
    counts = (
        weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # From here on there is one row per pair of weeks.
    last = F.max(F.max("week")).over(Window.partitionBy())
    cohorts = counts.groupBy("cohort_week").agg(
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active"))).alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("by_week"),
        last.alias("last"),
    )
    later = F.explode(F.sequence(F.lit(0), F.floor(F.datediff("last", "cohort_week") / 7).cast("int")))
    active = F.coalesce(F.try_element_at("by_week", F.date_add("cohort_week", F.col("weeks_later") * 7)), F.lit(0))
    return (
        cohorts.select("*", later.alias("weeks_later"))
        .select("cohort_week", "weeks_later", "cohort_size", active.cast("long").alias("active"))
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def wallet_daily_balances(transfers: DataFrame) -> DataFrame:
    """Running totals received and sent per address and denomination, on each day with a movement.

    Exact copies of a row count once. A balance may be negative, as the log
    has no opening balances.
    """
    moved = transfers.select(*TRANSFER_COLUMNS).distinct().where("denom is not null and amount is not null and timestamp is not null")
    none = F.lit(0.0)
    legs = F.array(
        F.struct(F.col("toAddress").alias("address"), F.col("amount").alias("received"), none.alias("sent")),
        F.struct(F.col("fromAddress").alias("address"), none.alias("received"), F.col("amount").alias("sent")),
    )
    daily = (
        moved.select("denom", utc_date("timestamp").alias("date"), F.inline(legs))
        .where("address is not null")
        .groupBy("address", "denom", "date")
        .agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    )
    so_far = Window.partitionBy("address", "denom").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select(
        "address",
        "denom",
        "date",
        F.sum("received").over(so_far).alias("received_total"),
        F.sum("sent").over(so_far).alias("sent_total"),
    )
    return totals.withColumn("balance", F.col("received_total") - F.col("sent_total"))


def label_exposure(transfers: DataFrame, resolved: DataFrame) -> DataFrame:
    """Transfers and amounts of each address by the label of its counterparties.

    ``resolved`` has one current label per address. Transfers are summed per
    pair first, so a busy wallet meets the labels once per counterparty.
    """
    pairs = (
        transfers.where("fromAddress is not null and toAddress is not null")
        .groupBy("fromAddress", "toAddress")
        .agg(F.count("txhash").alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amt"))
    )

    def leg(address: str, counterparty: str, sent: bool):
        n, amount, no_n, no_amount = F.col("n"), F.col("amt"), F.lit(0).cast("long"), F.lit(0.0)
        return F.struct(
            F.col(address).alias("address"),
            F.col(counterparty).alias("counterparty"),
            (n if sent else no_n).alias("sent_n"),
            (amount if sent else no_amount).alias("sent_amt"),
            (no_n if sent else n).alias("recv_n"),
            (no_amount if sent else amount).alias("recv_amt"),
        )

    legs = pairs.select(F.inline(F.array(leg("fromAddress", "toAddress", True), leg("toAddress", "fromAddress", False))))
    labels = resolved.select(F.col("address").alias("counterparty"), "label")
    return (
        legs.join(labels, "counterparty", "left")
        .groupBy("address", F.coalesce("label", F.lit("unlabelled")).alias("counterparty_label"))
        .agg(
            F.sum("sent_n").alias("sent_tx_count"),
            F.sum("sent_amt").alias("sent_amount"),
            F.sum("recv_n").alias("recv_tx_count"),
            F.sum("recv_amt").alias("recv_amount"),
        )
    )


def round_trip_transfers(transfers: DataFrame) -> DataFrame:
    """How many transfers of each sender are followed within a week by one in the other direction.

    Both must move the same denomination; amounts need not match. Exact copies
    count once. The history of a pair is cut into weeks, and each week also
    sees the transfers of the next, so a busy pair is shared among tasks.
    """
    taken = transfers.select(*TRANSFER_COLUMNS).distinct().where(
        "denom is not null and timestamp is not null and fromAddress <> toAddress"
    )
    moments = taken.groupBy("fromAddress", "toAddress", "denom", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    week = F.floor(F.col("timestamp") / MS_PER_WEEK)
    placed = moments.select(
        "*",
        F.least("fromAddress", "toAddress").alias("low"),
        F.greatest("fromAddress", "toAddress").alias("high"),
        (F.col("fromAddress") < F.col("toAddress")).alias("up"),
        F.inline(F.array(F.struct(week.alias("week"), F.lit(True).alias("own")), F.struct((week - 1).alias("week"), F.lit(False).alias("own")))),
    )
    after = (
        Window.partitionBy("low", "high", "denom", "week")
        .orderBy(F.col("timestamp").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_up = F.min(F.when(F.col("up"), F.col("timestamp"))).over(after)
    next_down = F.min(F.when(~F.col("up"), F.col("timestamp"))).over(after)
    back = placed.withColumns({"next_up": next_up, "next_down": next_down}).where("own")
    wait = F.when(F.col("up"), F.col("next_down")).otherwise(F.col("next_up")) - F.col("timestamp")
    returned = F.when(wait <= MS_PER_WEEK, F.col("n")).otherwise(0)
    return (
        back.groupBy(F.col("fromAddress").alias("address"))
        .agg(F.sum("n").alias("transfers"), F.sum(returned).alias("returned"))
        .withColumn("returned_share", F.col("returned") / F.col("transfers"))
    )


def funds_trace_over_time(transfers: DataFrame, wallet: str, start_ms: int) -> DataFrame:
    """(address, reached_at): where money that leaves ``wallet`` from ``start_ms`` on can arrive, and when first.

    Money moves on with any later transfer, or one at the same time. Each
    round follows only the addresses whose earliest arrival has improved, and
    the search ends when none has.
    """
    scratch = Scratch(transfers.sparkSession, "funds-trace")
    moves = scratch.write(
        transfers.where(F.col("timestamp") >= start_ms)
        .where("amount > 0 and not isnan(amount) and fromAddress <> toAddress")
        .select("fromAddress", "toAddress", "timestamp")
        .distinct()
    )
    source = transfers.sparkSession.createDataFrame([(wallet, start_ms)], "address string, reached_at long")
    reached = scratch.write(source.withColumn("improved", F.lit(True)))
    while not reached.where("improved").isEmpty():
        front = reached.where("improved").select(F.col("address").alias("fromAddress"), F.col("reached_at").alias("since"))
        arrivals = (
            moves.join(front, "fromAddress")
            .where(F.col("timestamp") >= F.col("since"))
            .groupBy(F.col("toAddress").alias("address"))
            .agg(F.min("timestamp").alias("arrival"))
        )
        known = reached.select("address", "reached_at")
        better = F.col("reached_at").isNull() | (F.col("arrival") < F.col("reached_at"))
        following = scratch.write(
            known.join(arrivals, "address", "full").select(
                "address",
                F.least("reached_at", "arrival").alias("reached_at"),
                F.coalesce(better & F.col("arrival").isNotNull(), F.lit(False)).alias("improved"),
            )
        )
        scratch.drop(reached)
        reached = following
    scratch.drop(moves)
    return reached.where(F.col("address") != wallet).select("address", "reached_at")


def score_bot_separation(scored: DataFrame, resolved: DataFrame) -> DataFrame:
    """For each score, the share of (bot, other) pairs in which the bot scores higher; ties count half.

    1.0 puts every labelled bot above every other labelled address, 0.5 tells
    nothing. NULL if there are no bots or no others.
    """
    bot = (F.col("label") == "bot").cast("long")
    values = F.array(*[F.struct(F.lit(s).alias("score"), F.round(s, 6).alias("value")) for s in SCORES])
    cells = (
        scored.join(resolved.select("address", "label"), "address")
        .select(bot.alias("bot"), F.inline(values))
        .groupBy("score", "value", F.floor(F.col("value") / SCORE_BIN).alias("bin"))
        .agg(F.sum("bot").alias("bots"), F.sum(1 - F.col("bot")).alias("others"))
    )
    below = Window.orderBy("bin").partitionBy("score").rowsBetween(Window.unboundedPreceding, -1)
    bins = cells.groupBy("score", "bin").agg(F.sum("others").alias("n"))
    bins = bins.select("score", "bin", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("in_lower_bins"))
    inside = Window.partitionBy("score", "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("in_lower_bins") + F.coalesce(F.sum("others").over(inside), F.lit(0))
    won = cells.join(bins, ["score", "bin"]).withColumn("won", F.col("bots") * (lower + F.col("others") / 2))
    sums = won.groupBy("score").agg(F.sum("bots").alias("bots"), F.sum("others").alias("others"), F.sum("won").alias("won"))
    names = scored.sparkSession.createDataFrame([(s,) for s in SCORES], "score string")
    pairs = F.col("bots").cast("double") * F.col("others")
    return names.join(sums, "score", "left").select(
        "score",
        F.coalesce("bots", F.lit(0)).alias("bots"),
        F.coalesce("others", F.lit(0)).alias("others"),
        F.when(pairs > 0, F.col("won") / pairs).alias("separation"),
    )
