"""One trustworthy transfer table out of the raw log, and what a CSV drop would add to it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.time import utc_date
from ledgerlens.schema import TRANSFER_COLUMNS
from ledgerlens.sources.csv_lines import QUARANTINED, classify_lines, typed_rows
from ledgerlens.storage import Scratch

REQUIRED = ("txhash", "fromAddress", "toAddress", "amount")
SPELLED = ("fromAddress", "toAddress", "fromChain", "toChain")


class RepairedLog(NamedTuple):
    transfers: DataFrame
    quarantined: DataFrame


def _spelling(name: str) -> Column:
    text = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))
    return F.when(text != "", text)


def repair_transfer_log(transfers: DataFrame, chains: DataFrame, denoms: DataFrame) -> RepairedLog:
    """Unify spellings, fill chains and chain ids that can be derived, and drop exact re-deliveries.

    Rows that then lack a hash, an address or an amount are set aside as they
    were delivered. Both results are written to the shared work folder.
    Repairing the repaired table changes nothing.
    """
    scratch = Scratch(transfers.sparkSession, "transfer-repair")
    period = F.struct(
        (-F.unix_millis("valid_from")).alias("order"), "chain_id", F.unix_millis("valid_from").alias("since"), F.unix_millis("valid_to").alias("until")
    )
    # One row per chain: its periods, the latest first.
    registry = chains.groupBy("chain").agg(F.array_sort(F.collect_set(period)).alias("periods"))
    delivered = F.struct(*TRANSFER_COLUMNS).alias("delivered")
    rows = transfers.select(delivered, *TRANSFER_COLUMNS).withColumns({c: _spelling(c) for c in SPELLED})
    for side in ("from", "to"):
        address, chain, chain_id = f"{side}Address", f"{side}Chain", f"{side}ChainId"
        prefix = F.when(F.col(address).contains("."), F.substring_index(address, ".", 1))
        known = registry.select(F.col("chain").alias("known_chain"), "periods")
        rows = rows.withColumn("looked_up", F.coalesce(chain, prefix)).join(
            known, F.col("looked_up") == F.col("known_chain"), "left"
        )
        time = F.col("timestamp")
        in_force = F.filter(
            "periods", lambda p: (p["since"] <= time) & (p["until"].isNull() | (time < p["until"]))
        )
        rows = rows.withColumns(
            {
                chain: F.coalesce(chain, "known_chain"),
                chain_id: F.coalesce(F.col(chain_id), F.get(in_force, F.lit(0))["chain_id"]),
            }
        ).drop("looked_up", "known_chain", "periods")
    tickers = denoms.select("denom", "display_denom")
    rows = rows.join(tickers, "denom", "left").withColumn("dpDenom", F.coalesce("display_denom", "dpDenom"))
    whole = F.lit(True)
    for name in REQUIRED:
        whole = whole & F.col(name).isNotNull()
    repaired = rows.where(whole).select(*TRANSFER_COLUMNS).distinct().withColumn("date", utc_date("timestamp"))
    return RepairedLog(scratch.write(repaired), scratch.write(rows.where(~whole).select("delivered.*")))


def drop_reconciliation(lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per CSV drop: rows read, lines set aside, and rows already logged, repeated or new.

    A row repeats if an equal one stands in an earlier drop or further up in
    its own. Rows are equal in all transfer columns, NULL equal to NULL.
    """
    classified = classify_lines(lines)
    parsed = typed_rows(classified, with_date=False).groupBy("file_name", *TRANSFER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    sides = parsed.withColumn("logged", F.lit(0)).unionByName(
        transfers.select(*TRANSFER_COLUMNS).distinct().withColumn("logged", F.lit(1)), allowMissingColumns=True
    )
    # An equal row occurs here once per drop and once for the log.
    equal = Window.partitionBy(*TRANSFER_COLUMNS)
    marked = sides.select(
        "file_name", "n", F.max("logged").over(equal).alias("known"), F.min("file_name").over(equal).alias("first")
    ).where("file_name is not null")
    rows = marked.groupBy("file_name").agg(
        F.sum("n").alias("data_rows"),
        F.sum(F.when(F.col("known") == 1, F.col("n")).otherwise(0)).alias("already_logged"),
        F.count(F.when((F.col("known") == 0) & (F.col("first") == F.col("file_name")), 1)).alias("new_rows"),
    )
    aside = classified.where(F.col("status") == QUARANTINED).groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined"))
    files = lines.select("file_name").distinct().join(rows, "file_name", "left").join(aside, "file_name", "left")
    return files.na.fill(0).select(
        "file_name",
        "data_rows",
        "quarantined",
        "already_logged",
        (F.col("data_rows") - F.col("already_logged") - F.col("new_rows")).alias("repeated"),
        "new_rows",
    )
