"""Data-quality reports over the raw transfer log.

The validation report checks every row against the chain and denomination
registries in one pass: the registries are small, fixed tables, joined by
broadcast after their size is checked, and all rule counts are conditional
sums of a single aggregate, unpivoted at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import chain_prefix
from ledgerlens.schema import TRANSFER_COLUMNS

# Registries larger than this are joined by shuffle instead of broadcast.
REGISTRY_BROADCAST_ROWS = 100_000
ADDRESS_BODY = r"^[a-z2-7]{13}\z"

RULES: tuple[str, ...] = tuple(f"null:{c}" for c in TRANSFER_COLUMNS) + (
    "zero_amount",
    "malformed_from_address",
    "malformed_to_address",
    "unknown_from_chain",
    "unknown_to_chain",
    "stale_from_chain_id",
    "stale_to_chain_id",
    "unknown_denom",
)


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= REGISTRY_BROADCAST_ROWS else df


def transfer_validation_report(transfers: DataFrame, chains: DataFrame, denoms: DataFrame) -> DataFrame:
    """Rows breaking each rule; every rule is listed, with 0 when none breaks it."""
    names = _small(chains.select(F.col("chain").alias("_name")).distinct())
    # Chain ids are unique once copies are removed, so these lookups never fan out.
    periods = _small(chains.select("chain", "chain_id", "valid_from", "valid_to").distinct())
    denom_set = _small(denoms.select(F.col("denom").alias("_denom")).distinct())

    t = transfers.select(*TRANSFER_COLUMNS).withColumn("_ts", F.timestamp_millis("timestamp"))

    def name_lookup(tag: str) -> DataFrame:
        return names.select(F.col("_name").alias(tag))

    def period_lookup(chain_col: str, id_col: str, tag: str):
        p = periods.select(
            F.col("chain").alias(f"{tag}_chain"),
            F.col("chain_id").alias(f"{tag}_id"),
            F.col("valid_from").alias(f"{tag}_from"),
            F.col("valid_to").alias(f"{tag}_to"),
        )
        cond = (
            (F.col(chain_col) == F.col(f"{tag}_chain"))
            & (F.col(id_col) == F.col(f"{tag}_id"))
            & (F.col(f"{tag}_from") <= F.col("_ts"))
            & (F.col(f"{tag}_to").isNull() | (F.col("_ts") < F.col(f"{tag}_to")))
        )
        return p, cond

    pf, cf = period_lookup("fromChain", "fromChainId", "_pf")
    pt, ct = period_lookup("toChain", "toChainId", "_pt")
    joined = (
        t.join(name_lookup("_fp"), chain_prefix("fromAddress") == F.col("_fp"), "left")
        .join(name_lookup("_tp"), chain_prefix("toAddress") == F.col("_tp"), "left")
        .join(name_lookup("_fc"), F.col("fromChain") == F.col("_fc"), "left")
        .join(name_lookup("_tc"), F.col("toChain") == F.col("_tc"), "left")
        .join(denom_set, F.col("denom") == F.col("_denom"), "left")
        .join(pf, cf, "left")
        .join(pt, ct, "left")
        .withColumn("_from_ok", F.col("_pf_chain"))
        .withColumn("_to_ok", F.col("_pt_chain"))
    )

    def malformed(addr: str, prefix_hit: str) -> F.Column:
        body = F.substring(F.col(addr), F.length(chain_prefix(addr)) + 2, 1 << 20)
        good = (
            F.col(prefix_hit).isNotNull()
            & F.col(addr).contains(".")
            & body.rlike(ADDRESS_BODY)
            & (F.col(prefix_hit) == F.lower(F.col(prefix_hit)))
        )
        return F.col(addr).isNotNull() & ~F.coalesce(good, F.lit(False))

    def stale(chain_col: str, id_col: str, ok: str) -> F.Column:
        present = F.col(chain_col).isNotNull() & F.col(id_col).isNotNull() & F.col("timestamp").isNotNull()
        return present & F.col(ok).isNull()

    conds = [F.col(c).isNull() for c in TRANSFER_COLUMNS] + [
        F.col("amount") == 0,
        malformed("fromAddress", "_fp"),
        malformed("toAddress", "_tp"),
        F.col("fromChain").isNotNull() & F.col("_fc").isNull(),
        F.col("toChain").isNotNull() & F.col("_tc").isNull(),
        stale("fromChain", "fromChainId", "_from_ok"),
        stale("toChain", "toChainId", "_to_ok"),
        F.col("denom").isNotNull() & F.col("_denom").isNull(),
    ]
    counts = joined.agg(
        *[F.count(F.when(F.coalesce(c, F.lit(False)), F.lit(1))).alias(f"r{i}") for i, c in enumerate(conds)]
    )
    pairs = ", ".join(f"'{rule}', r{i}" for i, rule in enumerate(RULES))
    return counts.selectExpr(f"stack({len(RULES)}, {pairs}) as (rule, violations)")


def transfer_duplicates_report(transfers: DataFrame) -> DataFrame:
    """Hashes on several rows: rows, distinct rows and exact copies among them."""
    row = F.struct(*[F.col(c) for c in TRANSFER_COLUMNS])
    return (
        transfers.where(F.col("txhash").isNotNull())
        .groupBy("txhash")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select("txhash", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"))
    )


def chain_id_upgrade_flows(transfers: DataFrame, chains: DataFrame) -> DataFrame:
    """Per registered chain id: transfers sent from that chain while the id was in force.

    Shows how senders follow a chain upgrade: of the rows whose ``fromChain``
    is the chain and whose time falls in the id's period, how many carry that
    id, another id, or none. Rows without a time or chain match no period.
    The registry is small and checked before it is broadcast.
    """
    periods = _small(chains.select("chain", "chain_id", "valid_from", "valid_to").distinct())
    t = transfers.where(F.col("fromChain").isNotNull() & F.col("timestamp").isNotNull()).select(
        "fromChain", "fromChainId", F.timestamp_millis("timestamp").alias("_ts")
    )
    cond = (
        (t["fromChain"] == periods["chain"])
        & (periods["valid_from"] <= t["_ts"])
        & (periods["valid_to"].isNull() | (t["_ts"] < periods["valid_to"]))
    )
    matched = t.join(periods, cond, "inner")
    same = F.col("fromChainId") == F.col("chain_id")
    counts = matched.groupBy("chain", "chain_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count(F.when(same, F.lit(1))).alias("with_this_id"),
        F.count(F.when(F.col("fromChainId").isNotNull() & ~same, F.lit(1))).alias("with_other_id"),
        F.count(F.when(F.col("fromChainId").isNull(), F.lit(1))).alias("missing_id"),
    )
    zero = F.lit(0).cast("bigint")
    out = periods.join(counts, ["chain", "chain_id"], "left")
    return out.select(
        "chain",
        "chain_id",
        "valid_from",
        "valid_to",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("transfers", "with_this_id", "with_other_id", "missing_id")],
    )
