"""The ranking report: top addresses for a date range and weights, and their transfers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import transfer_order
from ledgerlens.functions.text import abbreviate
from ledgerlens.functions.time import local_millis, to_date, utc_date
from ledgerlens.operators.features import address_features
from ledgerlens.operators.filters import DateLike, filter_date_range, with_transfer_columns
from ledgerlens.operators.scoring import (
    DEFAULT_WEIGHT,
    LOWEST_TIER,
    TIER_BOUNDS,
    TOP_WEIGHTED_NODES_SQL,
    scored_addresses,
    top_weighted_nodes,
)
from ledgerlens.schema import REPORT_NODE_COLUMNS, TRANSFER_COLUMNS

# Up to this many top addresses both endpoints are tested in one semi-join.
SEMI_JOIN_ADDRESSES = 50
# Above this many top addresses the lookup side is shuffled instead of broadcast.
BROADCAST_ADDRESS_LIMIT = 100_000


class RankingReport(NamedTuple):
    nodes: DataFrame
    transfers: DataFrame


def abbreviated_identifiers(transfers: DataFrame, length: int = 5) -> DataFrame:
    """Cut ``txhash`` to its first ``length`` characters; other columns stay whole."""
    return transfers.withColumn("txhash", abbreviate("txhash", length))


def transfers_touching(transfers: DataFrame, addresses: DataFrame, expected_rows: int) -> DataFrame:
    """Rows whose sender or receiver is in ``addresses`` (a distinct ``address`` column).

    Each matching row is kept once, even when both endpoints match, and a
    NULL address matches nothing. ``expected_rows`` is the caller's cap on
    the address rows (the report's ``top_n``). Up to ``SEMI_JOIN_ADDRESSES``
    of them, one broadcast semi-join tests both endpoints (a handful of
    comparisons per row, like an IN-list). Beyond that, two hash joins with
    marker columns, broadcast while the cap allows, else shuffled.
    """
    keys = addresses.where(F.col("address").isNotNull()).select(F.col("address").alias("_hit"))
    if expected_rows <= SEMI_JOIN_ADDRESSES:
        cond = (F.col("fromAddress") == F.col("_hit")) | (F.col("toAddress") == F.col("_hit"))
        return transfers.join(F.broadcast(keys), cond, "left_semi")
    if expected_rows <= BROADCAST_ADDRESS_LIMIT:
        keys = F.broadcast(keys)
    by_from = transfers.join(keys, F.col("fromAddress") == F.col("_hit"), "left").withColumnRenamed(
        "_hit", "_from_hit"
    )
    marked = by_from.join(keys, F.col("toAddress") == F.col("_hit"), "left").withColumnRenamed("_hit", "_to_hit")
    hit = F.col("_from_hit").isNotNull() | F.col("_to_hit").isNotNull()
    return marked.where(hit).drop("_from_hit", "_to_hit")


def related_transfers(transfers: DataFrame, top_nodes: DataFrame, top_n: int, limit: int = 100) -> DataFrame:
    """Up to ``limit`` transfers touching any top address, in the stable order, in total."""
    touching = transfers_touching(transfers, top_nodes.select("address"), top_n)
    return with_transfer_columns(touching.orderBy(*transfer_order()).limit(int(limit)))


def report_nodes(top_nodes: DataFrame, length: int | None = 5) -> DataFrame:
    """The report's node shape: rank, address, chain of the full address, tier, numbers.

    The address is cut to ``length`` characters; ``None`` keeps it whole.
    """
    cols = [F.col(c) for c in REPORT_NODE_COLUMNS]
    if length is not None:
        cols[0] = abbreviate("address", length).alias("address")
    return top_nodes.select("rank", *cols)


def top_nodes_report(
    transfers: DataFrame,
    start_date: DateLike = None,
    end_date: DateLike = None,
    batch_quant_weight: float = DEFAULT_WEIGHT,
    tx_count_weight: float = DEFAULT_WEIGHT,
    tx_amount_weight: float = DEFAULT_WEIGHT,
    top_n: int = 10,
    abbreviate_ids: bool = True,
    time_zone: str | None = None,
    tier_bounds: Sequence[tuple[float, str]] = TIER_BOUNDS,
    lowest_tier: str = LOWEST_TIER,
) -> RankingReport:
    """The full ranking report for a date range and weights.

    Features, scaling and scores use only the transfers of the range, so
    scores of different ranges are not comparable. Identifiers are cut to
    five characters for display unless ``abbreviate_ids`` is false; cut
    addresses may collide, so they no longer join back to the transfers.
    Dates and hours are UTC, or local to ``time_zone`` (such as
    ``Europe/Berlin``); the transfers keep their ``timestamp`` either way.
    """
    rows = transfers.select(*TRANSFER_COLUMNS)
    if time_zone is None:
        sliced = timed = filter_date_range(rows, start_date, end_date)
    else:
        # A day more on each side in UTC holds the local range, and reaches the scan as a filter.
        first, last, day = to_date(start_date), to_date(end_date), dt.timedelta(days=1)
        near = filter_date_range(rows, first and first - day, last and last + day)
        local = near.withColumns({"utc": F.col("timestamp"), "timestamp": local_millis("timestamp", time_zone)})
        timed = filter_date_range(local, start_date, end_date)
        sliced = timed.withColumn("timestamp", F.col("utc")).drop("utc")
    scored = scored_addresses(
        address_features(timed),
        batch_quant_weight,
        tx_count_weight,
        tx_amount_weight,
        tier_bounds,
        lowest_tier,
    )
    top = top_weighted_nodes(scored, top_n)
    related = related_transfers(sliced, top, top_n)
    if time_zone is not None:
        related = related.withColumn("date", utc_date(local_millis("timestamp", time_zone)))
    if not abbreviate_ids:
        return RankingReport(report_nodes(top, length=None), related)
    return RankingReport(report_nodes(top), abbreviated_identifiers(related))


_TRANSFER_LIST = ", ".join(f'"{c}"' for c in TRANSFER_COLUMNS)
_TRANSFER_ORDER = ", ".join(f'"{c}"' for c in (
    "timestamp", "txhash", "fromAddress", "toAddress", "amount", "type", "denom", "dpDenom",
    "fromChain", "fromChainId", "toChain", "toChainId"))

# Check SQL (DuckDB) of the report over all transfers at default weights.
TOP_NODES_REPORT_SQL = f"""
SELECT rank, left(address, 5) AS address, chain, tier, final_score, sent_tx_count, recv_tx_count,
       total_sent, total_received
FROM ({TOP_WEIGHTED_NODES_SQL})
"""

RELATED_TRANSFERS_SQL = f"""
SELECT {_TRANSFER_LIST}, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date
FROM transfers
WHERE fromAddress IN (SELECT address FROM ({TOP_WEIGHTED_NODES_SQL}) WHERE address IS NOT NULL)
   OR toAddress IN (SELECT address FROM ({TOP_WEIGHTED_NODES_SQL}) WHERE address IS NOT NULL)
ORDER BY {_TRANSFER_ORDER}
LIMIT 100
"""

TOP_NODES_REPORT_TRANSFERS_SQL = f"""
SELECT left(txhash, 5) AS txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom,
       fromChain, fromChainId, toChain, toChainId, date
FROM ({RELATED_TRANSFERS_SQL})
"""
