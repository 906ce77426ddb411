"""Slices of the transfer log: by date, chain, address, cap and chain crossing.

Date bounds are applied as a half-open range on the raw ``timestamp`` column,
so Parquet sources can skip row groups (they appear in ``PushedFilters``);
the derived ``date`` column is added afterwards for display.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import transfer_order
from ledgerlens.functions.time import day_start_ms, local_millis, to_date, utc_date, utc_hour
from ledgerlens.schema import TRANSFER_COLUMNS, require_columns

DateLike = dt.date | str | None


def with_date(transfers: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``date``, the calendar date of ``timestamp`` in UTC or ``time_zone`` (NULL stays NULL)."""
    require_columns(transfers, ["timestamp"], "transfer log")
    return transfers.withColumn("date", utc_date(local_millis("timestamp", time_zone)))


def transfer_time_columns(transfers: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``date`` and ``hour`` (0-23) of epoch-ms ``timestamp`` in UTC or ``time_zone``."""
    require_columns(transfers, ["timestamp"], "transfer log")
    local = local_millis("timestamp", time_zone)
    return transfers.select("*", utc_date(local).alias("date"), utc_hour(local).alias("hour"))


def date_range_condition(start: DateLike = None, end: DateLike = None, time_zone: str | None = None) -> Column | None:
    """Predicate on ``timestamp`` keeping dates in ``[start, end]``, in UTC or ``time_zone``.

    Either bound may be absent; ``None`` means no bound at all. A NULL
    timestamp fails any bound. An inverted range is the constant false.
    """
    start_d, end_d = to_date(start), to_date(end)
    if start_d is None and end_d is None:
        return None
    if start_d is not None and end_d is not None and start_d > end_d:
        return F.lit(False)
    cond = None
    if start_d is not None:
        cond = F.col("timestamp") >= F.lit(day_start_ms(start_d, time_zone))
    if end_d is not None:
        upper = F.col("timestamp") < F.lit(day_start_ms(end_d + dt.timedelta(days=1), time_zone))
        cond = upper if cond is None else cond & upper
    return cond


def filter_date_range(
    transfers: DataFrame, start: DateLike = None, end: DateLike = None, time_zone: str | None = None
) -> DataFrame:
    """Transfers whose date (UTC, or local to ``time_zone``) lies in the inclusive range; no bound keeps all."""
    cond = date_range_condition(start, end, time_zone)
    return transfers if cond is None else transfers.where(cond)


def chain_condition(chain: str | None) -> Column | None:
    """Source or destination chain equals ``chain`` exactly; empty means no filter."""
    if chain is None or chain == "":
        return None
    return (F.col("fromChain") == F.lit(chain)) | (F.col("toChain") == F.lit(chain))


def filter_chain(transfers: DataFrame, chain: str | None = None) -> DataFrame:
    """Transfers touching ``chain`` on either side, each row once."""
    cond = chain_condition(chain)
    return transfers if cond is None else transfers.where(cond)


def search_transfers(
    transfers: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    chain: str | None = None,
    time_zone: str | None = None,
) -> DataFrame:
    """Date range and chain together, uncapped, as the search route answers."""
    return filter_chain(filter_date_range(transfers, start, end, time_zone), chain)


def limit_transfers(transfers: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` rows in the stable transfer order; ``None`` or 0 keeps all.

    Spark plans sort + limit as a distributed top-k (``TakeOrderedAndProject``):
    every partition keeps its own first ``n`` rows before a single merge.
    """
    if not n:
        return transfers
    return transfers.orderBy(*transfer_order()).limit(int(n))


def address_transfers(transfers: DataFrame, address: str, limit: int = 100) -> DataFrame:
    """The first ``limit`` transfers sent or received by ``address``, exact text.

    A self-transfer matches once. An empty result means the address is unknown.
    """
    hit = (F.col("fromAddress") == F.lit(address)) | (F.col("toAddress") == F.lit(address))
    return transfers.where(hit).orderBy(*transfer_order()).limit(int(limit))


def external_condition() -> Column:
    """Both chains present and different as exact text ('Kestrel' != 'kestrel')."""
    return (
        F.col("fromChain").isNotNull()
        & F.col("toChain").isNotNull()
        & (F.col("fromChain") != F.col("toChain"))
    )


def cross_chain_transfers(transfers: DataFrame) -> DataFrame:
    """Keep the external transfers, whose two chains differ."""
    return transfers.where(external_condition())


def with_transfer_columns(transfers: DataFrame) -> DataFrame:
    """The twelve transfer columns plus ``date``, in report order."""
    return with_date(transfers.select(*TRANSFER_COLUMNS))
