"""The stable row order used wherever transfers are capped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort keys of a capped transfer list: time, hash, then every other column.
TRANSFER_ORDER_COLUMNS: tuple[str, ...] = (
    "timestamp",
    "txhash",
    "fromAddress",
    "toAddress",
    "amount",
    "type",
    "denom",
    "dpDenom",
    "fromChain",
    "fromChainId",
    "toChain",
    "toChainId",
)


def transfer_order() -> list[Column]:
    """Ascending, NULLs last; text compares by code point (binary UTF-8)."""
    return [F.col(c).asc_nulls_last() for c in TRANSFER_ORDER_COLUMNS]


def score_order(score: str = "final_score", key: str = "address") -> list[Column]:
    """Score rounded to six decimals descending, then key ascending, NULL last."""
    return [F.round(F.col(score), 6).desc(), F.col(key).asc_nulls_last()]
