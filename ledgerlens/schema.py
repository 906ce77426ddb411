"""Column names and types of the transfer log and of the derived tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The twelve columns of the indexer's transfer export, in export order.
TRANSFER_COLUMNS: tuple[str, ...] = (
    "txhash",
    "fromAddress",
    "toAddress",
    "amount",
    "timestamp",
    "type",
    "denom",
    "dpDenom",
    "fromChain",
    "fromChainId",
    "toChain",
    "toChainId",
)

TRANSFER_TYPES: dict[str, DataType] = {
    name: StringType() for name in TRANSFER_COLUMNS
} | {"amount": DoubleType(), "timestamp": LongType()}

TRANSFER_SCHEMA = StructType(
    [StructField(name, TRANSFER_TYPES[name], True) for name in TRANSFER_COLUMNS]
)

# The twelve behavioural features of an address, in report order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "sent_tx_count",
    "total_sent",
    "recv_tx_count",
    "total_received",
    "hour_entropy",
    "active_days_count",
    "counterparty_count_sent",
    "counterparty_count_recv",
    "external_sent_tx_count",
    "external_sent_tx_amount",
    "external_recv_tx_count",
    "external_recv_tx_amount",
)

COUNT_FEATURES = frozenset(
    {
        "sent_tx_count",
        "recv_tx_count",
        "active_days_count",
        "counterparty_count_sent",
        "counterparty_count_recv",
        "external_sent_tx_count",
        "external_recv_tx_count",
    }
)

NORM_COLUMNS: tuple[str, ...] = tuple(f"norm_{c}" for c in FEATURE_COLUMNS)

SCORE_COLUMNS: tuple[str, ...] = (
    "batch_quant_score",
    "tx_count_score",
    "tx_amount_score",
    "final_score",
)

SCORED_COLUMNS: tuple[str, ...] = (
    ("address",) + FEATURE_COLUMNS + NORM_COLUMNS + SCORE_COLUMNS + ("tier", "chain")
)

# Column order of the ranking report's node list.
REPORT_NODE_COLUMNS: tuple[str, ...] = (
    "address",
    "chain",
    "tier",
    "final_score",
    "sent_tx_count",
    "recv_tx_count",
    "total_sent",
    "total_received",
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail early, naming every missing column, instead of deep inside a plan."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks column(s): {', '.join(missing)}")


def _typed(df: DataFrame, name: str) -> Column:
    wanted = TRANSFER_TYPES[name]
    current = df.schema[name].dataType
    if current == wanted:
        return F.col(name)
    if isinstance(wanted, DoubleType):
        # Non-finite amounts would poison every min-max bound; they become NULL.
        value = F.col(name).try_cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value).alias(name)
    return F.col(name).try_cast(wanted).alias(name)


def conform_transfers(df: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Bind a raw transfer frame to the fixed schema by column name.

    Every one of the twelve columns must be present; types are converted with
    ``try_cast`` so malformed values become NULL rather than failing the job.
    Extra columns are dropped unless ``keep_extra`` is set.
    """
    require_columns(df, TRANSFER_COLUMNS, "transfer log")
    typed = [_typed(df, c).alias(c) for c in TRANSFER_COLUMNS]
    extra = [F.col(c) for c in df.columns if c not in TRANSFER_TYPES] if keep_extra else []
    return df.select(*typed, *extra)
