"""Write the full scored address table of a date range for later re-ranking.

A snapshot is stored under ``<root>/start=<d>_end=<d>_w=<b>-<c>-<a>`` and
replaced whole on every run with the same parameters, so analysts can
re-weight and re-rank from the stored features without recomputing them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.features import address_features, features_sql
from ledgerlens.operators.filters import DateLike, filter_date_range
from ledgerlens.operators.scoring import DEFAULT_WEIGHT, scored_addresses, scored_sql
from ledgerlens.functions.time import to_date
from ledgerlens.schema import SCORED_COLUMNS, TRANSFER_COLUMNS


def snapshot_path(root: str, start: DateLike, end: DateLike, weights: tuple[float, float, float]) -> str:
    s, e = to_date(start), to_date(end)
    w = "-".join(repr(float(x)) for x in weights)
    return posixpath.join(root, f"start={s or 'open'}_end={e or 'open'}_w={w}")


def write_scored_snapshot(
    spark: SparkSession,
    transfers: DataFrame,
    root: str,
    start_date: DateLike = None,
    end_date: DateLike = None,
    batch_quant_weight: float = DEFAULT_WEIGHT,
    tx_count_weight: float = DEFAULT_WEIGHT,
    tx_amount_weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Score every address of the range, overwrite its snapshot and return it as stored."""
    sliced = filter_date_range(transfers.select(*TRANSFER_COLUMNS), start_date, end_date)
    weights = (batch_quant_weight, tx_count_weight, tx_amount_weight)
    scored = scored_addresses(address_features(sliced), *weights)
    path = snapshot_path(root, start_date, end_date, weights)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*SCORED_COLUMNS)


# Check SQL (DuckDB) of the snapshot for 2025-03-03..2025-05-04 at default weights.
SCORED_ADDRESS_SNAPSHOT_SQL = scored_sql(
    features_sql('(SELECT * FROM transfers WHERE "timestamp" >= 1740960000000 AND "timestamp" < 1746403200000)')
)
