"""Comparison of a Spark result with an expected result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    frame = frame[list(columns)].astype(object).where(frame[list(columns)].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in frame.itertuples(index=False)), key=_key)


def same_values(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def _epoch_micros(series: pd.Series) -> pd.Series:
    values = pd.to_datetime(series, utc=True)
    return values.map(lambda v: None if pd.isna(v) else int(v.value // 1000))


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    """Spark DataFrame vs expected pandas rows: same columns, same rows (as multisets).

    Timestamps are compared as instants (epoch microseconds), whatever zone
    either side renders them in.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    stamps = [f.name for f in spark_df.schema.fields if isinstance(f.dataType, TimestampType)]
    if stamps:
        spark_df = spark_df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in spark_df.columns])
        expected = expected.copy()
        for c in stamps:
            expected[c] = _epoch_micros(expected[c])
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got.astype(object).itertuples(index=False)]
        b = [tuple(_norm(v) for v in r) for r in expected.astype(object).itertuples(index=False)]
    else:
        a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            assert same_values(x, y, rel=rel), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{rb}"
