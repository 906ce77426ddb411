"""The CSV line parser against an independent pure-Python parser."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.sources import csv_export
from ledgerlens.sources.tables import read_table, read_transfers
from tests.helpers import assert_same_rows

import pandas as pd

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
COLUMNS = [
    "txhash", "fromAddress", "toAddress", "amount", "timestamp", "type", "denom", "dpDenom",
    "fromChain", "fromChainId", "toChain", "toChainId",
]


def split_csv(text: str) -> list[str] | None:
    """Fields of one CSV line (comma, double quotes, doubled quotes inside), or None if invalid."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            buf, j = [], i + 1
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            chunk = text[i:j]
            if '"' in chunk:
                return None
            fields.append(chunk)
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def expected_rows(lines: pd.DataFrame, with_memo: bool) -> pd.DataFrame:
    headers = {}
    for r in lines.itertuples(index=False):
        if r.line_no == 1:
            headers[r.file_name] = r.line.removesuffix("\r")
    out = []
    for r in lines.itertuples(index=False):
        if r.line_no == 1:
            continue
        text = r.line.removesuffix("\r")
        header = headers.get(r.file_name)
        if text == "" or header is None or text == header:
            continue
        fields, names = split_csv(text), split_csv(header)
        if fields is None or len(fields) != len(names):
            continue
        values = {name: (v if v != "" else None) for name, v in zip(names, fields)}
        row = {"file_name": r.file_name, "line_no": r.line_no}
        for c in COLUMNS:
            v = values.get(c)
            if c == "amount":
                v = float(v) if v is not None and DECIMAL.fullmatch(v) else None
            elif c == "timestamp":
                v = int(v) if v is not None and INTEGER.fullmatch(v) else None
            row[c] = v
        if with_memo:
            row["memo"] = values.get("memo")
        out.append(row)
    return pd.DataFrame(out, columns=["file_name", "line_no", *COLUMNS] + (["memo"] if with_memo else []))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_one_large_file_round_trips(spark, sf_dir, odd_dir, which, tmp_path):
    log = read_transfers(spark, sf_dir if which == "sf" else odd_dir)
    # Made-up rows with everything that CSV has to protect.
    hard = [('0012', ' a,"b"', "x\r\ny", 1e18, 5, "", "é", None, "A", "b", "c", "d"),
            ("1", "a", "b", float("nan"), None, "t", ",", '"', " ", "b", "c", "d"), (None,) * 12]
    log = log.unionByName(spark.createDataFrame(hard, log.schema))
    path = str(tmp_path / "log.csv")
    csv_export.export_single_csv(log, path)
    assert os.path.isfile(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        loaded = csv_export.read_single_csv(spark, path)
        if which == "sf":
            assert loaded.select(F.spark_partition_id()).distinct().count() > 4
        texts = [f.name for f in log.schema if f.dataType.simpleString() == "string"]
        one_line = {c: F.nullif(F.translate(c, "\r\n", "  "), F.lit("")) for c in texts}
        finite = F.when(~F.isnan("amount") & (F.abs("amount") < float("inf")), F.col("amount"))
        expected = log.withColumns({**one_line, "amount": finite}).withColumn("date", utc_date("timestamp"))
        assert_same_rows(loaded, expected.select(*loaded.columns).toPandas())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with pytest.raises(FileExistsError):
        csv_export.export_single_csv(log, path)
