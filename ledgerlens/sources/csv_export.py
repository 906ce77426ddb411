"""One CSV file of the whole transfer log, written and read by many tasks."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import TRANSFER_COLUMNS
from ledgerlens.sources.csv_lines import classify_lines, typed_rows
from ledgerlens.storage import join_files, work_dir

EXPORT_COLUMNS = (
    "timestamp", "txhash", "type", "fromAddress", "fromChain", "fromChainId",
    "toAddress", "toChain", "toChainId", "amount", "denom", "dpDenom",
)


def _field(name: str) -> Column:
    """A CSV field: quoted where it must be, line breaks as spaces, NULL empty."""
    text = F.translate(F.col(name).cast("string"), "\r\n", "  ")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"]'), quoted).otherwise(text), F.lit(""))


def export_single_csv(transfers: DataFrame, path: str) -> None:
    """Write all rows as the one CSV file ``path``, which must not exist yet.

    Tasks write parts side by side below the session's work folder; the parts are then
    joined to one file behind a header line. The file is complete once it has its name.
    """
    spark = transfers.sparkSession
    parts = work_dir(spark, "csv-export", fresh=True)
    header = spark.range(0, 1, 1, 1).select(F.lit(",".join(EXPORT_COLUMNS)).alias("value"))
    header.write.text(posixpath.join(parts, "header"))
    lines = transfers.select(F.concat_ws(",", *map(_field, EXPORT_COLUMNS)).alias("value"))
    lines.write.text(posixpath.join(parts, "rows"))
    join_files(spark, [posixpath.join(parts, "header"), posixpath.join(parts, "rows")], path)


def read_single_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed transfers with their UTC ``date`` from one large CSV file with a header line.

    Spark splits the file, so many tasks share it. Fields bind by header name, and
    every record is one line. Lines that cannot be parsed are left out.
    """
    lines = spark.read.text(path, lineSep="\n")
    first = lines.first()
    header = spark.createDataFrame([("", first.value.rstrip("\r") if first else "")], "file_name string, header_text string")
    numbered = lines.select(F.lit("").alias("file_name"), F.lit(2).cast("long").alias("line_no"), F.col("value").alias("line"))
    # One row: the header of the one file.
    rows = typed_rows(classify_lines(numbered, F.broadcast(header)))
    return rows.select(*TRANSFER_COLUMNS, "date")
