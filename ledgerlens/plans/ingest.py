"""Ingest raw CSV drops into the curated transfer table and a quarantine table.

The lines are classified once and written in one pass as a single dataset
partitioned by ``status``; the curated table is its ``status=row`` part and
the quarantine its ``status=quarantined`` part. Counts are read back from the
written data, which costs a listing and Parquet footers, not a second parse.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.csv_lines import QUARANTINED, ROW, SKIPPED, classify_lines, typed_rows

HEADER = "header"

CURATED_COLUMNS = (
    "file_name", "line_no", "txhash", "fromAddress", "toAddress", "amount", "timestamp", "type",
    "denom", "dpDenom", "fromChain", "fromChainId", "toChain", "toChainId", "date",
)


@dataclass(frozen=True)
class IngestResult:
    curated_path: str
    quarantine_path: str
    lines_read: int
    headers: int
    written: int
    skipped: int
    quarantined: int


def ingest_csv_drops(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestResult:
    """Parse ``lines`` and write curated rows and quarantined lines below ``out_dir``.

    Overwrites ``out_dir``, so rerunning on the same drops gives the same tables.
    """
    classified = classify_lines(lines)
    rows = typed_rows(classified, with_memo=False, with_date=True).withColumn("status", F.lit(ROW))
    rest = classified.where(F.col("status") != ROW).select(
        "file_name", "line_no", "status", "reason", F.col("line").alias("raw_line")
    )
    header_lines = lines.where(F.col("line_no") == 1).select(
        "file_name", "line_no", F.lit(HEADER).alias("status")
    )
    combined = rows.unionByName(rest, allowMissingColumns=True).unionByName(
        header_lines, allowMissingColumns=True
    )
    combined.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    counts = {r["status"]: r["n"] for r in written.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    headers = counts.get(HEADER, 0)
    total = sum(counts.values())
    return IngestResult(
        curated_path=posixpath.join(out_dir, f"status={ROW}"),
        quarantine_path=posixpath.join(out_dir, f"status={QUARANTINED}"),
        lines_read=total,
        headers=headers,
        written=counts.get(ROW, 0),
        skipped=counts.get(SKIPPED, 0),
        quarantined=counts.get(QUARANTINED, 0),
    )


def read_curated(spark: SparkSession, result: IngestResult) -> DataFrame:
    return spark.read.parquet(result.curated_path).select(*CURATED_COLUMNS)
