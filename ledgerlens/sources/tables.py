"""Load the tables of a transfer-analytics warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. Readers return lazy DataFrames; Catalyst prunes the
columns a query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import conform_transfers


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transfer log with its twelve typed columns."""
    return conform_transfers(read_table(spark, tables_dir, "transfers"))
