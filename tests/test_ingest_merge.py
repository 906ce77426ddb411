"""CSV ingest writes, counts and the incremental merge's rerun safety."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans import ingest, merge
from ledgerlens.sources.tables import read_table, read_transfers


def test_merge_takes_rows_that_reach_the_log_later(spark, sf_dir):
    log = read_transfers(spark, sf_dir).limit(50)
    root = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    merge.merge_into(spark, root, log, log.limit(0))
    later = log.unionByName(log.limit(1).withColumn("txhash", F.lit("made up: a later row")))
    assert merge.merge_into(spark, root, later, log).rows_added == 1
    assert merge.merge_into(spark, root, later, log).rows_added == 0
    assert merge.read_merged(spark, root).where("txhash like 'made up%'").count() == 1
