"""Physical plans: pushdown, pruning, no Python in the hot path, no joins in the features."""

from __future__ import annotations

from ledgerlens.jobs import core
from ledgerlens.operators import features as feat
from ledgerlens.operators import filters as flt
from ledgerlens.sources.tables import read_transfers


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_reach_the_scan(spark, sf_dir):
    df = flt.filter_date_range(read_transfers(spark, sf_dir), "2025-03-10", "2025-03-16")
    text = plan(df)
    assert "PushedFilters" in text and "timestamp" in text.split("PushedFilters")[1].split("]")[0]


def test_features_scan_once_without_joins_or_python(spark, sf_dir):
    text = plan(feat.address_features(read_transfers(spark, sf_dir)))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_report_prunes_columns(spark, sf_dir):
    text = plan(core.top_nodes_report(spark, sf_dir))
    schemas = [part.split("]")[0] for part in text.split("ReadSchema: ")[1:]]
    assert schemas and all("dpDenom" not in s and "toChainId" not in s for s in schemas)
    assert "Python" not in text


def test_scoring_reuses_the_feature_shuffle(spark, sf_dir):
    df = core.top_weighted_nodes(spark, sf_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final or final.count("FileScan parquet") == 1
