"""The bot classifier's balanced accuracy on the resolved labels, and the clusters' shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import analysis
from ledgerlens.operators import labels
from ledgerlens.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bot_classifier_balanced_accuracy(spark, scale):
    tables = os.path.join(data_root(), scale)
    scored = analysis.bot_address_classifier(spark, tables)
    resolved = labels.label_resolution(read_table(spark, tables, "address_labels"))
    joined = scored.join(resolved, "address").select("is_bot", (F.col("label") == "bot").alias("bot")).toPandas()
    bots, others = joined[joined.bot], joined[~joined.bot]
    assert len(bots) and len(others)
    balanced = 0.5 * (bots.is_bot.mean() + (~others.is_bot).mean())
    assert balanced >= 0.8, balanced
    probs = scored.agg(F.min("bot_probability"), F.max("bot_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert scored.where(F.col("is_bot") != (F.col("bot_probability") >= 0.5)).count() == 0


def test_clusters_cover_every_address(spark, sf_dir):
    clusters = analysis.address_behaviour_clusters(spark, sf_dir)
    n = clusters.count()
    assert n == clusters.select("address").distinct().count()
    sizes = clusters.groupBy("cluster").agg(F.max("cluster_size").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.s == r.n for r in sizes)


def test_label_agreement_counts_every_resolved_address(spark, sf_dir):
    agreement = analysis.address_label_agreement(spark, sf_dir).collect()
    resolved = labels.label_resolution(read_table(spark, sf_dir, "address_labels"))
    predicted = analysis.bot_address_classifier(spark, sf_dir)
    assert sum(r.addresses for r in agreement) == resolved.join(predicted, "address").count()
    assert all(0 <= r.flagged_bot <= r.addresses for r in agreement)
    bots = [r for r in agreement if r.label == "bot"]
    assert bots and bots[0].flagged_share >= 0.5
