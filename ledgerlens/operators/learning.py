"""Learned jobs on the address features: a bot classifier and behaviour clusters.

Both use Spark MLlib, so training and scoring are distributed. Inputs are
the twelve features plus a few ratios that describe automated senders (many
sends per counterparty, regular hours), on a log scale so that a handful of
huge wallets does not dominate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import FEATURE_COLUMNS, NORM_COLUMNS
from ledgerlens.storage import Scratch

BOT = "bot"


def _log1p(c: str) -> Column:
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def behaviour_vector_columns(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Log-scaled features and ratios, named ``x_*``."""
    cols = {f"x_{c}": _log1p(c) for c in FEATURE_COLUMNS}
    sent, cps = F.col("sent_tx_count").cast("double"), F.col("counterparty_count_sent").cast("double")
    recv = F.col("recv_tx_count").cast("double")
    days = F.col("active_days_count").cast("double")
    cols["x_sends_per_counterparty"] = F.log1p(sent / F.greatest(cps, F.lit(1.0)))
    cols["x_sends_per_day"] = F.log1p(sent / F.greatest(days, F.lit(1.0)))
    cols["x_send_share"] = sent / F.greatest(sent + recv, F.lit(1.0))
    cols["x_entropy_per_send"] = F.col("hour_entropy") / F.log1p(sent + F.lit(1.0))
    out = features.select("*", *[v.alias(k) for k, v in cols.items()])
    return out, list(cols)


def bot_address_classifier(features: DataFrame, resolved_labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability that each non-NULL address is a bot, learned from resolved labels.

    A class-weighted logistic regression over standardised behaviour columns:
    weights balance bots against other labels, so the 0.5 cut aims at
    balanced accuracy rather than at the majority class. The features are
    written once to the shared work folder, as training reads them repeatedly.
    """
    known = Scratch(features.sparkSession, "bot-classifier").write(features.where(F.col("address").isNotNull()))
    feats, xs = behaviour_vector_columns(known)
    targets = resolved_labels.select("address", (F.col("label") == BOT).cast("double").alias("y"))
    train = feats.join(targets, "address", "inner")
    share = train.agg(F.avg("y")).first()[0] or 0.0
    pos_w = 0.5 / share if share > 0 else 1.0
    neg_w = 0.5 / (1.0 - share) if share < 1 else 1.0
    train = train.withColumn("w", F.when(F.col("y") == 1.0, F.lit(pos_w)).otherwise(F.lit(neg_w)))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=xs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="vec", withMean=True, withStd=True),
            LogisticRegression(featuresCol="vec", labelCol="y", weightCol="w", regParam=0.01, maxIter=200),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "address", prob.alias("bot_probability"), (prob >= F.lit(threshold)).alias("is_bot")
    )


def address_behaviour_clusters(scored: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters over the scaled features, with each address's distance to its centre.

    Columns: ``address``, ``cluster``, ``distance``, and the cluster's size.
    The scaled features are written once, as for the classifier.
    """
    base = Scratch(scored.sparkSession, "behaviour-clusters").write(
        scored.where(F.col("address").isNotNull()).select("address", *NORM_COLUMNS)
    )
    assembler = VectorAssembler(inputCols=list(NORM_COLUMNS), outputCol="vec")
    vecs = assembler.transform(base)
    model = KMeans(featuresCol="vec", predictionCol="cluster", k=k, seed=seed, maxIter=50).fit(vecs)
    centres = model.clusterCenters()
    assigned = model.transform(vecs)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    point = vector_to_array(F.col("vec"))
    mine = F.element_at(centre_arr, F.col("cluster") + 1)
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(point, mine, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    out = assigned.select("address", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "cluster").select("address", "cluster", "distance", "cluster_size")


def address_label_agreement(predictions: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Per resolved label: labelled addresses, how many the classifier calls bots, and the share.

    A label whose addresses are often called bots (or bots rarely called bots)
    points at noisy labels or at behaviour the features do not capture.
    """
    joined = resolved_labels.join(predictions, "address", "inner")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count(F.when(F.col("is_bot"), F.lit(1))).alias("flagged_bot"),
        F.avg("bot_probability").alias("mean_bot_probability"),
    ).select(
        "label", "addresses", "flagged_bot", (F.col("flagged_bot") / F.col("addresses")).alias("flagged_share"),
        "mean_bot_probability",
    )
