"""Viewing-taste segments: k-means over each contract's share of time per category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_TAXONOMY, Taxonomy
from tvpulse.sources.lake import checkpointed


def time_shares(fact: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Share of positive viewing time per category; all zero for contracts with no positive time."""
    pos = {c: F.greatest(F.col(c), F.lit(0)).cast("double") for c in taxonomy.columns}
    total = sum(pos.values(), F.lit(0.0))
    return fact.select(
        "contract",
        *[F.when(total > 0, pos[c] / total).otherwise(F.lit(0.0)).alias(f"{c}_share") for c in taxonomy.columns],
    )


def taste_segments(fact: DataFrame, k: int = 5, seed: int = 7, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Assign each contract a segment; the segment's label names its centre's leading category.

    Training is Spark ML's distributed k-means (k-means|| start), so the data
    never leaves the executors; only the k centres reach the driver. K-means
    passes over its input once per iteration, so the per-contract features are
    materialised first (a reliable checkpoint) instead of recomputing the
    profile from the raw log on every pass.
    """
    shares = time_shares(fact, taxonomy)
    share_cols = [f"{c}_share" for c in taxonomy.columns]
    features = checkpointed(VectorAssembler(inputCols=share_cols, outputCol="features").transform(shares))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=20).fit(features)
    centres = model.clusterCenters()
    labels = {i: taxonomy.labels[int(max(range(len(c)), key=lambda j: c[j]))] if max(c) > 0 else taxonomy.no_watch_label for i, c in enumerate(centres)}
    label_map = F.create_map(*[x for i, lab in labels.items() for x in (F.lit(i), F.lit(lab))])
    return model.transform(features).select(
        "contract",
        F.col("segment").cast("int").alias("segment"),
        F.element_at(label_map, F.col("segment")).alias("segment_label"),
        *share_cols,
    )
