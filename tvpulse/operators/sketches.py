"""Approximate answers with bounded memory: distinct counts, quantiles and heavy hitters.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
exact while a group is small, then at most ``2^lg_k`` four-bit registers per
group, merged map-side, so memory per group is fixed and never grows with the
rows. The relative standard error is about ``0.8 / sqrt(2^lg_k)``. Sketches
are mergeable, so they can also be stored and unioned later. Quantiles use
Spark's mergeable Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, keys: list[str], column: str, name: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group (0 when there are none).

    Values are prefixed before sketching: the sketch skips empty strings, and
    an empty id is a value of its own here.
    """
    value = F.concat(F.lit("v:"), F.col(column).cast("string"))
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0))
    return df.groupBy(*keys).agg(estimate.cast("double").alias(name))


def duration_quantiles(categorized: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of duration per category; each value is an observed duration.

    With ``accuracy`` A the rank error is at most N / A, here 0.1% of the rows.
    """
    q = F.percentile_approx("total_duration", [0.5, 0.9, 0.99], accuracy)
    return (
        categorized.where(F.col("total_duration").isNotNull())
        .groupBy("category")
        .agg(q.alias("q"))
        .select(
            "category",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def heavy_hitters(tagged: DataFrame, k: int = 100, group: str = "period", item: str = "keyword") -> DataFrame:
    """The k most frequent items per group, with their counts, in one scan.

    Counts are combined map-side before the shuffle; the per-group top-k runs
    as a rank-limited window, which Spark also applies per partition before
    exchanging, so only k candidates per partition and group move. Counts are
    exact, which satisfies any approximation bound.
    """
    counts = (
        tagged.where(F.col(item).isNotNull())
        .groupBy(group, item)
        .agg(F.count(F.lit(1)).cast("bigint").alias("searches_estimate"))
    )
    order = Window.partitionBy(group).orderBy(F.desc("searches_estimate"), F.asc(item))
    return counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")
