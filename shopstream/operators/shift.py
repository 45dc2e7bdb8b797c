"""How the model's features are distributed each hour, and how far that is from the hours before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_BATCHES = 24
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def value_counts(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows per batch, feature and value.

    The features are whole numbers that repeat a lot, so the counts are small however
    many rows there are. They add up over any span of batches.
    """
    listed = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
                                 for name in names])).alias("pair")
    return features.select("batch_id", listed).groupBy("batch_id", "pair.feature", "pair.value") \
        .agg(F.count(F.lit(1)).alias("n"))


def feature_shift(counts: DataFrame, history: int = HISTORY_BATCHES) -> DataFrame:
    """Quantiles of each batch and feature, and the largest difference between its
    cumulative distribution and that of the ``history`` batch ids before it.

    ``counts`` comes from :func:`value_counts`; events are not read again.
    """
    before = counts.select(F.explode(F.sequence(F.col("batch_id") + 1, F.col("batch_id") + history)).alias("batch_id"),
                           "feature", "value", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("past"))
    both = counts.withColumn("past", F.lit(0).cast("bigint")).unionByName(before) \
        .groupBy("batch_id", "feature", "value").agg(F.sum("n").alias("n"), F.sum("past").alias("past"))
    group = Window.partitionBy("batch_id", "feature")
    up_to = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = both.select("batch_id", "feature", "value", "n", F.sum("n").over(up_to).alias("below"), F.sum("n").over(group).alias("n_rows"),
                       F.sum("past").over(up_to).alias("past_below"), F.sum("past").over(group).alias("history_rows"))
    reached = lambda q: F.min(F.when((F.col("n") > 0) & (F.col("below") >= q * F.col("n_rows")), F.col("value")))
    apart = F.abs(F.col("below") / F.col("n_rows") - F.try_divide("past_below", "history_rows"))
    return sums.where("n_rows > 0").groupBy("batch_id", "feature", "n_rows", "history_rows") \
        .agg(*[reached(q).alias(name) for name, q in QUANTILES.items()], F.max(apart).alias("shift")) \
        .select("batch_id", "feature", "n_rows", *QUANTILES, "history_rows", "shift")
