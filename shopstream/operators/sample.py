"""Capped, reproducible uniform samples of feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.sampling import md5_key

SAMPLE_CAP = 5000


def feature_sample_key(*prefix: Column) -> Column:
    """MD5 of '<prefix>|...|<window_start epoch seconds>|<session_id>'."""
    return md5_key(*prefix, F.unix_seconds(F.col("window_start")), F.col("session_id"))


def sample_rows(features: DataFrame, n: int | None = SAMPLE_CAP,
                key: Column | None = None) -> DataFrame:
    """The ``n`` rows with the smallest sample keys (ties: session_id, nulls
    first); all rows when there are fewer. Plans as a map-side top-k
    (TakeOrderedAndProject), so no task holds more than ``n`` rows per input
    partition."""
    key = feature_sample_key() if key is None else key
    ordered = features.withColumn("_key", key).orderBy(
        F.col("_key").asc(), F.col("session_id").asc_nulls_first())
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.drop("_key")


def sample_per_group(features: DataFrame, group_cols: Sequence[str], key: Column,
                     n: int = SAMPLE_CAP, spread: int = 16) -> DataFrame:
    """Only the ``n`` smallest-key rows of every group (ties: session_id,
    nulls first).

    A window ranked over a whole group would hold a heavy group -- one busy
    hour can carry a third of the rows -- in a single task. The key is a
    uniform hash, so the rows are first ranked within ``spread`` slices of
    each group (taken from the key's leading hex digits) and cut to ``n``
    per slice; the final rank per group then sees at most ``spread * n``
    rows, however large the group is. With
    ``spark.sql.optimizer.windowGroupLimitThreshold`` above ``n`` Spark also
    cuts each slice map-side before the shuffle.
    """
    order = [F.col("_key").asc(), F.col("session_id").asc_nulls_first()]
    keyed = features.withColumn("_key", key).withColumn(
        "_slice", F.pmod(F.conv(F.substring("_key", 1, 2), 16, 10).cast("int"), F.lit(spread)))
    per_slice = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    per_group = Window.partitionBy(*group_cols).orderBy(*order)
    return (keyed.withColumn("_rank", F.row_number().over(per_slice)).where(F.col("_rank") <= n)
            .withColumn("_rank", F.row_number().over(per_group)).where(F.col("_rank") <= n)
            .drop("_rank", "_key", "_slice"))
