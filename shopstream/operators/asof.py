"""As-of lookups keyed by an id, split by time so a hot key cannot pin one task.

``asof_join`` gives every left row the last right value whose order key is
at or before (or strictly before) the left row's, within the same key. A
plain window partitioned by the key would put all rows of a hot key -- a
third of the data in the worst case -- into one task. Instead:

1. rows are cut into (key, time bucket) groups;
2. per (key, bucket) the last right value is found with a partial
   aggregate (``max_by``), and a window over those small per-bucket rows
   carries the last value forward into every later bucket of the key;
3. left and right rows of one (key, bucket) are ordered together, starting
   with the carried-in value, and ``last(ignorenulls)`` picks the answer.

Only step 3 moves the full rows, and it is a single shuffle on
(key, bucket) -- the cost of one sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeutil import MICROS_PER_HOUR, bucket_index


def bucketed_right(right: DataFrame, by: Sequence[str], right_time: str, right_order: Column,
                   right_value: Column, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Right rows in the form the as-of join works on: key columns, time
    bucket ``_b``, order ``_o`` and value ``_v``."""
    return right.select(*[F.col(c) for c in by], bucket_index(F.col(right_time), bucket_micros).alias("_b"),
                        right_order.alias("_o"), right_value.alias("_v"))


def bucket_summaries(rb: DataFrame, by: Sequence[str]) -> DataFrame:
    """The last right value of every (key, bucket), with its order: a
    partial aggregate, and a compact stand-in for the right side's history."""
    return rb.groupBy(*by, "_b").agg(F.max_by(F.struct("_o", "_v"), "_o").alias("_last")) \
        .select(*by, "_b", "_last._o", "_last._v")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str],
              left_time: str, right_time: str,
              left_order: Column, right_order: Column, right_value: Column,
              value_name: str = "asof", bucket_micros: int = MICROS_PER_HOUR,
              summaries: DataFrame | None = None, right_bucketed: bool = False) -> DataFrame:
    """All ``left`` columns plus ``value_name``: the ``right_value`` of the
    right row with the greatest order key not above the left row's.

    ``left_order`` and ``right_order`` are structs of the same type that
    order rows of both sides together; the first field must be the time
    column. Put a kind marker after the time to decide whether a right row
    at the same time counts (sort it before the left rows) or not.

    ``summaries`` (from :func:`bucket_summaries`, possibly several rows per
    bucket) replaces the scan of the whole right history for the carried
    values; ``right`` then only needs the rows of the buckets the left side
    touches. With ``right_bucketed`` the right side is already in the form
    returned by :func:`bucketed_right`.
    """
    by = list(by)
    left_cols = left.columns
    lb = left.select(*[F.col(c) for c in by], bucket_index(F.col(left_time), bucket_micros).alias("_b"),
                     left_order.alias("_o"), F.struct(*[F.col(c) for c in left_cols]).alias("_p"))
    rb = right if right_bucketed else bucketed_right(right, by, right_time, right_order, right_value,
                                                     bucket_micros)
    value_type = rb.schema["_v"].dataType
    payload_type = lb.schema["_p"].dataType
    order_type = lb.schema["_o"].dataType

    # 2. last right value per (key, bucket), carried forward over buckets.
    per_bucket = (rb if summaries is None else summaries) \
        .groupBy(*by, "_b").agg(F.max_by("_v", "_o").alias("_v"))
    marks = lb.select(*by, "_b").distinct()
    carry_w = (Window.partitionBy(*by).orderBy("_b", "_t")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (marks.select(*by, "_b", F.lit(0).alias("_t"), F.lit(None).cast(value_type).alias("_v"))
               .unionByName(per_bucket.select(*by, "_b", F.lit(1).alias("_t"), "_v"))
               .withColumn("_c", F.last("_v", ignorenulls=True).over(carry_w))
               .where(F.col("_t") == 0)
               .select(*by, "_b", F.lit(0).alias("_k"), F.lit(None).cast(order_type).alias("_o"),
                       F.col("_c").alias("_v"), F.lit(None).cast(payload_type).alias("_p")))

    # 3. one ordered pass per (key, bucket).
    rows = (carried
            .unionByName(rb.select(*by, "_b", F.lit(1).alias("_k"), "_o", "_v",
                                   F.lit(None).cast(payload_type).alias("_p")))
            .unionByName(lb.select(*by, "_b", F.lit(1).alias("_k"), "_o",
                                   F.lit(None).cast(value_type).alias("_v"), "_p")))
    w = (Window.partitionBy(*by, "_b").orderBy("_k", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn(value_name, F.last("_v", ignorenulls=True).over(w))
            .where(F.col("_p").isNotNull())
            .select(*[F.col(f"_p.{c}").alias(c) for c in left_cols], value_name))


def previous_in_key(df: DataFrame, by: Sequence[str], time_col: str, tiebreak_col: str,
                    value: Column, value_name: str = "previous",
                    bucket_micros: int = MICROS_PER_HOUR, counts: Column | None = None) -> DataFrame:
    """``df`` plus the ``value`` of the previous row of the same key in
    (time, tiebreak) order -- a lag that stays balanced for hot keys.
    With ``counts``, only rows where it is true can be a previous row."""
    left_order = F.struct(F.col(time_col).alias("t"), F.col(tiebreak_col).alias("i"), F.lit(0).alias("k"))
    right_order = F.struct(F.col(time_col).alias("t"), F.col(tiebreak_col).alias("i"), F.lit(1).alias("k"))
    if counts is not None:
        right_order, value = F.when(counts, right_order), F.when(counts, value)
    return asof_join(df, df, by, time_col, time_col, left_order, right_order, value,
                     value_name, bucket_micros)
