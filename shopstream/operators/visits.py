"""Visits: a user's events, parted by pauses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeutil import MICROS_PER_HOUR, bucket_index
from shopstream.operators.decode import decode_events

PAUSE_MINUTES = 30


def first_copies(records: DataFrame) -> DataFrame:
    """Each record value once, at its first place by partition, then offset."""
    first = F.min(F.struct("partition", "offset", "timestamp", "value")).alias("first")
    return records.groupBy(F.sha2("value", 256)).agg(first).select("first.*")


def numbered_parts(rows: DataFrame, by: list[str], order: list[str], start: Column, end: str, pause_micros: int) -> DataFrame:
    """Add ``part``, which rises wherever a row of the group begins more than the pause after the row before."""
    group = Window.partitionBy(*by).orderBy(*order)
    gap = F.unix_micros(start) - F.unix_micros(F.lag(end).over(group))
    return rows.withColumn("begins", F.coalesce((gap > pause_micros).cast("int"), F.lit(0))) \
        .withColumn("part", F.sum("begins").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def user_visits(records: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit from broker records.

    A visit ends where the user pauses for more than ``pause_minutes``. Records
    sent more than once count once; events without a user or a time are left out.
    Events are first joined into pieces of visits within each user and hour, then
    the pieces of a user are joined, so a user with a tenth of all events is spread
    over many tasks.
    """
    pause = pause_minutes * 60 * 1_000_000
    order = ["event_time", "partition", "offset"]
    events = decode_events(first_copies(records)).withColumn("hour", bucket_index(F.col("event_time"), MICROS_PER_HOUR))
    bought = F.col("action") == "purchase"
    pieces = numbered_parts(events, ["user_id", "hour"], order, F.col("event_time"), "event_time", pause) \
        .groupBy("user_id", "hour", "part").agg(
            F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"),
            F.min(F.struct(*order, "url")).alias("first"), F.count(F.lit(1)).alias("n_events"),
            F.count_if(bought).alias("n_purchases"),
            F.sum(F.when(bought, F.coalesce("amount", F.lit(0.0))).otherwise(0.0)).alias("revenue"),
            # a filter on the events would repeat the parser; this one follows the aggregate
            (F.count("user_id") * F.count("event_time")).alias("known")) \
        .where("known > 0").drop("hour", "part", "known")
    return numbered_parts(pieces, ["user_id"], ["visit_start"], F.col("visit_start"), "visit_end", pause) \
        .groupBy("user_id", "part").agg(
            F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
            F.sum("n_events").alias("n_events"), F.min("first").alias("first"),
            F.sum("n_purchases").alias("n_purchases"), F.sum("revenue").alias("revenue")) \
        .select("user_id", "visit_start", "visit_end", "n_events", F.col("first.url").alias("landing_url"),
                "n_purchases", "revenue")
