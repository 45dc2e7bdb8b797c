"""Session features, user activity, batch statistics and the batch gate.

All aggregates here are decomposable (counts, min, max), so Spark combines
them map-side before the shuffle: a single hot session or user costs one
partial row per task and window, not one task holding all its events.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeutil import later, truncate

WINDOW = "5 minutes"
WINDOW_SECONDS = 300
FEATURE_NAMES = ["clicks_in_session", "time_on_page"]


def window_micros(window: str | int) -> int:
    """Length of a tumbling window given in seconds or as '<n> <unit>'."""
    if isinstance(window, int):
        return window * 1_000_000
    n, unit = window.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.lower().rstrip("s")]
    return int(n) * seconds * 1_000_000


def _window_start(window: str | int) -> Column:
    """Epoch-aligned start of the half-open tumbling window holding the
    event time (null when the event time is null)."""
    return truncate(F.col("event_time"), window_micros(window))


def _timed_groups(grouped, aggs: list[Column], window: str | int) -> DataFrame:
    """Aggregate, then drop the group of events without a window (no event
    time, or one whose window starts before the first timestamp).

    The drop is a filter on an aggregate, which Catalyst cannot push below
    the aggregation into the decoding projection; a filter on event_time
    itself would be pushed down and make every record parse its JSON twice.
    """
    return grouped.agg(*aggs, F.count(_window_start(window)).alias("_timed")) \
        .where(F.col("_timed") > 0).drop("_timed")


def session_features(events: DataFrame, window: str | int = WINDOW,
                     keys: Sequence[str] = ()) -> DataFrame:
    """One row per (window, session_id) -- per extra ``keys`` too -- with
    ``clicks_in_session`` (exact 'click' events, may be 0), ``time_on_page``
    (last minus first event second, any action) and ``label`` (1 when any
    event is exactly 'purchase'). Events without an event time are dropped;
    a null session id is one group of its own."""
    secs = F.unix_seconds(F.col("event_time"))
    length = window_micros(window)
    grouped = events.groupBy(*keys, _window_start(window).alias("window_start"), "session_id")
    return (_timed_groups(grouped, [
                F.count_if(F.col("action") == "click").alias("clicks_in_session"),
                (F.max(secs) - F.min(secs)).alias("time_on_page"),
                (F.count_if(F.col("action") == "purchase") > 0).cast("int").alias("label")], window)
            .select(*keys, "window_start",
                    later(F.col("window_start"), length).alias("window_end"),
                    "session_id", "clicks_in_session", "time_on_page", "label"))


def window_pieces(events: DataFrame, window: str | int = WINDOW) -> DataFrame:
    """What some of the events say about their (window, session_id): mergeable
    parts of ``session_features``, and ``newest``, the latest event time that
    is not ahead of its arrival."""
    secs, length = F.unix_seconds(F.col("event_time")), window_micros(window)
    grouped = events.groupBy(_window_start(window).alias("window_start"), "session_id")
    return _timed_groups(grouped, [
        F.count_if(F.col("action") == "click").alias("clicks_in_session"),
        F.min(secs).alias("first_second"), F.max(secs).alias("last_second"),
        (F.count_if(F.col("action") == "purchase") > 0).cast("int").alias("label"),
        F.max(F.least("event_time", "broker_time")).alias("newest")], window) \
        .select("window_start", later(F.col("window_start"), length).alias("window_end"), "session_id",
                "clicks_in_session", "first_second", "last_second", "label", "newest")


def merged_pieces(pieces: Sequence[DataFrame]) -> DataFrame:
    """One piece for each (window, session_id) from tables of pieces."""
    return reduce(DataFrame.unionByName, pieces).groupBy("window_start", "window_end", "session_id").agg(
        F.sum("clicks_in_session").alias("clicks_in_session"), F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"), F.max("label").alias("label"), F.max("newest").alias("newest"))


def features_of_pieces(pieces: DataFrame) -> DataFrame:
    """The ``session_features`` of merged pieces."""
    return pieces.select("window_start", "window_end", "session_id", "clicks_in_session",
                         (F.col("last_second") - F.col("first_second")).alias("time_on_page"), "label")


def gated_session_features(events: DataFrame, window: str | int = WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """``session_features`` with what the gate needs, from one pass over the events.

    Adds ``n_events`` (every record), ``n_purchase`` and ``n_other`` (events of
    either class) and keeps the groups without a window, marked by ``timed``
    false: their events count for the gate but are no feature rows.
    """
    secs, action = F.unix_seconds(F.col("event_time")), F.col("action")
    return events.groupBy(*keys, _window_start(window).alias("window_start"), "session_id").agg(
        F.count_if(action == "click").alias("clicks_in_session"),
        (F.max(secs) - F.min(secs)).alias("time_on_page"),
        (F.count_if(action == "purchase") > 0).cast("int").alias("label"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(action == "purchase").alias("n_purchase"),
        F.count_if(action.isNotNull() & (action != "purchase")).alias("n_other"),
        (F.count(_window_start(window)) > 0).alias("timed"))


def user_activity_features(events: DataFrame, window: str | int = WINDOW) -> DataFrame:
    """Per (window, user_id): events of any action and the mean gap between
    them (span / (events - 1), null for a single event)."""
    secs = F.unix_seconds(F.col("event_time"))
    length = window_micros(window)
    grouped = events.groupBy(_window_start(window).alias("window_start"), "user_id")
    return (_timed_groups(grouped, [F.count("event_time").alias("event_count"),
                                    (F.max(secs) - F.min(secs)).alias("_span")], window)
            .select("window_start",
                    later(F.col("window_start"), length).alias("window_end"),
                    "user_id", "event_count",
                    F.try_divide(F.col("_span").cast("double"), F.col("event_count") - 1)
                    .alias("mean_gap_seconds")))


def window_conversion_summary(features: DataFrame) -> DataFrame:
    """Per window: active sessions, converted sessions, clicks, conversion rate."""
    return (features.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.count_if(F.col("label") == 1).alias("n_converted"),
                 F.sum("clicks_in_session").cast("bigint").alias("total_clicks"))
            .withColumn("conversion_rate", F.col("n_converted") / F.col("n_sessions")))


def batch_stats(events: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch: every record, purchases, and other non-null actions.

    ``n_events`` counts malformed and repeated records too; a null action is
    in neither class.
    """
    return (events.groupBy(batch_col)
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("action") == "purchase").alias("n_purchase"),
                 F.count_if(F.col("action").isNotNull() & (F.col("action") != "purchase"))
                 .alias("n_other")))


def gate_status(n_purchase, n_other):
    """'train' when a batch holds both classes of event, else 'one_class'."""
    return F.when((n_purchase > 0) & (n_other > 0), F.lit("train")).otherwise(F.lit("one_class"))


def gated_batches(groups: DataFrame) -> DataFrame:
    """The batches that pass the gate, with ``n_events``, from ``gated_session_features`` by ``batch_id``."""
    return groups.groupBy("batch_id") \
        .agg(F.sum("n_events").alias("n_events"), gate_status(F.sum("n_purchase"), F.sum("n_other")).alias("status")) \
        .where("status = 'train'").drop("status")


def batch_log(events: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Batch statistics with the gate's verdict and a running count of
    trained batches.

    The running count is a window over the per-batch rows: one row per batch,
    so its single ordered partition holds a few thousand rows per year of
    hourly batches whatever the event volume.
    """
    stats = batch_stats(events, batch_col).withColumn(
        "status", gate_status(F.col("n_purchase"), F.col("n_other")))
    running = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stats.withColumn(
        "trained_batches",
        F.sum(F.when(F.col("status") == "train", 1).otherwise(0)).over(running).cast("bigint"))
