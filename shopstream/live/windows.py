"""Session features of whole windows while the topic streams in.

A window is returned once, when event time has passed its end by the delay. Spark's
own watermark follows the newest event time, so one event stamped too far ahead would
close every window before it. Here the clock is the newest event time that is not
ahead of its arrival, and events stamped ahead wait for their window like all others.

Each micro-batch groups its events, adds what earlier ones left of the same windows,
and writes windows that close apart from those that stay open. It reads the open
windows of the micro-batch before it and nothing older. Windows that begin days after
the clock are set aside by day until the clock gets there, so a wrong clock at the
sender does not make later micro-batches heavier; those over a year ahead only come out
when the stream is finished. A replayed micro-batch writes the same folders again.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timeutil import MICROS_PER_DAY, bucket_index
from shopstream.live.common import batch_dir, read_batches, start_foreach
from shopstream.operators.decode import decode_events
from shopstream.operators.features import WINDOW, features_of_pieces, merged_pieces, window_pieces

PIECES_SCHEMA = ("window_start timestamp, window_end timestamp, session_id string, clicks_in_session bigint, "
                 "first_second bigint, last_second bigint, label int, newest timestamp")

# Days after the clock from which windows are set aside, and beyond which they share one folder.
NEAR_DAYS, FAR_DAYS = 1, 366
NEVER = 2**31


def _clock(spark: SparkSession, root: str, batch_id: int) -> datetime | None:
    """The newest event time up to a micro-batch."""
    rows = read_batches(spark, batch_dir(f"{root}/clock", batch_id), "newest timestamp").collect()
    return rows[0].newest if rows else None


def _day(time: datetime) -> int:
    return int(time.timestamp()) * 1_000_000 // MICROS_PER_DAY


def start_window_features(records: DataFrame, root: str, checkpoint: str, delay: timedelta = timedelta(minutes=10),
                          window: str = WINDOW, trigger: dict | None = None) -> StreamingQuery:
    """Write the features of every window once, ``delay`` after its end.

    Events that arrive after their window has closed are grouped in ``<root>/late``;
    a longer delay waits for them. :func:`read_window_features` returns the windows,
    :func:`finish_window_features` closes those still open at the end of a replay.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        window_pieces(decode_events(batch), window).write.mode("overwrite").parquet(batch_dir(f"{root}/pieces", batch_id))
        pieces = read_batches(spark, batch_dir(f"{root}/pieces", batch_id), PIECES_SCHEMA)
        before = _clock(spark, root, batch_id - 1)
        now = max((t for t in (before, pieces.agg(F.max("newest")).first()[0]) if t), default=None)
        if now is None:  # no event has had a time yet, so there are no windows
            return
        spark.createDataFrame([(now,)], "newest timestamp").coalesce(1).write.mode("overwrite") \
            .parquet(batch_dir(f"{root}/clock", batch_id))
        late = F.lit(False) if before is None else F.coalesce(F.col("window_end") <= F.lit(before - delay), F.lit(False))
        pieces.where(late).write.mode("overwrite").parquet(batch_dir(f"{root}/late", batch_id))
        waiting = [pieces.where(~late), read_batches(spark, f"{batch_dir(f'{root}/windows', batch_id - 1)}/part=open",
                                                     PIECES_SCHEMA)]
        if before is not None:
            waiting += [read_batches(spark, f"{root}/ahead/day={day}", PIECES_SCHEMA)
                        for day in range(_day(before) + NEAR_DAYS + 1, _day(now) + NEAR_DAYS + 1)]
        day = bucket_index(F.col("window_start"), MICROS_PER_DAY)
        part = F.when(F.col("window_end") <= F.lit(now - delay), "closed") \
            .when(day > _day(now) + NEAR_DAYS, "ahead").otherwise("open")
        merged_pieces(waiting).withColumn("part", part).write.mode("overwrite").partitionBy("part") \
            .parquet(batch_dir(f"{root}/windows", batch_id))
        ahead = read_batches(spark, f"{batch_dir(f'{root}/windows', batch_id)}/part=ahead", PIECES_SCHEMA)
        ahead.withColumn("day", F.when(day > _day(now) + FAR_DAYS, NEVER).otherwise(day).cast("bigint")) \
            .withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day", "batch").parquet(f"{root}/ahead")

    return start_foreach(records, step, checkpoint, trigger)


def finish_window_features(spark: SparkSession, root: str, last_batch_id: int) -> None:
    """Close every window that is still open after ``last_batch_id``, as no more events will come."""
    now = _clock(spark, root, last_batch_id)
    if now is None:
        return
    ahead = read_batches(spark, f"{root}/ahead", f"{PIECES_SCHEMA}, day bigint")
    waiting = [read_batches(spark, f"{batch_dir(f'{root}/windows', last_batch_id)}/part=open", PIECES_SCHEMA),
               ahead.where(F.col("day") > _day(now) + NEAR_DAYS).drop("day")]
    merged_pieces(waiting).withColumn("part", F.lit("closed")).write.mode("overwrite").partitionBy("part") \
        .parquet(batch_dir(f"{root}/windows", last_batch_id + 1))


def read_window_features(spark: SparkSession, root: str) -> DataFrame:
    """The features of all windows that have closed."""
    return features_of_pieces(read_batches(spark, f"{root}/windows", f"{PIECES_SCHEMA}, part string")
                              .where("part = 'closed'"))
