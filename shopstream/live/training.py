"""The training job on a stream: every micro-batch is one training batch.

Each micro-batch is gated, turned into session features, and then fitted
(cold start) or stepped once, and the new version is appended to the model
table with the stream id and micro-batch id. On a restart, Spark replays the
micro-batch that was not committed; the trainer finds its (stream id, batch
id) already in the model table and skips it, so no update is lost or applied
twice. The stream id belongs to the checkpoint: a new checkpoint folder
needs a new stream id, since its micro-batch ids restart at 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timeutil import MICROS_PER_HOUR, bucket_index
from shopstream.operators.decode import decode_events, with_batch_id
from shopstream.operators.learning import Model
from shopstream.operators.trainer import ModelTable, TrainerSettings, train_batches
from shopstream.live.common import batch_dir, read_batches, start_foreach
from shopstream.live.topic import micro_batch_log


def start_training(records: DataFrame, table: ModelTable, stream_id: str, checkpoint: str,
                   work_root: str, log_root: str | None = None,
                   settings: TrainerSettings | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Train on every micro-batch of a topic stream; publish to ``table``.

    The trainer reads the model table at each micro-batch, so a reset
    written by another process forces a cold start on the next batch.
    ``log_root`` receives the per-micro-batch gate log.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if log_root:
                micro_batch_log(batch, batch_id).coalesce(1).write.mode("overwrite") \
                    .parquet(batch_dir(log_root, batch_id))
            events = decode_events(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            train_batches(events, table, start=None, stream_id=stream_id, settings=settings,
                          work_dir=batch_dir(work_root, batch_id))
        finally:
            batch.unpersist()

    return start_foreach(records, step, checkpoint, trigger)


STAGED_COLUMNS = ["batch_id", "event_time", "session_id", "action", "partition", "broker_time"]
STAGED_SCHEMA = ("event_time timestamp, session_id string, action string, partition int, "
                 "broker_time timestamp, batch_id bigint, epoch bigint")


def start_hourly_training(records: DataFrame, table: ModelTable, stream_id: str, checkpoint: str,
                          work_root: str, origin_micros: int, partitions: Sequence[int],
                          length_micros: int = MICROS_PER_HOUR,
                          start: Model | None = None, settings: TrainerSettings | None = None,
                          trigger: dict | None = None, stop_after: int | None = None) -> StreamingQuery:
    """Train on fixed-length batches of broker time (hours by default)
    while the topic streams in, however the micro-batches fall.

    Each micro-batch stages its decoded events in folders of their training
    batches, so training reads the folders of its batches only, and records the newest broker time seen
    per topic partition. ``partitions`` lists all partitions of the topic.
    Broker times rise with offsets inside a partition, so a batch is complete
    once every listed partition has passed its end; complete batches are
    trained, in order, with the table trainer, which skips batches already
    published for ``stream_id``. A partition without new records holds training
    back, since nothing tells an idle partition from a slow one: a record in it
    or :func:`finish_hourly_training` lets training go on. Events that still
    arrive for a closed batch (from a partition that was not listed) are kept
    apart; :func:`late_events` returns them.

    ``stop_after`` leaves the rest of a micro-batch's training to the next run
    after that many chunks of versions. The stream position lives in ``checkpoint``; a replayed micro-batch rewrites
    the same staged folder and publishes nothing twice.
    """
    def closed_before(spark: SparkSession, micro_id: int) -> int | None:
        """The first batch still open after a micro-batch; None while a partition is missing."""
        rows = read_batches(spark, f"{work_root}/progress/epoch={micro_id}", "partition int, newest timestamp") \
            .select("partition", bucket_index(F.col("newest"), length_micros, origin_micros)).collect()
        reached = dict(map(tuple, rows))
        return min(reached[p] for p in partitions) if reached.keys() >= set(partitions) else None

    def step(batch: DataFrame, micro_id: int) -> None:
        spark = batch.sparkSession
        before = closed_before(spark, micro_id - 1)
        decoded = with_batch_id(decode_events(batch), "broker_time", origin_micros, length_micros)
        late = F.lit(False) if before is None else F.col("batch_id") < before
        # a replayed micro-batch replaces its own folders and no others
        decoded.select(*STAGED_COLUMNS, F.lit(micro_id).alias("epoch"), F.when(late, "late").otherwise("staged").alias("part")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("part", "batch_id", "epoch").parquet(f"{work_root}/events")
        newest = decoded.select("partition", F.col("broker_time").alias("newest"))
        if micro_id > 0:
            newest = newest.unionByName(read_batches(spark, f"{work_root}/progress/epoch={micro_id - 1}",
                                                     "partition int, newest timestamp"))
        newest.groupBy("partition").agg(F.max("newest").alias("newest")).coalesce(1) \
            .write.mode("overwrite").parquet(f"{work_root}/progress/epoch={micro_id}")
        closed = closed_before(spark, micro_id)
        if closed is not None and closed != before:
            newest = table.newest_batch(stream_id)  # an earlier run may have stopped before the last closed batch
            first = before if before is None or newest is None else min(before, newest + 1)
            _train_closed(spark, table, stream_id, work_root, None if first is None else range(first, closed),
                          closed, start, settings, micro_id, stop_after)

    return start_foreach(records, step, checkpoint, trigger)


def late_events(spark: SparkSession, work_root: str) -> DataFrame:
    """Events that arrived for a training batch after it had closed."""
    return read_batches(spark, f"{work_root}/events/part=late", STAGED_SCHEMA).drop("epoch")


def _train_closed(spark: SparkSession, table: ModelTable, stream_id: str, work_root: str, batches: range | None,
                  before: int | None, start: Model | None, settings: TrainerSettings | None, tag,
                  stop_after: int | None = None) -> None:
    """Train ``batches`` from their own folders, or all that are staged ``before`` a batch (None: all)."""
    staged = f"{work_root}/events/part=staged"
    if batches is None:
        events = read_batches(spark, staged, STAGED_SCHEMA)
        events = events if before is None else events.where(F.col("batch_id") < before)
    else:
        events = reduce(DataFrame.unionByName, [
            read_batches(spark, f"{staged}/batch_id={b}", STAGED_SCHEMA).withColumn("batch_id", F.lit(b).cast("bigint"))
            for b in batches])
    train_batches(events.drop("epoch"), table, start=start, stream_id=stream_id, settings=settings,
                  work_dir=f"{work_root}/train-{tag}", stop_after=stop_after)


def finish_hourly_training(spark, table: ModelTable, stream_id: str, work_root: str,
                           start: Model | None = None, settings: TrainerSettings | None = None) -> None:
    """Train every staged batch not yet published: the end of a replay."""
    _train_closed(spark, table, stream_id, work_root, None, None, start, settings, "final")
