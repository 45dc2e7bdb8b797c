"""Answering prediction requests as they stream in.

Requests and model writes arrive on two streams. A request may only be
answered once every write at or before its request time has arrived; the
write log is delivered in ``written_at`` order, so the newest write time
seen so far is a watermark for the writes. Each micro-batch:

1. decodes its writes into state events, stores them partitioned by hour
   under ``<out>/writes`` and appends the last state of every (key, hour)
   to ``<out>/summaries``;
2. advances the write watermark (kept as a one-row table per micro-batch);
3. answers the requests -- new ones plus those held back earlier -- whose
   request time lies before the watermark, and holds back the rest in
   ``<out>/pending``. The as-of join reads the stored events of only the
   hours those requests fall in, and carries older state in from the
   summaries, so its cost follows the requests and the number of
   (key, hour) pairs, not the length of the write history.

Every output lands in the micro-batch's own folder in overwrite mode, and a
micro-batch reads only what earlier micro-batches committed, so a replay
after a restart reproduces the same rows: each request is answered once.
``drain`` answers whatever is still held back once the write log is known to
be complete (the end of a replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timeutil import MICROS_PER_HOUR, bucket_index
from shopstream.operators.asof import bucket_summaries, bucketed_right
from shopstream.operators.models import decode_snapshots, state_events
from shopstream.operators.scoring import answer_checked_requests, check_prediction_inputs, write_order
from shopstream.sources.tables import PREDICTION_SCHEMA
from shopstream.live.common import batch_dir, read_batches, start_foreach

STATE_STRUCT = ("struct<exists:boolean,as_of_write_id:bigint,weights:array<double>,intercept:double,"
                "update_count:bigint,last_batch_size:bigint,last_accuracy:double,stream_id:string,"
                "batch_id:bigint>")
ORDER_STRUCT = "struct<t:timestamp,k:int,i:bigint>"
EVENT_SCHEMA = f"model_key string, _o {ORDER_STRUCT}, _v {STATE_STRUCT}, _b bigint, epoch bigint"
SUMMARY_SCHEMA = f"model_key string, _b bigint, _o {ORDER_STRUCT}, _v {STATE_STRUCT}, epoch bigint"

ANSWER_SCHEMA = ("request_id bigint, model_key string, clicks_in_session bigint, time_on_page bigint, "
                 "input_valid boolean, model_ready boolean, purchase_probability double, "
                 "as_of_write_id bigint, requested_at timestamp")


def tagged_union(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Both streams as one, each row tagged with its kind."""
    r = requests.select(F.lit("request").alias("kind"), F.struct(*REQUEST_FIELDS).alias("request"),
                        F.lit(None).cast(WRITE_STRUCT).alias("write"))
    w = writes.select(F.lit("write").alias("kind"), F.lit(None).cast(REQUEST_STRUCT).alias("request"),
                      F.struct(*WRITE_FIELDS).alias("write"))
    return r.unionByName(w)


REQUEST_FIELDS = ["request_id", "requested_at", "model_key", "query"]
REQUEST_STRUCT = "struct<request_id:bigint,requested_at:timestamp,model_key:string,query:string>"
WRITE_FIELDS = ["write_id", "written_at", "model_key", "op", "blob"]
WRITE_STRUCT = "struct<write_id:bigint,written_at:timestamp,model_key:string,op:string,blob:string>"


def _answer(spark: SparkSession, out_root: str, batch_id: int, requests: DataFrame,
            cutoff) -> None:
    ready = requests if cutoff is None else requests.where(F.col("requested_at") < F.lit(cutoff))
    checked = check_prediction_inputs(ready).persist()
    try:
        hours = [r[0] for r in checked.select(bucket_index(F.col("requested_at"), MICROS_PER_HOUR))
                 .distinct().collect()]  # one value per hour the requests span
        events = read_batches(spark, f"{out_root}/writes", EVENT_SCHEMA).where(F.col("_b").isin(hours))
        summaries = read_batches(spark, f"{out_root}/summaries", SUMMARY_SCHEMA)
        answers = answer_checked_requests(checked, events.select("model_key", "_b", "_o", "_v"),
                                          summaries=summaries, events_bucketed=True)
        answers.write.mode("overwrite").parquet(batch_dir(f"{out_root}/answers", batch_id))
    finally:
        checked.unpersist()
    held = requests.limit(0) if cutoff is None else requests.where(F.col("requested_at") >= F.lit(cutoff))
    held.write.mode("overwrite").parquet(batch_dir(f"{out_root}/pending", batch_id))


def _log_writes(spark: SparkSession, out_root: str, batch_id: int, writes: DataFrame) -> None:
    events = bucketed_right(state_events(decode_snapshots(writes)), ["model_key"], "written_at",
                            write_order(), F.col("state"))
    events = events.persist()
    try:
        events.write.mode("overwrite").partitionBy("_b").parquet(f"{out_root}/writes/epoch={batch_id}")
        bucket_summaries(events, ["model_key"]).write.mode("overwrite") \
            .parquet(f"{out_root}/summaries/epoch={batch_id}")
    finally:
        events.unpersist()


def _watermark(spark: SparkSession, out_root: str, batch_id: int):
    if batch_id == 0:
        return None
    rows = read_batches(spark, batch_dir(f"{out_root}/progress", batch_id - 1),
                        "max_written_at timestamp").collect()
    return rows[0]["max_written_at"] if rows else None


def start_score_requests(requests: DataFrame, writes: DataFrame, out_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming answerer over a request stream and a write stream."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            new_writes = batch.where(F.col("kind") == "write").select("write.*")
            _log_writes(spark, out_root, batch_id, new_writes)
            previous = _watermark(spark, out_root, batch_id)
            seen = new_writes.agg(F.max("written_at")).first()[0]
            mark = max([t for t in (previous, seen) if t is not None], default=None)
            spark.createDataFrame([(mark,)], "max_written_at timestamp").coalesce(1) \
                .write.mode("overwrite").parquet(batch_dir(f"{out_root}/progress", batch_id))
            held = (read_batches(spark, batch_dir(f"{out_root}/pending", batch_id - 1), PREDICTION_SCHEMA)
                    if batch_id > 0 else spark.createDataFrame([], PREDICTION_SCHEMA))
            requests_now = batch.where(F.col("kind") == "request").select("request.*").unionByName(held)
            if mark is None:
                requests_now.write.mode("overwrite").parquet(batch_dir(f"{out_root}/pending", batch_id))
                spark.createDataFrame([], ANSWER_SCHEMA).write.mode("overwrite") \
                    .parquet(batch_dir(f"{out_root}/answers", batch_id))
            else:
                _answer(spark, out_root, batch_id, requests_now, mark)
        finally:
            batch.unpersist()

    return start_foreach(tagged_union(requests, writes), step, checkpoint, trigger)


def drain(spark: SparkSession, out_root: str, last_batch_id: int) -> None:
    """Answer every request still held back after ``last_batch_id`` using
    the whole write log, writing them as micro-batch ``last_batch_id + 1``."""
    held = read_batches(spark, batch_dir(f"{out_root}/pending", last_batch_id), PREDICTION_SCHEMA)
    _answer(spark, out_root, last_batch_id + 1, held, None)


def read_answers(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/answers", ANSWER_SCHEMA)
