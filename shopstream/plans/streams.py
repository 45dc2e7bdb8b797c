"""Live jobs run over the logs of one folder until everything there is handled.

Each job streams the log's own files with a checkpoint, as the live job does,
and returns what it wrote. A log that is a folder of many files is taken
``FILES_PER_BATCH`` files at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros
from shopstream.live import ingest, model_state, serving, topic, training, windows
from shopstream.live.common import read_batches
from shopstream.operators.learning import Model
from shopstream.operators.models import decode_snapshots, latest_state
from shopstream.operators.scoring import model_from_state_row
from shopstream.operators.trainer import ModelTable, history
from shopstream.plans.serving import ANSWER_COLUMNS, busiest_key_state
from shopstream.plans.topic import BATCH_ORIGIN
from shopstream.plans.training import HISTORY_COLUMNS, ZERO_MODEL
from shopstream.session import new_run_dir
from shopstream.sources.tables import read_table, stream_table

FILES_PER_BATCH = 1000
ALL_THERE_IS = {"availableNow": True}


def _log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_table(spark, folder, name, max_files_per_trigger=FILES_PER_BATCH)


def decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """The topic decoded into an event table, each record once."""
    run = new_run_dir(spark, "live-decode")
    topic.start_decode(_log(spark, folder, "topic_messages"), f"{run}/events", f"{run}/checkpoint",
                       ALL_THERE_IS).awaitTermination()
    return spark.read.parquet(f"{run}/events")


def published_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests as published, each once; rejected ones are quarantined beside them."""
    run = new_run_dir(spark, "live-ingest")
    ingest.start_ingest(_log(spark, folder, "ingest_requests"), f"{run}/out", f"{run}/checkpoint",
                        trigger=ALL_THERE_IS).awaitTermination()
    return ingest.read_published(spark, f"{run}/out")


def current_models(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per model key, merged from the write log."""
    run = new_run_dir(spark, "live-models")
    model_state.start_model_state(_log(spark, folder, "model_snapshots"), f"{run}/current", f"{run}/checkpoint",
                                  ALL_THERE_IS).awaitTermination()
    return model_state.read_current(spark, f"{run}/current")


def prediction_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every prediction request answered with its key's model as of the request."""
    run = new_run_dir(spark, "live-answers")
    query = serving.start_score_requests(
        _log(spark, folder, "prediction_requests"), _log(spark, folder, "model_snapshots"),
        f"{run}/out", f"{run}/checkpoint", ALL_THERE_IS)
    query.awaitTermination()
    if query.lastProgress is not None:  # the write log has ended, so held requests can be answered
        serving.drain(spark, f"{run}/out", query.lastProgress["batchId"])
    return serving.read_answers(spark, f"{run}/out").select(*ANSWER_COLUMNS)


def closed_session_features(spark: SparkSession, folder: str) -> DataFrame:
    """Session features of every window, each returned once after event time has passed its end."""
    run = new_run_dir(spark, "live-features")
    query = windows.start_window_features(_log(spark, folder, "topic_messages"), f"{run}/features",
                                          f"{run}/checkpoint", trigger=ALL_THERE_IS)
    query.awaitTermination()
    if query.lastProgress is not None:  # the topic has ended, so windows still open are whole
        windows.finish_window_features(spark, f"{run}/features", query.lastProgress["batchId"])
    return windows.read_window_features(spark, f"{run}/features")


def scored_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session features of each micro-batch, scored with the busiest key's model at its newest record."""
    run = new_run_dir(spark, "live-scores")
    key, _ = busiest_key_state(spark, folder)
    writes = decode_snapshots(read_table(spark, folder, "model_snapshots")).where(F.col("model_key") == key)

    def current_model(as_of) -> Model | None:
        if as_of is None:
            return None
        return model_from_state_row(latest_state(writes.where(F.col("written_at") <= F.lit(as_of))).first())

    topic.start_score_sessions(_log(spark, folder, "topic_messages"), current_model, f"{run}/scored",
                               f"{run}/checkpoint", trigger=ALL_THERE_IS).awaitTermination()
    return spark.read.parquet(f"{run}/scored").drop("batch")


def micro_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the topic: events, class counts, gate verdict, trained so far."""
    run = new_run_dir(spark, "live-log")
    topic.start_batch_log(_log(spark, folder, "topic_messages"), f"{run}/log", f"{run}/checkpoint",
                          ALL_THERE_IS).awaitTermination()
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return read_batches(spark, f"{run}/log", topic.BATCH_LOG_SCHEMA) \
        .withColumn("trained_batches", F.sum((F.col("status") == "train").cast("bigint")).over(running))


def _train(spark: SparkSession, folder: str, length_micros: int, start: Model | None,
           stop_after: int | None = None) -> DataFrame:
    """Train on batches of ``length_micros``. With ``stop_after``, the first run stops
    after that many chunks of versions; the next one goes on from the model table."""
    run, stream_id = new_run_dir(spark, "live-train"), f"stream-{uuid.uuid4().hex[:8]}"
    table = ModelTable(spark, f"{run}/models")
    partitions = [row[0] for row in read_table(spark, folder, "topic_messages").select("partition").distinct().collect()]
    for limit in (None,) if stop_after is None else (stop_after, None):
        training.start_hourly_training(
            _log(spark, folder, "topic_messages"), table, stream_id, f"{run}/checkpoint", f"{run}/work",
            epoch_micros(BATCH_ORIGIN), partitions, length_micros, start, trigger=ALL_THERE_IS,
            stop_after=limit).awaitTermination()
    training.finish_hourly_training(spark, table, stream_id, f"{run}/work", start)
    return history(table, stream_id)


def trained_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of a trainer that starts without a model and learns from each day of the topic."""
    return _train(spark, folder, MICROS_PER_DAY, None)


def trained_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly trainer, stopped with most batches still to train, and started again."""
    return _train(spark, folder, MICROS_PER_HOUR, ZERO_MODEL, stop_after=1).select(*HISTORY_COLUMNS)
