"""From posted events to answered requests: ingest, daily training and serving in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.math import margin, sigmoid
from shopstream.functions.timeutil import MICROS_PER_DAY, bucket_index, epoch_micros
from shopstream.operators.decode import decode_events, with_batch_id
from shopstream.operators.modeltable import ModelTable
from shopstream.operators.scoring import check_prediction_inputs
from shopstream.operators.trainer import history, train_batches
from shopstream.operators.validate import event_json, validate_requests
from shopstream.plans.topic import BATCH_ORIGIN
from shopstream.session import new_run_dir
from shopstream.sources.sinks import write_quarantine
from shopstream.sources.tables import read_table


def _day(time: str) -> Column:
    return bucket_index(F.col(time), MICROS_PER_DAY, epoch_micros(BATCH_ORIGIN))


def publish_as_topic(verdicts: DataFrame, path: str) -> DataFrame:
    """Append accepted events to a topic dump: JSON messages, stamped with the time of receipt."""
    verdicts.where("accepted").select(
        F.lit(0).alias("partition"), F.col("request_id").alias("offset"), F.col("received_at").alias("timestamp"),
        event_json(verdicts).cast("binary").alias("value")).write.mode("append").parquet(path)
    return verdicts.sparkSession.read.parquet(path)


def in_force_by_day(versions: DataFrame, days: DataFrame) -> DataFrame:
    """``versions`` as each of ``days`` finds them: the newest one of an earlier day.

    Both sides have one row for each day at most, so every pair is looked at.
    """
    version = F.struct(*versions.columns)
    return days.join(versions.select(F.col("batch_id").alias("trained_on"), version.alias("version")),
                     F.col("trained_on") < F.col("day")) \
        .groupBy("day").agg(F.max_by("version", "trained_on").alias("version"))


def answers_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the posted events, train on them day by day, and answer every request.

    Rejected bodies go to a quarantine table, accepted ones to a topic dump, which the
    trainer reads; each day's version goes to the model table and answers the requests
    from the end of its day on. Requests before the first version get no probability
    but 0, refused ones nothing.
    """
    run = new_run_dir(spark, "end-to-end")
    verdicts = validate_requests(read_table(spark, folder, "ingest_requests")).checkpoint()
    write_quarantine(verdicts, f"{run}/quarantine")
    messages = publish_as_topic(verdicts, f"{run}/topic")
    table = ModelTable(spark, f"{run}/models")
    train_batches(with_batch_id(decode_events(messages), "broker_time", epoch_micros(BATCH_ORIGIN), MICROS_PER_DAY),
                  table, stream_id="days", work_dir=f"{run}/work")

    requests = check_prediction_inputs(read_table(spark, folder, "prediction_requests")).withColumn("day", _day("requested_at"))
    versions = in_force_by_day(history(table).select("batch_id", "w_clicks", "w_time", "intercept"),
                               requests.select("day").distinct())
    valid, version = F.col("input_valid"), F.col("version")
    z = margin([F.col("clicks_in_session"), F.col("time_on_page")], [version["w_clicks"], version["w_time"]], version["intercept"])
    return requests.join(F.broadcast(versions), "day", "left").select(
        "request_id", "input_valid", F.when(valid, version["batch_id"]).alias("model_batch_id"),
        *[F.when(valid, version[name]).alias(name) for name in ("w_clicks", "w_time", "intercept")],
        F.when(valid, version.isNotNull()).alias("model_ready"),
        F.when(valid, F.coalesce(sigmoid(z), F.lit(0.0))).alias("purchase_probability"))
