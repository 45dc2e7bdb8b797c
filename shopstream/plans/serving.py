"""Serving jobs: checking and answering prediction requests, traffic
summaries, and batch scoring with the current published model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timeutil import utc_date
from shopstream.operators.models import latest_state, state_events
from shopstream.operators.outages import outages, serving_changes, serving_states
from shopstream.operators.scoring import (answer_checked_requests, check_prediction_inputs,
                                          model_from_state_row, score_with_model)
from shopstream.plans.models import decoded_snapshots, stored_snapshots
from shopstream.plans.topic import topic_session_features
from shopstream.session import checkpoint_root
from shopstream.sources.tables import read_table

ANSWER_COLUMNS = ["request_id", "model_key", "clicks_in_session", "time_on_page", "input_valid",
                  "model_ready", "purchase_probability", "as_of_write_id"]


def prediction_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Both integer parameters of every request, parsed and checked."""
    return check_prediction_inputs(read_table(spark, folder, "prediction_requests")).select(
        "request_id", "clicks_in_session", "time_on_page", "errors", "input_valid")


def answered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered with its key's model as of its request time."""
    writes = stored_snapshots(spark, folder)
    requests = check_prediction_inputs(read_table(spark, folder, "prediction_requests")).checkpoint()
    return answer_checked_requests(requests, state_events(writes))


def prediction_answers(spark: SparkSession, folder: str) -> DataFrame:
    return answered_requests(spark, folder).select(*ANSWER_COLUMNS)


def prediction_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and key: requests, refusals, no-model answers, mean probability."""
    answers = answered_requests(spark, folder)
    valid, ready = F.col("input_valid"), F.coalesce(F.col("model_ready"), F.lit(False))
    return (answers.groupBy(utc_date(F.col("requested_at")).alias("day"), "model_key")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(~valid).alias("n_invalid"),
                 F.count_if(valid & ~ready).alias("n_no_model"),
                 F.avg(F.when(valid & ready, F.col("purchase_probability"))).alias("mean_probability")))


def model_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in which a key had no usable model, their cause and the requests that fell into them."""
    checkpoint_root(spark)
    changes = serving_changes(serving_states(decoded_snapshots(spark, folder)).checkpoint()).checkpoint()
    return outages(changes, check_prediction_inputs(read_table(spark, folder, "prediction_requests")))


def busiest_key_state(spark: SparkSession, folder: str):
    """Current state row of the key with the most writes (ties: smallest key)."""
    decoded = decoded_snapshots(spark, folder)
    counts = decoded.groupBy("model_key").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("model_key").asc()).limit(1).first()
    if top is None:
        return None, None
    key = top["model_key"]
    state = latest_state(decoded.where(F.col("model_key") == key)).first()
    return key, state


def score_with_busiest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row scored with the busiest key's current model.

    The model is one aggregated row, fetched once and inlined as literals, so
    the scoring itself is a projection over the feature table.
    """
    key, state = busiest_key_state(spark, folder)
    scored = score_with_model(topic_session_features(spark, folder), model_from_state_row(state))
    return scored.select(F.lit(key).alias("model_key"), "window_start", "session_id",
                         "clicks_in_session", "time_on_page", "input_valid", "model_ready",
                         "purchase_probability")
