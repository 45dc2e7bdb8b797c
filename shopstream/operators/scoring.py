"""Scoring session features and prediction requests with a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.math import margin, margin_from_array, sigmoid
from shopstream.functions.querystring import last_param, parse_signed_long, query_pairs
from shopstream.operators.asof import asof_join
from shopstream.operators.learning import Model
from shopstream.operators.models import model_ready


def input_valid(clicks: Column, time_on_page: Column) -> Column:
    """The prediction endpoint's input rule: clicks >= 1 and time >= 0."""
    return F.coalesce((clicks > 0) & (time_on_page >= 0), F.lit(False))


def score_with_model(features: DataFrame, model: Model | None) -> DataFrame:
    """Add ``input_valid``, ``model_ready`` and ``purchase_probability``.

    The model is a handful of driver-side numbers, so scoring is a
    projection inside one whole-stage-codegen stage: no join, no shuffle.
    Without a model every row gets ``model_ready`` false and probability 0.
    Invalid rows are still scored; callers filter on ``input_valid``.
    """
    clicks, time = F.col("clicks_in_session"), F.col("time_on_page")
    if model is None or len(model.weights) < 2:
        ready, prob = F.lit(False), F.lit(0.0)
    else:
        ready = F.lit(True)
        prob = sigmoid(margin([clicks, time], model.raw_weights()[:2], model.intercept))
    return features.withColumn("input_valid", input_valid(clicks, time)) \
        .withColumn("model_ready", ready).withColumn("purchase_probability", prob)


def model_from_state_row(row) -> Model | None:
    """A Model from one current-state row, or None when no model is ready."""
    if row is None or not row["exists"] or row["weights"] is None or len(row["weights"]) < 2:
        return None
    return Model(weights=tuple(row["weights"]), intercept=row["intercept"],
                 update_count=row["update_count"] or 0, last_batch_size=row["last_batch_size"],
                 last_accuracy=row["last_accuracy"])


def check_prediction_inputs(requests: DataFrame) -> DataFrame:
    """Parse ``clicks_in_session`` and ``time_on_page`` from each request's
    query string (last occurrence wins) and list the failed checks."""
    pairs = query_pairs(F.col("query"))
    clicks = parse_signed_long(last_param(pairs, "clicks_in_session"))
    time = parse_signed_long(last_param(pairs, "time_on_page"))
    parsed = requests.select("*", clicks.alias("clicks_in_session"), time.alias("time_on_page"))
    errors = F.array_compact(F.array(
        F.when(F.coalesce(F.col("clicks_in_session") < 1, F.lit(True)), F.lit("clicks_in_session")),
        F.when(F.coalesce(F.col("time_on_page") < 0, F.lit(True)), F.lit("time_on_page"))))
    return parsed.withColumn("errors", errors).withColumn("input_valid", F.size("errors") == 0)


def write_order() -> Column:
    """Order of a state-store write among requests: by time, writes before
    requests at the same instant, then write id. Malformed sets (no state)
    get no order, so they never win."""
    return F.when(F.col("state").isNotNull(), F.struct(
        F.col("written_at").alias("t"), F.lit(0).alias("k"), F.col("write_id").alias("i")))


def request_order() -> Column:
    return F.struct(F.col("requested_at").alias("t"), F.lit(1).alias("k"), F.col("request_id").alias("i"))


def answer_checked_requests(checked: DataFrame, events: DataFrame, summaries: DataFrame | None = None,
                            bucket_micros: int | None = None, events_bucketed: bool = False) -> DataFrame:
    """Answer parsed requests with their key's model state as of the request time
    (writes at the same instant count; later writes never do).

    Invalid requests are refused (null ``model_ready`` and probability); valid
    ones without a ready model get ``false`` and 0.0. The states come from
    ``state_events``, or from the bucketed events of the touched hours plus
    ``summaries`` of the whole history (see :func:`shopstream.operators.asof.asof_join`).
    Both sides are read more than once, so pass stored tables."""
    kwargs = {} if bucket_micros is None else {"bucket_micros": bucket_micros}
    joined = asof_join(checked, events, ["model_key"], "requested_at", "written_at",
                       request_order(), write_order(), F.col("state"), "state",
                       summaries=summaries, right_bucketed=events_bucketed, **kwargs)
    state = F.col("state")
    ready = model_ready(state)
    z = margin_from_array([F.col("clicks_in_session"), F.col("time_on_page")],
                          state["weights"], state["intercept"])
    valid = F.col("input_valid")
    return joined.select(
        "request_id", "model_key", "clicks_in_session", "time_on_page", "input_valid",
        F.when(valid, ready).alias("model_ready"),
        F.when(valid, F.when(ready, sigmoid(z)).otherwise(F.lit(0.0))).alias("purchase_probability"),
        F.when(state["exists"].isNotNull(), state["as_of_write_id"]).alias("as_of_write_id"),
        "requested_at")
