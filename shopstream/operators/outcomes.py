"""What became of served scores: each one matched with the purchase that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.math import margin_from_array, sigmoid
from shopstream.functions.timeutil import later, truncate
from shopstream.operators.asof import asof_join
from shopstream.operators.features import WINDOW, session_features, window_micros
from shopstream.operators.models import model_ready, state_events
from shopstream.operators.scoring import write_order

# A purchase counts for a score within this many windows after it.
WINDOWS_AFTER = 6


def first_purchases(events: DataFrame, window: str = WINDOW, windows_after: int = WINDOWS_AFTER) -> DataFrame:
    """``session_id``, ``window_end`` and ``bought_at``: the session's first purchase
    in the ``windows_after`` windows that follow.

    Purchases are cut down to one for each session and window; each of these then
    answers for the windows it can follow, so no session's events meet in one task.
    """
    length = window_micros(window)
    bought = F.when(F.col("action") == "purchase", F.col("event_time"))
    return events.groupBy("session_id", truncate(F.col("event_time"), length).alias("start")) \
        .agg(F.min(bought).alias("bought_at")) \
        .select("session_id", "bought_at", F.explode(F.when(F.col("bought_at").isNotNull(), F.array(
            *[later(F.col("start"), -k * length) for k in range(windows_after)]))).alias("window_end")) \
        .groupBy("session_id", "window_end").agg(F.min("bought_at").alias("bought_at"))


def scores_at_close(features: DataFrame, writes: DataFrame, model_key: str | None) -> DataFrame:
    """``features`` scored at the end of their window by the model that ``model_key`` had then."""
    keyed = features.withColumn("model_key", F.lit(model_key))
    order = F.struct(F.col("window_end").alias("t"), F.lit(1).alias("k"), F.lit(0).cast("bigint").alias("i"))
    joined = asof_join(keyed, state_events(writes), ["model_key"], "window_end", "written_at", order, write_order(),
                       F.col("state"), "state")
    state = F.col("state")
    z = margin_from_array([F.col("clicks_in_session"), F.col("time_on_page")], state["weights"], state["intercept"])
    return joined.withColumn("model_ready", model_ready(state)) \
        .withColumn("purchase_probability", F.when(F.col("model_ready"), sigmoid(z)).otherwise(F.lit(0.0))) \
        .withColumn("as_of_write_id", state["as_of_write_id"]).drop("state", "model_key")


def right_answer(probability: Column, bought_at: Column) -> Column:
    """Whether a probability of one half or more goes with a purchase; null where it is no number."""
    return F.when(~F.isnan(probability), (probability >= 0.5) == bought_at.isNotNull())


def score_outcomes(events: DataFrame, writes: DataFrame, model_key: str | None, window: str = WINDOW) -> DataFrame:
    """Score each session window that saw clicks and no purchase, and look up what followed.

    ``bought_at`` is the first purchase of the session within half an hour after the
    window (``WINDOWS_AFTER``), whenever its record arrived. ``correct`` is null
    without a model.
    """
    # the label is an aggregate, so this filter stays behind it
    features = session_features(events, window).where("label = 0 and clicks_in_session > 0")
    return scores_at_close(features, writes, model_key) \
        .join(first_purchases(events, window), ["session_id", "window_end"], "left") \
        .select("window_start", "session_id", "model_ready", "purchase_probability", "as_of_write_id", "bought_at",
                F.when(F.col("model_ready"), right_answer(F.col("purchase_probability"), F.col("bought_at"))).alias("correct"))
