"""Alerts for training batches that pull the model another way than before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.features import gate_status, gated_session_features
from shopstream.operators.learning import Model, gradient_aggregates

# Batches that a comparison needs, and the standard deviations that raise an alert.
MIN_HISTORY = 24
ALERT_SCORE = 3.0


def batch_gradients(events: DataFrame, model: Model) -> DataFrame:
    """Mean gradient of ``model`` over each trainable batch's feature rows.

    The gate and the features come from the same aggregate, so every record is
    decoded once.
    """
    groups = gated_session_features(events, keys=["batch_id"])
    return groups.groupBy("batch_id").agg(
        *gradient_aggregates(model, where=F.col("timed")),
        gate_status(F.sum("n_purchase"), F.sum("n_other")).alias("status")) \
        .where((F.col("status") == "train") & (F.col("n_rows") > 0)).drop("status")


def drift_alerts(gradients: DataFrame) -> DataFrame:
    """Add ``drift_score`` and ``alert`` to one row per batch.

    The score is the largest distance of a gradient from its mean over all
    earlier batches, in standard deviations. It is null while the history is
    short, and a gradient that never changed has no part in it. The window runs
    over one row per batch, a few thousand a year.
    """
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    names = [c for c in gradients.columns if c.startswith("grad_")]
    scores = [F.when(F.min(c).over(earlier) < F.max(c).over(earlier),
                     F.abs(F.col(c) - F.avg(c).over(earlier)) / F.stddev_pop(c).over(earlier)) for c in names]
    score = F.when(F.count(F.lit(1)).over(earlier) >= MIN_HISTORY, reduce(
        lambda a, b: F.greatest(F.coalesce(a, b), F.coalesce(b, a)), scores))
    return gradients.withColumn("drift_score", score) \
        .withColumn("alert", F.coalesce(F.col("drift_score") > ALERT_SCORE, F.lit(False)))
