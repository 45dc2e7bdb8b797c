"""Comparison of training settings by how well each predicts the next batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.math import margin_from_array, sigmoid
from shopstream.operators.learning import Model, apply_step, scaled_features


@dataclass
class Trial:
    """One setting, the model it has reached, and its loss so far."""

    learning_rate: float
    penalty: float
    model: Model
    n_rows: int = 0
    loss: float = 0.0


def row_loss(z: Column, label: Column) -> Column:
    """-ln(probability of the label) from the margin; exact and finite for any margin."""
    wrong = F.when(label == 1, -z).otherwise(z)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def replay_settings(features: DataFrame, batches: Sequence[int], settings: Sequence[tuple[float, float]],
                    start: Model) -> list[Trial]:
    """Take every setting (learning rate, penalty) through ``batches`` in order.

    Each batch is scored with the models so far and then gives each one update.
    The models, a few numbers each, meet the rows in one array, so all settings
    share one aggregate per batch.
    """
    trials = [Trial(rate, penalty, start) for rate, penalty in settings]
    xs = scaled_features(start.feature_names, start.feature_divisors)
    z = margin_from_array(xs, F.col("weights"), F.col("intercept"))
    error = F.col("error")
    for batch in batches:
        models = F.array(*[F.struct(F.lit(i).alias("trial"), F.array(*map(F.lit, trial.model.weights)).alias("weights"),
                                    F.lit(trial.model.intercept).alias("intercept")) for i, trial in enumerate(trials)])
        found = features.where(F.col("batch_id") == batch).select("*", F.inline(models)) \
            .withColumns({"error": sigmoid(z) - F.col("label"), "loss": row_loss(z, F.col("label"))}) \
            .groupBy("trial").agg(F.count(F.lit(1)).alias("n"), F.sum("loss").alias("loss"),
                                  F.array(*[F.avg(error * x) for x in xs]).alias("slopes"), F.avg(error).alias("slope"))
        for row in found.collect():
            trial = trials[row["trial"]]
            trial.n_rows += row["n"]
            trial.loss += row["loss"]
            trial.model = apply_step(trial.model, row["slopes"], row["slope"], row["n"], trial.learning_rate, trial.penalty)
    return trials
