"""Daily refits of the purchase model that must prove themselves before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.math import margin
from shopstream.operators.features import FEATURE_NAMES
from shopstream.operators.learning import Model, newton_fit
from shopstream.operators.modeltable import ModelTable
from shopstream.operators.tuning import row_loss


def retrain_daily(counts: DataFrame, table: ModelTable, penalty: float) -> list[tuple]:
    """Fit a model to all days before each day, and publish it if it predicts the day better.

    ``counts`` has ``day``, the features, ``label`` and ``n``, the number of rows
    with these values, so a fit costs as much as there are different values,
    however long the history. Returns for each day from the first that has both
    labels before it: day, rows, mean log loss on the day of the new model and of
    the one in force (None at first), whether the new one was published, and the
    weights and intercept of the model in force afterwards.
    """
    days = counts.groupBy("day").agg(F.sum("n").alias("n"), F.collect_set("label").alias("labels")).orderBy("day").collect()
    current, version = table.current_model()
    seen, out = set(), []
    for day, n_rows, labels in days:
        if len(seen) == 2:
            *weights, intercept = newton_fit(counts.where(F.col("day") < day), penalty=penalty, count="n").tolist()
            new = Model(tuple(weights), intercept, version + 1)
            losses = [F.sum(F.col("n") * row_loss(margin([F.col(c) for c in FEATURE_NAMES], m.weights, m.intercept),
                                                  F.col("label"))) / n_rows for m in (new, current) if m]
            new_loss, current_loss = (*counts.where(F.col("day") == day).agg(*losses).first(), None)[:2]
            promoted = current_loss is None or new_loss < current_loss
            if promoted:
                version += 1
                table.append_many([(version, new, "daily-refit", day, None)])
                current = new
            out.append((day, n_rows, new_loss, current_loss, promoted, *current.weights, current.intercept))
        seen.update(labels)
    return out
