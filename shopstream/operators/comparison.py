"""Comparison of purchase models that use different features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.math import margin
from shopstream.functions.timeutil import truncate
from shopstream.operators.features import FEATURE_NAMES, WINDOW, window_micros
from shopstream.operators.learning import newton_fit
from shopstream.operators.tuning import row_loss

# Ranges of scores whose rows are ranked apart from the others.
SCORE_RANGES = 200
WIDE_FEATURES = [*FEATURE_NAMES, "n_views", "n_scrolls", "n_pages", "saw_cart"]


def wide_session_features(events: DataFrame, window: str | int = WINDOW) -> DataFrame:
    """Session features with what else the visitor did before buying.

    Adds to ``session_features``: ``n_views`` and ``n_scrolls``, and over events
    other than purchases ``n_pages`` (different urls) and ``saw_cart`` (1 if one
    of them is the cart page, whatever its query string).
    """
    secs, action = F.unix_seconds(F.col("event_time")), F.col("action")
    start = truncate(F.col("event_time"), window_micros(window))
    url = F.when(~action.eqNullSafe("purchase"), F.col("url"))
    return events.groupBy(start.alias("window_start"), "session_id").agg(
        F.count_if(action == "click").alias("clicks_in_session"),
        (F.max(secs) - F.min(secs)).alias("time_on_page"),
        (F.count_if(action == "purchase") > 0).cast("int").alias("label"),
        F.count_if(action == "view").alias("n_views"),
        F.count_if(action == "scroll").alias("n_scrolls"),
        F.count_distinct(url).alias("n_pages"),
        (F.count_if(F.substring_index(url, "?", 1) == "/cart") > 0).cast("int").alias("saw_cart"),
        F.count(start).alias("timed")).where("timed > 0").drop("timed")


def ranked_right(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Share of (positive, negative) pairs in which the positive has the higher
    ``score``, ties half; null without pairs.

    Rows are counted per score. Scores are cut into ranges at their quantiles
    and ranked inside each, and the ranges, a few hundred, are then added up in
    order, so no task ranks all rows.
    """
    cuts = sorted(set(scored.approxQuantile(score, [i / SCORE_RANGES for i in range(1, SCORE_RANGES)], 0.001)))
    place = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < F.col(score)))
    counts = scored.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")) \
        .withColumn("place", place)
    below = F.sum("neg").over(Window.partitionBy("place").orderBy(score)) - F.col("neg")
    parts = counts.withColumn("right", F.col("pos") * (below + F.col("neg") / 2)).groupBy("place") \
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("right").alias("right")).orderBy("place").collect()
    right, pos, neg = 0.0, 0, 0
    for part in parts:
        right += part["right"] + part["pos"] * neg
        pos, neg = pos + part["pos"], neg + part["neg"]
    return right / (pos * neg) if pos and neg else None


def compare_features(train: DataFrame, test: DataFrame, sets: Mapping[str, Sequence[str]],
                     penalty: float) -> list[tuple]:
    """Fit one model per feature set on ``train`` and judge each on ``test``.

    Returns per set: name, weights by feature, intercept, rows of either table,
    and on the test rows the mean log loss and ``ranked_right`` (null without
    test rows). Empty if the training labels are all equal.
    """
    n_train, buyers = train.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not buyers or buyers == n_train:
        return []
    found = []
    for name, features in sets.items():
        *weights, intercept = newton_fit(train, features, penalty=penalty).tolist()
        z: Column = margin([F.col(c) for c in features], weights, intercept)
        scored = test.select("label", z.alias("score"))
        n_test, loss = scored.agg(F.count(F.lit(1)), F.avg(row_loss(F.col("score"), F.col("label")))).first()
        found.append((name, dict(zip(features, weights, strict=True)), intercept, n_train, n_test, loss,
                      ranked_right(scored) if n_test else None))
    return found
