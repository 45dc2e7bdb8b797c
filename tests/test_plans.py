"""Physical-plan properties and invariances of the jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shopstream.operators.learning import Model, gradient
from shopstream.operators.scoring import score_with_model
from shopstream.plans import topic as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_a_projection(spark):
    feats = spark.range(1000).select(F.col("id").alias("clicks_in_session"),
                                     (F.col("id") % 300).alias("time_on_page"))
    plan = _plan(score_with_model(feats, Model(weights=(0.1, -0.01), intercept=-1.0)))
    assert "Exchange" not in plan and not any(p in plan for p in PYTHON_NODES)


def test_feature_jobs_stay_in_the_jvm(spark, sf001):
    for job in (T.topic_session_features, T.topic_batch_log, T.topic_user_activity, T.topic_score_sessions):
        plan = _plan(job(spark, sf001))
        assert not any(p in plan for p in PYTHON_NODES), job.__name__


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from shopstream.operators.decode import decode_events
    from shopstream.operators.features import session_features
    from shopstream.sources.tables import read_table

    raw = read_table(spark, sf001, "topic_messages")
    cols = ["window_start", "session_id", "clicks_in_session", "time_on_page", "label"]
    a = session_features(decode_events(raw.repartition(3))).select(*cols)
    b = session_features(decode_events(raw.repartition(11, "offset").sortWithinPartitions("value"))).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gradient_matches_finite_differences(spark):
    rows = [(i % 5, (i * 7) % 40, int(i % 3 == 0)) for i in range(50)]
    df = spark.createDataFrame(rows, "clicks_in_session bigint, time_on_page bigint, label int")
    model = Model(weights=(0.2, -0.05), intercept=0.3)

    def loss(w0, w1, b):
        total = 0.0
        for c, t, y in rows:
            z = b + w0 * c + w1 * t
            total += math.log1p(math.exp(-abs(z))) + max(z, 0.0) - y * z
        return total / len(rows)

    g = gradient(df, model).first()
    h = 1e-6
    w0, w1, b = 0.2, -0.05, 0.3
    fd = [(loss(w0 + h, w1, b) - loss(w0 - h, w1, b)) / (2 * h),
          (loss(w0, w1 + h, b) - loss(w0, w1 - h, b)) / (2 * h),
          (loss(w0, w1, b + h) - loss(w0, w1, b - h)) / (2 * h)]
    got = [g["grad_clicks_in_session"], g["grad_time_on_page"], g["grad_intercept"]]
    assert all(abs(x - y) < 1e-6 for x, y in zip(got, fd))
