"""Outages, drift alerts and the comparison of settings, against plain Python."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest

from shopstream.operators.drift import drift_alerts
from shopstream.operators.learning import Model
from shopstream.operators.models import decode_snapshots
from shopstream.operators.outages import outages, serving_changes, serving_states
from shopstream.operators.scoring import check_prediction_inputs
from shopstream.operators.tuning import replay_settings
from shopstream.plans import topic
from shopstream.session import checkpoint_root
from shopstream.sources.tables import PREDICTION_SCHEMA, SNAPSHOT_SCHEMA

START = datetime(2026, 3, 2)


def _at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def _model(weights: str, intercept: str = "0.5") -> str:
    return f'{{"weights": {weights}, "intercept": {intercept}, "meta": {{}}}}'


def test_outages(spark):
    good = _model("[1, 2]")
    writes = [
        (1, _at(0), "a", "set", "broken"), (2, _at(1), "a", "set", _model("[1]")),    # starts without a usable model
        (3, _at(5), "a", "set", "broken"), (4, _at(130), "a", "delete", None),        # lasts, whatever the cause becomes
        (5, _at(200), "a", "set", good), (6, _at(210), "a", "set", _model("[1, NaN]")),
        (7, _at(210), "a", "set", good),                                              # replaced at the same moment
        (8, _at(300), "a", "set", _model("[1, 2, NaN]")),                             # the third weight is not used
        (9, _at(400), "a", "set", _model("[1, 2]", "-Infinity")),
        (10, _at(0), "b", "set", good), (11, _at(50), "c", "delete", None), (12, _at(9), "d", "set", "broken"),
    ]
    valid, refused = "clicks_in_session=1&time_on_page=2", "clicks_in_session=0&time_on_page=2"
    requests = [(1, _at(0.5), "a", valid), (2, _at(1), "a", valid), (3, _at(199), "a", valid), (4, _at(150), "a", refused),
                (5, _at(200), "a", valid), (6, _at(900), "a", valid), (7, _at(60), "b", valid), (8, _at(60), "d", valid)]
    checkpoint_root(spark)
    states = serving_states(decode_snapshots(spark.createDataFrame(writes, SNAPSHOT_SCHEMA))).checkpoint()
    changes = serving_changes(states).checkpoint()
    found = outages(changes, check_prediction_inputs(spark.createDataFrame(requests, PREDICTION_SCHEMA)))
    assert sorted(map(tuple, found.select("model_key", "started_at", "ended_at", "reason", "n_requests").collect())) == [
        ("a", _at(1), _at(200), "short", 2), ("a", _at(400), None, "non_finite", 1), ("c", _at(50), None, "reset", 0)]


def test_drift_alerts(spark):
    rows = [(i, 10, math.sin(i), 1.0, 0.1 * (i % 3)) for i in range(40)]
    rows[30] = (30, 10, 9.0, 1.0, 0.0)
    rows[35] = (35, 10, 0.0, 1.5, 0.0)  # the first change of a constant gradient has no scale to be judged by
    df = spark.createDataFrame(rows, "batch_id long, n_rows long, grad_a double, grad_b double, grad_c double")
    for row in drift_alerts(df).collect():
        past = rows[: row.batch_id]
        scores = [abs(rows[row.batch_id][k] - statistics.fmean(column)) / statistics.pstdev(column)
                  for k in (2, 3, 4) if len(set(column := [r[k] for r in past])) > 1]
        if len(past) < 24:
            assert row.drift_score is None and not row.alert
        else:
            assert row.drift_score == pytest.approx(max(scores))
            assert row.alert == (max(scores) > 3)


def test_batch_gradients_follow_the_gate_and_the_features(spark, sf001):
    found = {row.batch_id: row for row in topic.topic_drift_alerts(spark, sf001).collect()}
    trained = {row.batch_id for row in topic.topic_batch_log(spark, sf001).where("status = 'train'").collect()}
    features = topic.topic_session_features_by_batch(spark, sf001).drop("window_start", "window_end").toPandas()
    assert found.keys() == trained & set(features.batch_id)
    for batch, rows in features.groupby("batch_id"):
        if batch in found:
            z = 0.12 * rows.clicks_in_session - 0.04 * rows.time_on_page - 0.9069
            error = 1 / (1 + np.exp(-z)) - rows.label
            assert found[batch].n_rows == len(rows)
            assert found[batch].grad_time == pytest.approx((error * rows.time_on_page).mean(), abs=1e-9)


def test_settings_are_replayed_in_order(spark):
    rows = [(0, 2, 30, 1), (0, 1, 0, 0), (1, 0, 60, 0), (1, 5, 250, 1), (3, 3, 10, 0)]
    features = spark.createDataFrame(rows, "batch_id long, clicks_in_session long, time_on_page long, label int")
    settings = [(0.5, 0.0), (0.001, 0.1)]
    trials = replay_settings(features, [0, 1, 2, 3], settings, Model((0.0, 0.0), 0.0))
    for (rate, penalty), trial in zip(settings, trials, strict=True):
        w, b, loss = [0.0, 0.0], 0.0, 0.0
        for batch in (0, 1, 3):
            mine, slope = [r for r in rows if r[0] == batch], [0.0, 0.0, 0.0]
            for _, clicks, time, label in mine:
                z = b + w[0] * clicks + w[1] * time
                loss += max(0, -z if label else z) + math.log1p(math.exp(-abs(z)))
                p = 1 / (1 + math.exp(-z)) if z > -700 else 0.0
                slope = [s + (p - label) * x / len(mine) for s, x in zip(slope, (clicks, time, 1), strict=True)]
            w = [v - rate * (s + penalty * v) for v, s in zip(w, slope, strict=False)]
            b -= rate * slope[2]
        assert trial.n_rows == 5 and trial.loss == pytest.approx(loss)
        assert (*trial.model.weights, trial.model.intercept) == pytest.approx((*w, b))
