"""Models fitted on whole tables: any number of features, comparisons and next actions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from shopstream.operators.comparison import ranked_right, wide_session_features
from shopstream.operators.learning import NoFiniteFit, newton_fit
from shopstream.operators.nextaction import STEP_FEATURES, action_steps, fit_next_action

START = datetime(2026, 3, 2, 9, tzinfo=timezone.utc)


def _rows(spark, x, y):
    return spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(x, y)], "a double, b double, c double, label int")


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_three_feature_fit_has_no_slope_left(spark, penalty):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 4, (150, 3)).astype(float)
    y = rng.random(150) < 1 / (1 + np.exp(1 - x @ [0.5, -0.3, 0.2]))
    *w, b = newton_fit(_rows(spark, x, y), ["a", "b", "c"], penalty=penalty)
    error = 1 / (1 + np.exp(-(x @ w + b))) - y
    assert np.abs(error @ x / 150 + penalty * np.array(w)).max() < 1e-8 and abs(error.mean()) < 1e-8


def test_separated_labels_have_no_finite_fit(spark):
    x = [(0, 0, 1), (0, 1, 0), (1, 0, 0), (1, 1, 1), (0, 0, 0), (1, 0, 1)]
    with pytest.raises(NoFiniteFit):  # every 1 has a = 1, where one row is 0
        newton_fit(_rows(spark, x, [0, 0, 1, 1, 0, 0]), ["a", "b", "c"])
    with pytest.raises(NoFiniteFit):
        newton_fit(_rows(spark, [], []), ["a", "b", "c"])


def test_ranked_right_counts_pairs(spark):
    rng = np.random.default_rng(6)
    scores, labels = rng.integers(0, 40, 300) / 7, rng.integers(0, 2, 300)
    pairs = [(p > n) + (p == n) / 2 for p in scores[labels == 1] for n in scores[labels == 0]]
    rows = spark.createDataFrame([(float(s), int(v)) for s, v in zip(scores, labels)], "score double, label int")
    assert abs(ranked_right(rows) - np.mean(pairs)) < 1e-12
    assert ranked_right(rows.where("label = 1")) is None


def _events(spark, rows):
    """Made-up visits: (session, seconds, action, url)."""
    return spark.createDataFrame(
        [(s, START + timedelta(seconds=t) if t is not None else None, a, u, 0, i) for i, (s, t, a, u) in enumerate(rows)],
        "session_id string, event_time timestamp, action string, url string, partition int, offset bigint")


def test_wide_features(spark):
    got = wide_session_features(_events(spark, [
        ("s", 0, "view", "/a?x=1"), ("s", 1, "view", "/a?x=2"), ("s", 2, "scroll", None), ("s", 3, None, "/cart?from=a"),
        ("s", 9, "purchase", "/pay"), ("t", 5, "purchase", "/cart"), ("t", None, "click", "/a")])).orderBy("session_id").collect()
    assert [tuple(r)[1:] for r in got] == [("s", 0, 9, 1, 2, 1, 3, 1), ("t", 0, 0, 1, 0, 0, 0, 0)]


def test_action_steps(spark):
    got = action_steps(_events(spark, [
        ("s", 0, "click", None), ("s", 0, "view", None), ("s", 2.5, "signup", None), ("s", 4.5, "click", None),
        ("s", 299, "purchase", None), ("s", 300, "view", None), (None, 1, "view", None), ("t", None, "view", None)]))
    assert sorted(map(tuple, got.select("seconds", "next_action", "n_clicks", "last_click", "last_view").collect())) == [
        (0.0, "click", 1.0, 0.0, 1.0), (0.0, "view", 1.0, 1.0, 0.0), (4.5, "purchase", 2.0, 1.0, 0.0)]


def test_next_action_fit_has_no_slope_left(spark):
    rng = np.random.default_rng(7)
    last, x = rng.integers(0, 4, 200), np.zeros((200, 6))
    x[np.arange(200), last] = 1
    x[:, 4], x[:, 5] = rng.integers(0, 5, 200), rng.integers(0, 600, 200) / 2
    names = ["click", "scroll", "view"]
    y = rng.integers(0, 3, 200)
    steps = spark.createDataFrame([(names[v], *map(float, r)) for r, v in zip(x, y)],
                                  "next_action string, " + ", ".join(f"{c} double" for c in STEP_FEATURES))
    got = fit_next_action(steps, 0.01)
    assert [g[0] for g in got] == names and abs(sum(g[2] for g in got)) < 1e-9
    w, b = np.array([[g[1][c] for c in STEP_FEATURES] for g in got]), np.array([g[2] for g in got])
    p = np.exp(x @ w.T + b)
    p /= p.sum(axis=1, keepdims=True)
    assert np.abs((p - np.eye(3)[y]).T @ x / 200 + 0.01 * w).max() < 1e-7
    for k, g in enumerate(got):
        assert g[3] == (y == k).sum() and abs(g[4] + np.log(p[y == k, k]).mean()) < 1e-9
    assert fit_next_action(steps.limit(0), 0.01) == []
