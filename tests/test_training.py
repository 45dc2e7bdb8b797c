"""Trainer, cold start and separation checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopstream.operators.learning import fit_initial
from shopstream.operators.separation import finite_fit_groups, weakly_separable
from tests import brute as B


def test_separation_cases():
    pos = np.array([[0.0, 0.0]])
    neg = np.array([[0.0, 0.0], [0.0, 0.0], [0.0, 0.0]])
    assert not weakly_separable(pos, neg)  # identical points: finite fit
    assert weakly_separable(np.array([[2.0, 0.0], [3.0, 0.0]]), np.array([[0.0, 0.0], [1.0, 0.0]]))
    assert weakly_separable(np.array([[1.0, 1.0]]), np.array([[0.0, 0.0], [1.0, 0.0]]))
    # overlap: a positive inside the negatives' hull and a negative inside the positives'
    pos = np.array([[0.0, 0.0], [4.0, 0.0], [0.0, 4.0], [1.0, 1.0]])
    neg = np.array([[1.0, 1.0], [5.0, 5.0], [0.0, 0.0]])
    assert not weakly_separable(pos, neg)
    # touching on a line counts as weak separation
    assert weakly_separable(np.array([[0.0, 1.0], [1.0, 1.0]]), np.array([[0.0, 1.0], [0.0, 0.0]]))


def test_finite_fit_groups(spark):
    rows = [(1, 0, 0, 1), (1, 0, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0),
            (2, 1, 5, 1), (2, 2, 6, 1), (2, 0, 0, 0), (2, 1, 1, 0),
            (3, 0, 0, 1), (3, 2, 2, 1), (3, 2, 0, 0), (3, 0, 2, 0)]
    df = spark.createDataFrame(rows, "batch_id bigint, clicks_in_session bigint, time_on_page bigint, label int")
    got = {r["batch_id"]: r["finite_fit"] for r in finite_fit_groups(df, "batch_id").collect()}
    assert got == {1: True, 2: False, 3: True}


def test_cold_start_example(spark):
    df = spark.createDataFrame([(0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)],
                               "clicks_in_session bigint, time_on_page bigint, label int")
    m = fit_initial(df, last_batch_size=4)
    assert abs(m.weights[0]) < 1e-9 and abs(m.weights[1]) < 1e-9
    assert abs(m.intercept - math.log(1 / 3)) < 1e-9 and m.update_count == 1


def _brute_history(folder):
    ev = B.decoded_events(folder)
    log = ev.assign(p=(ev.action == "purchase"), o=(ev.action.notna() & (ev.action != "purchase")))
    stats = log.groupby("batch_id").agg(n=("p", "size"), p=("p", "sum"), o=("o", "sum"))
    train = sorted(b for b, r in stats.iterrows() if r.p > 0 and r.o > 0)
    feats = B.session_features(ev, ["batch_id"])
    batches, full = [], {}
    for b in train:
        fb = feats[feats.batch_id == b]
        keyed = sorted(fb.itertuples(), key=lambda r: (B.sample_key(int(r.window_start), r.session_id, b),
                                                        r.session_id is not None, r.session_id or ""))[:5000]
        batches.append((b, [((float(r.clicks_in_session), float(r.time_on_page)), float(r.label)) for r in keyed]))
        full[b] = [((float(r.clicks_in_session), float(r.time_on_page)), float(r.label)) for r in fb.itertuples()]
    return stats, B.fold(((0.0, 0.0), 0.0, 0), batches), full
