"""Feature, batch and sampling jobs against brute-force pandas versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.plans import topic as T
from tests import brute as B


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, B.decoded_events(folder)


def _order(row):
    return tuple((v is None, 0 if v is None else v) for v in row)


def _sorted(rows):
    return sorted(rows, key=_order)


def _rows(df, cols):
    return _sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_session_features(spark, case):
    folder, ev = case
    exp = B.session_features(ev)
    got = T.topic_session_features(spark, folder).select(
        F.unix_micros("window_start").alias("window_start"), "session_id", "clicks_in_session",
        "time_on_page", "label")
    cols = ["window_start", "session_id", "clicks_in_session", "time_on_page", "label"]
    assert _rows(got, cols) == _sorted(
        (int(r.window_start), r.session_id, int(r.clicks_in_session), int(r.time_on_page), int(r.label))
        for r in exp.itertuples())


def test_batch_local_features_sum_to_whole(spark, case):
    folder, ev = case
    exp = B.session_features(ev, ["batch_id"])
    got = T.topic_session_features_by_batch(spark, folder).select(
        "batch_id", F.unix_micros("window_start").alias("window_start"), "session_id",
        "clicks_in_session", "time_on_page", "label")
    cols = ["batch_id", "window_start", "session_id", "clicks_in_session", "time_on_page", "label"]
    assert _rows(got, cols) == _sorted(
        (int(r.batch_id), int(r.window_start), r.session_id, int(r.clicks_in_session),
         int(r.time_on_page), int(r.label)) for r in exp.itertuples())


def test_batch_log(spark, case):
    folder, ev = case
    g = ev.assign(p=(ev.action == "purchase").astype(int),
                  o=(ev.action.notna() & (ev.action != "purchase")).astype(int)).groupby("batch_id")
    exp = g.agg(n=("p", "size"), p=("p", "sum"), o=("o", "sum")).reset_index().sort_values("batch_id")
    trained, expected = 0, []
    for r in exp.itertuples():
        status = "train" if r.p > 0 and r.o > 0 else "one_class"
        trained += status == "train"
        expected.append((r.batch_id, r.n, r.p, r.o, status, trained))
    got = _rows(T.topic_batch_log(spark, folder),
                ["batch_id", "n_events", "n_purchase", "n_other", "status", "trained_batches"])
    assert got == expected


def test_user_activity(spark, case):
    folder, ev = case
    e = ev[ev.event_time_micros.notna()].copy()
    t = e.event_time_micros.astype("int64")
    e["ws"], e["sec"] = t - t % B.FIVE_MIN, t // 1_000_000
    g = e.groupby(["ws", "user_id"], dropna=False).agg(n=("sec", "size"), hi=("sec", "max"), lo=("sec", "min"))
    expected = _sorted((int(ws), None if uid is None or uid != uid else int(uid), int(r.n),
                       None if r.n == 1 else (r.hi - r.lo) / (r.n - 1))
                      for (ws, uid), r in g.iterrows())
    got = _rows(T.topic_user_activity(spark, folder).select(
        F.unix_micros("window_start").alias("ws"), "user_id", "event_count", "mean_gap_seconds"),
        ["ws", "user_id", "event_count", "mean_gap_seconds"])
    assert got == expected


def test_window_summary(spark, case):
    folder, ev = case
    f = B.session_features(ev)
    g = f.groupby("window_start").agg(n=("label", "size"), c=("label", "sum"), k=("clicks_in_session", "sum"))
    expected = _sorted((int(ws), int(r.n), int(r.c), int(r.k), r.c / r.n) for ws, r in g.iterrows())
    got = _rows(T.topic_window_conversion(spark, folder).select(
        F.unix_micros("window_start").alias("ws"), "n_sessions", "n_converted", "total_clicks",
        "conversion_rate"), ["ws", "n_sessions", "n_converted", "total_clicks", "conversion_rate"])
    assert got == expected


def test_decode_quality(spark, case):
    folder, ev = case
    e = ev.assign(h=ev.broker_micros - ev.broker_micros % B.HOUR)
    known = {"click", "view", "scroll", "purchase"}
    rows = []
    for h, grp in e.groupby("h"):
        rows.append((int(h), len(grp), int(grp.malformed.sum()),
                     int(((~grp.malformed) & grp.event_time_micros.isna()).sum()),
                     int(sum(1 for a in grp.action if a is not None and a == a and a not in known))))
    got = _rows(T.topic_decode_quality(spark, folder).select(
        F.unix_micros("hour_start").alias("h"), "n_records", "n_malformed", "n_no_event_time",
        "n_unknown_action"), ["h", "n_records", "n_malformed", "n_no_event_time", "n_unknown_action"])
    assert got == _sorted(rows)


def test_session_sample(spark, case):
    folder, ev = case
    f = B.session_features(ev)
    keyed = _sorted(((B.sample_key(int(r.window_start), r.session_id), r.session_id is not None,
                     r.session_id or "", int(r.window_start)) for r in f.itertuples()))[:5000]
    expected = _sorted((ws, s if has else None) for _, has, s, ws in keyed)
    got = _rows(T.topic_session_sample(spark, folder).select(
        F.unix_micros("window_start").alias("ws"), "session_id"), ["ws", "session_id"])
    assert got == expected


def test_gradient_and_step(spark, case):
    folder, ev = case
    f = B.session_features(ev)
    w, b = (0.12, -0.04), -0.9069
    errs = [B.R.sigmoid(b + w[0] * r.clicks_in_session + w[1] * r.time_on_page) - r.label
            for r in f.itertuples()]
    n = len(errs)
    g = [sum(e * x for e, x in zip(errs, f.clicks_in_session)) / n,
         sum(e * x for e, x in zip(errs, f.time_on_page)) / n, sum(errs) / n]
    got = T.topic_gradient(spark, folder).first()
    assert got["n_rows"] == n
    for a, e in zip([got["grad_clicks"], got["grad_time"], got["grad_intercept"]], g):
        assert B.close(a, e, 1e-9)
    step = T.topic_sgd_step(spark, folder).first()
    assert B.close(step["w_clicks"], w[0] - 0.05 * (g[0] + 0.01 * w[0]))
    assert B.close(step["w_time"], w[1] - 0.05 * (g[1] + 0.01 * w[1]))
    assert B.close(step["intercept"], b - 0.05 * g[2])
    assert step["update_count"] == 18 and step["last_batch_size"] == len(ev)


def test_arrival_delay(spark, case):
    folder, ev = case
    e = ev.assign(h=ev.broker_micros - ev.broker_micros % B.HOUR)
    rows = []
    for h, grp in e.groupby("h"):
        timed = grp[grp.event_time_micros.notna()]
        delay = (timed.broker_micros - timed.event_time_micros.astype("int64")) / 1e6
        rows.append((int(h), len(timed), int((delay > 300).sum()), int((delay < 0).sum()),
                     float(delay.max()) if len(timed) else None))
    got = _rows(T.topic_arrival_delay(spark, folder).select(
        F.unix_micros("hour_start").alias("h"), "n_timed", "n_late", "n_early", "max_delay_seconds"),
        ["h", "n_timed", "n_late", "n_early", "max_delay_seconds"])
    assert got == _sorted(rows)


def test_repeated_records(spark, case):
    import pyarrow.parquet as pq

    folder, _ = case
    raw = pq.read_table(f"{folder}/topic_messages.parquet",
                        columns=["partition", "offset", "timestamp", "value"]).to_pandas()
    raw["us"] = raw["timestamp"].astype("int64") // (1_000 if "ns" in str(raw["timestamp"].dtype) else 1)
    raw = raw.sort_values(["us", "partition", "offset"])
    seen, repeat = set(), []
    for v in raw["value"]:
        key = None if v is None else bytes(v)
        repeat.append(key in seen)
        seen.add(key)
    raw["repeat"] = repeat
    raw["h"] = raw["us"] - raw["us"] % B.HOUR
    expected = _sorted((int(h), len(g), int(g.repeat.sum())) for h, g in raw.groupby("h"))
    got = _rows(T.topic_repeated_records(spark, folder).select(
        F.unix_micros("hour_start").alias("h"), "n_records", "n_repeats"), ["h", "n_records", "n_repeats"])
    assert got == expected
