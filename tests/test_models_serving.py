"""Model-log and serving jobs against brute-force versions."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstream.operators.models import decode_snapshots
from shopstream.plans import models as M
from shopstream.plans import serving as S
from shopstream.sources.tables import read_table
from tests import rules as R
from tests.brute import close


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    writes = pq.read_table(f"{folder}/model_snapshots.parquet").to_pandas()
    writes["t"] = writes["written_at"].astype("int64")
    decoded = [dict(r, **R.decode_blob(r["op"], r["blob"])) for r in writes.to_dict("records")]
    return folder, decoded


def _state_at(decoded, key, t=None):
    """Brute-force current state of ``key`` using writes at or before ``t``."""
    rows = [d for d in decoded if d["model_key"] == key and (t is None or d["t"] <= t)
            and (d["op"] == "delete" or d["well_formed"])]
    if not rows:
        return None
    return max(rows, key=lambda d: (d["t"], d["write_id"]))


def test_latest_state(spark, case):
    folder, decoded = case
    got = {r["model_key"]: r for r in M.current_models(spark, folder).collect()}
    assert set(got) == {d["model_key"] for d in decoded}
    for key, row in got.items():
        cur = _state_at(decoded, key)
        if cur is None:
            assert row["exists"] is False and row["as_of_write_id"] is None and row["update_count"] == 0
        elif cur["op"] == "delete":
            assert row["exists"] is False and row["as_of_write_id"] == cur["write_id"]
            assert row["weights"] is None and row["update_count"] == 0
        else:
            assert row["exists"] is True and row["as_of_write_id"] == cur["write_id"]
            assert row["update_count"] == (cur["update_count"] or 0)
            assert len(row["weights"]) == len(cur["weights"])


def test_report_names_weights(spark, case):
    folder, _ = case
    for r in M.model_reports(spark, folder).collect():
        if not r["exists"]:
            assert r["weights"] is None and r["update_count"] == 0
        else:
            assert set(r["weights"]) <= {"clicks_in_session", "time_on_page"}


def test_weight_deltas(spark, case):
    folder, decoded = case
    versions = sorted((d for d in decoded if d["well_formed"]), key=lambda d: (d["model_key"], d["t"], d["write_id"]))
    expected = {}
    for prev, cur in zip(versions, versions[1:]):
        if prev["model_key"] != cur["model_key"]:
            continue
        dt = (cur["weights"][1] - prev["weights"][1]
              if len(cur["weights"]) > 1 and len(prev["weights"]) > 1 else None)
        dc = (cur["weights"][0] - prev["weights"][0]
              if cur["weights"] and prev["weights"] else None)
        expected[cur["write_id"]] = (dc, dt, cur["intercept"] - prev["intercept"])
    got = {r["write_id"]: (r["d_clicks"], r["d_time"], r["d_intercept"]) for r in M.model_drift(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert all(close(a, b) for a, b in zip(got[k], e)), (k, got[k], e)


def test_probe_grid_example(spark):
    df = spark.createDataFrame([(1, "k", "set", '{"weights": [0.12, -0.04], "intercept": -0.9069}')],
                               "write_id bigint, model_key string, op string, blob string") \
        .withColumn("written_at", F.current_timestamp())
    from shopstream.operators.models import probe_grid

    got = {(r["clicks"], r["time_on_page"]): r["purchase_probability"] for r in probe_grid(decode_snapshots(df)).collect()}
    assert round(got[(1, 2)], 6) == 0.2959
    assert len(got) == 7


def test_encode_round_trip(spark, case):
    folder, _ = case
    decoded = decode_snapshots(read_table(spark, folder, "model_snapshots"))
    encoded = M.encoded_snapshots(spark, folder)
    again = decode_snapshots(encoded.join(decoded.select("write_id", "written_at"), "write_id")
                             .select("write_id", "written_at", "model_key", F.lit("set").alias("op"),
                                     F.col("blob_out").alias("blob")))
    cols = ["weights", "intercept", "update_count", "last_batch_size", "last_accuracy", "stream_id", "batch_id"]
    left = {r["write_id"]: r for r in decoded.where("well_formed").collect()}
    right = {r["write_id"]: r for r in again.collect()}
    assert left.keys() == right.keys()
    for k in left:
        assert right[k]["well_formed"]
        for c in cols:
            a, b = left[k][c], right[k][c]
            if isinstance(a, list):
                assert len(a) == len(b) and all(close(x, y, 0) for x, y in zip(a, b))
            elif isinstance(a, float):
                assert close(a, b, 0)
            else:
                assert a == b


def test_answers_use_state_as_of_request(spark, case):
    folder, decoded = case
    reqs = pq.read_table(f"{folder}/prediction_requests.parquet").to_pandas()
    reqs["t"] = reqs["requested_at"].astype("int64")
    got = {r["request_id"]: r for r in S.prediction_answers(spark, folder).collect()}
    assert len(got) == len(reqs)
    for r in reqs.to_dict("records"):
        exp_in = R.parse_query(r["query"])
        row = got[r["request_id"]]
        assert row["input_valid"] == exp_in["input_valid"]
        state = _state_at(decoded, r["model_key"], r["t"])
        assert row["as_of_write_id"] == (None if state is None else state["write_id"])
        if not exp_in["input_valid"]:
            assert row["model_ready"] is None and row["purchase_probability"] is None
            continue
        ready = state is not None and state["op"] == "set" and len(state["weights"]) >= 2
        assert row["model_ready"] == ready
        if ready:
            z = state["intercept"] + state["weights"][0] * exp_in["clicks_in_session"] \
                + state["weights"][1] * exp_in["time_on_page"]
            assert close(row["purchase_probability"], R.sigmoid(z))
        else:
            assert row["purchase_probability"] == 0.0


def test_traffic_counts_add_up(spark, case):
    folder, _ = case
    total = sum(r["n_requests"] for r in S.prediction_traffic(spark, folder).collect())
    assert total == pq.read_metadata(f"{folder}/prediction_requests.parquet").num_rows


def test_probability_extremes(spark):
    from shopstream.functions.math import sigmoid

    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (-740.0,), (1000.0,)], "z double")
    got = [r[0] for r in df.select(sigmoid(F.col("z"))).collect()]
    assert got[0] == 1.0 and got[1] == 0.0 and math.isnan(got[2]) and 0 < got[3] < 1e-300 and got[4] == 1.0


def test_probe_grid_history(spark, case):
    folder, decoded = case
    probes = [(1, 2), (3, 4), (5, 6), (7, 8), (10, 12), (15, 16), (20, 22)]
    expected = {}
    for d in decoded:
        if d["well_formed"] and len(d["weights"]) >= 2:
            for c, t in probes:
                z = d["intercept"] + d["weights"][0] * c + d["weights"][1] * t
                expected[(d["write_id"], c, t)] = R.sigmoid(z)
    got = {(r["write_id"], r["clicks"], r["time_on_page"]): r["purchase_probability"]
           for r in M.probe_history(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(close(got[k], v) for k, v in expected.items())


def test_score_with_busiest_model(spark, case):
    folder, decoded = case
    counts = {}
    for d in decoded:
        counts[d["model_key"]] = counts.get(d["model_key"], 0) + 1
    key = sorted(counts, key=lambda k: (-counts[k], k))[0]
    state = _state_at(decoded, key)
    ready = state is not None and state["op"] == "set" and len(state["weights"]) >= 2
    rows = S.score_with_busiest_model(spark, folder).select(
        "model_key", "clicks_in_session", "time_on_page", "model_ready", "purchase_probability").collect()
    assert rows and all(r["model_key"] == key and r["model_ready"] == ready for r in rows)
    for r in rows[:500]:
        if ready:
            z = state["intercept"] + state["weights"][0] * r["clicks_in_session"] \
                + state["weights"][1] * r["time_on_page"]
            assert close(r["purchase_probability"], R.sigmoid(z))
        else:
            assert r["purchase_probability"] == 0.0


def test_traffic_daily_matches_answers(spark, case):
    folder, decoded = case
    reqs = pq.read_table(f"{folder}/prediction_requests.parquet").to_pandas()
    reqs["t"] = reqs["requested_at"].astype("int64")
    unit = 1_000 if "ns" in str(reqs["requested_at"].dtype) else 1
    expected = {}
    for r in reqs.to_dict("records"):
        q = R.parse_query(r["query"])
        state = _state_at(decoded, r["model_key"], r["t"])
        ready = state is not None and state["op"] == "set" and len(state["weights"]) >= 2
        day = (r["t"] // unit) // 86_400_000_000
        n, inv, nomodel, probs = expected.get((day, r["model_key"]), (0, 0, 0, []))
        n += 1
        if not q["input_valid"]:
            inv += 1
        elif not ready:
            nomodel += 1
        else:
            z = state["intercept"] + state["weights"][0] * q["clicks_in_session"] \
                + state["weights"][1] * q["time_on_page"]
            probs = probs + [R.sigmoid(z)]
        expected[(day, r["model_key"])] = (n, inv, nomodel, probs)
    got = {(r["day"].toordinal() - 719163, r["model_key"]): r for r in S.prediction_traffic(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (n, inv, nomodel, probs) in expected.items():
        row = got[k]
        assert (row["n_requests"], row["n_invalid"], row["n_no_model"]) == (n, inv, nomodel)
        if probs:
            assert close(row["mean_probability"], sum(probs) / len(probs), 1e-9)
        else:
            assert row["mean_probability"] is None


def test_encoded_text_parses_with_plain_json(spark, case):
    folder, decoded = case
    by_id = {d["write_id"]: d for d in decoded}
    rows = M.encoded_snapshots(spark, folder).collect()
    assert len(rows) == sum(1 for d in decoded if d["well_formed"])
    for r in rows:
        again = R.decode_blob("set", r["blob_out"])
        original = by_id[r["write_id"]]
        assert again["well_formed"]
        for c in ("update_count", "last_batch_size", "stream_id", "batch_id"):
            assert again[c] == original[c]
        assert all(close(a, b, 0) for a, b in zip(again["weights"], original["weights"]))
        assert close(again["intercept"], original["intercept"], 0)
