"""Hand-built rows for the rules' corner cases (all rows made up for the tests)."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopstream.functions.querystring import parse_signed_long
from shopstream.functions.timeutil import epoch_micros
from shopstream.operators.decode import decode_events, with_batch_id
from shopstream.operators.features import session_features
from shopstream.operators.learning import Model
from shopstream.operators.models import decode_snapshots, latest_state, model_report
from shopstream.operators.trainer import ModelTable, train_batches
from shopstream.operators.validate import validate_requests
from shopstream.sources.sinks import published_rows
from shopstream.sources.tables import read_if_present, read_stream
from shopstream.live.training import finish_hourly_training, late_events, start_hourly_training

BASE = 1721000100  # a five-minute boundary


def _topic(spark, events):
    rows = []
    for i, (session, action, offset) in enumerate(events):
        value = None if offset is None else {"user_id": 1, "url": "/", "action": action,
                                             "session_id": session, "timestamp": BASE + offset}
        if value is not None and offset == "null":
            value["timestamp"] = None
        rows.append((0, i, json.dumps(value).encode() if value is not None else b"{}"))
    return (spark.createDataFrame(rows, "partition int, offset bigint, value binary")
            .withColumn("timestamp", F.current_timestamp()))


def test_session_feature_examples(spark):
    # made-up sessions: s3 crosses a window boundary, s5 has no event time
    events = [("s1", "click", 0), ("s1", "click", 10), ("s1", "view", 20), ("s1", "purchase", 30),
              ("s2", "click", 5), ("s3", "click", 299), ("s3", "purchase", 300),
              ("s4", "view", 1), ("s4", "scroll", 61), (None, "click", 2)]
    df = _topic(spark, events).unionByName(
        spark.createDataFrame([(0, 99, json.dumps({"action": "click", "session_id": "s5",
                                                   "timestamp": None}).encode())],
                              "partition int, offset bigint, value binary")
        .withColumn("timestamp", F.current_timestamp()))
    got = {(r["session_id"], int(r["window_start"].timestamp()) - BASE):
           (r["clicks_in_session"], r["time_on_page"], r["label"])
           for r in session_features(decode_events(df)).collect()}
    assert got == {("s1", 0): (2, 30, 1), ("s2", 0): (1, 0, 0), ("s3", 0): (1, 0, 0),
                   ("s3", 300): (0, 0, 1), ("s4", 0): (0, 60, 0), (None, 0): (1, 0, 0)}


def test_validation_examples(spark):
    good = {"user_id": 618, "url": "/lamps", "action": "click", "session_id": "s-77", "timestamp": 1733000005}
    cases = {  # made-up request bodies
        1: (json.dumps(good), None, True, []),
        2: (json.dumps({**good, "user_id": "7"}), "application/json", True, []),
        3: (json.dumps({**good, "user_id": 7.0}), "Application/JSON; charset=utf-8", True, []),
        4: (json.dumps({**good, "user_id": 1.5}), None, False, ["user_id"]),
        5: (json.dumps({**good, "session_id": 5}), None, False, ["session_id"]),
        6: (json.dumps({**good, "action": "Click"}), None, False, ["action"]),
        7: (json.dumps({**good, "user_id": True}), None, False, ["user_id"]),
        8: (json.dumps({**good, "user_id": 3000000000}), None, True, []),
        9: (json.dumps({**good, "timestamp": 1733000005000}), None, False, ["timestamp"]),
        10: ("not json", None, False, ["body"]),
        11: (json.dumps(good), "text/plain", False, ["body"]),
        12: (json.dumps({**good, "extra": 1, "amount": "12.5"}), None, True, []),
        13: (json.dumps({**good, "action": "purchase"}), None, True, []),
        14: (json.dumps({"url": 3}), None, False, ["user_id", "url", "action", "session_id", "timestamp"]),
        15: ('  {"user_id": 1, "user_id": 2, "url": "/x", "action": "view", "session_id": "s", "timestamp": 5}\n',
             None, True, []),
        16: (json.dumps(good) + " trailing", None, False, ["body"]),
        17: (json.dumps(good) * 2, None, False, ["body"]),
        18: (json.dumps(good) + "]", None, False, ["body"]),
        19: (json.dumps(good) + ', "end"]', None, False, ["body"]),
        20: (json.dumps({**good, "user_id": "123\n"}), None, False, ["user_id"]),
        21: (json.dumps({**good, "amount": "1e999"}), None, False, ["amount"]),
    }
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in cases.items()],
                               "request_id bigint, body string, content_type string")
    got = {r["request_id"]: r for r in validate_requests(df).collect()}
    for k, (_, _, accepted, errors) in cases.items():
        assert got[k]["accepted"] is accepted and got[k]["errors"] == errors, k
    assert got[2]["user_id"] == 7 and got[8]["user_id"] == 3000000000 and got[12]["amount"] == 12.5
    assert got[15]["user_id"] == 2
    strict = {r["request_id"]: r for r in validate_requests(df, require_amount=True).collect()}
    assert strict[13]["errors"] == ["amount"] and strict[1]["accepted"]


def test_published_json_round_trip(spark):
    body = json.dumps({"user_id": 7, "url": "/p/café?q=ü", "action": "purchase",
                       "session_id": "q-9", "timestamp": 1733000020, "amount": 12.5})
    df = spark.createDataFrame([(1, body, None), (2, body.replace(', "amount": 12.5', ""), None)],
                               "request_id bigint, body string, content_type string")
    rows = {r["request_id"]: r for r in published_rows(validate_requests(df)).collect()}
    first = json.loads(rows[1]["value"])
    assert list(first) == ["user_id", "url", "action", "session_id", "timestamp", "amount"]
    assert first["url"] == "/p/café?q=ü" and first["amount"] == 12.5
    assert json.loads(rows[2]["value"])["amount"] is None


def test_snapshot_corner_cases(spark):
    rows = [  # made-up state-store writes
        (1, 1, "a", "set", '{"weights": [0.5], "intercept": NaN, "meta": {"update_count": 3}}'),
        (2, 2, "a", "set", '{"w": [1, 2], "b": 0}'),
        (3, 1, "b", "set", '{"weights": [1, 2, 3], "intercept": -Infinity, "meta": {"update_count": "4"}}'),
        (4, 2, "b", "delete", None),
        (5, 1, "c", "set", '{"weights": [1, "2"], "intercept": 1}'),
        (6, 1, "d", "set", '{"weights": [1, 2], "intercept": 1}'),
        (7, 1, "d", "set", '{"weights": [3, 4], "intercept": 2}'),
    ]
    df = spark.createDataFrame(rows, "write_id bigint, t int, model_key string, op string, blob string") \
        .withColumn("written_at", F.timestamp_seconds(F.col("t"))).drop("t")
    decoded = {r["write_id"]: r for r in decode_snapshots(df).collect()}
    assert decoded[1]["well_formed"] and math.isnan(decoded[1]["intercept"]) and decoded[1]["update_count"] == 3
    assert not decoded[2]["well_formed"] and decoded[3]["update_count"] is None
    assert decoded[3]["intercept"] == float("-inf") and not decoded[5]["well_formed"]
    report = {r["model_key"]: r for r in model_report(latest_state(decode_snapshots(df))).collect()}
    assert report["a"]["weights"] == {"clicks_in_session": 0.5} and report["a"]["update_count"] == 3
    assert report["b"]["exists"] is False and report["b"]["update_count"] == 0 and report["b"]["weights"] is None
    assert report["c"]["exists"] is False
    # equal write times: the larger write id wins
    assert report["d"]["weights"] == {"clicks_in_session": 3.0, "time_on_page": 4.0}


def test_one_step_example(spark):
    from shopstream.operators.learning import Model, sgd_step, sgd_fold_expr

    rows = spark.createDataFrame([(2, 30, 1), (1, 0, 0), (0, 60, 0)],
                                 "clicks_in_session bigint, time_on_page bigint, label int")
    start = Model(weights=(0.12, -0.04), intercept=-0.9069, update_count=17)
    stepped = sgd_step(rows, start)
    assert [round(w, 8) for w in stepped.weights] == [0.14359606, 0.35773435]
    assert round(stepped.intercept, 8) == -0.89826785 and stepped.update_count == 18
    # the batched fold gives the same step
    agg = rows.agg(F.collect_list(F.struct(
        F.col("clicks_in_session").cast("double").alias("x0"), F.col("time_on_page").cast("double").alias("x1"),
        F.col("label").cast("double").alias("y"))).alias("rows"))
    folded = agg.select(F.array(F.struct(F.lit(1).cast("bigint").alias("batch_id"), "rows")).alias("batches")) \
        .select(F.expr(sgd_fold_expr(start, "batches")).alias("outs")).first()["outs"]
    assert round(folded[0]["w0"], 8) == 0.14359606 and round(folded[0]["w1"], 8) == 0.35773435
    assert round(folded[0]["b"], 8) == -0.89826785 and folded[0]["uc"] == 18


def test_score_examples(spark):
    from shopstream.operators.learning import Model
    from shopstream.operators.scoring import score_with_model

    probes = [(1, 2, 0.295900), (3, 4, 0.330284), (5, 6, 0.366584), (7, 8, 0.404464),
              (10, 12, 0.453411), (15, 16, 0.562939), (20, 22, 0.648648), (5, 180, 0.000549)]
    df = spark.createDataFrame([(c, t) for c, t, _ in probes], "clicks_in_session bigint, time_on_page bigint")
    model = Model(weights=(0.12, -0.04), intercept=-0.9069)
    got = {(r[0], r[1]): r["purchase_probability"] for r in score_with_model(df, model).collect()}
    for c, t, p in probes:
        assert round(got[(c, t)], 6) == p
    none = score_with_model(df, None).collect()
    assert all(r["model_ready"] is False and r["purchase_probability"] == 0.0 for r in none)
    flags = score_with_model(spark.createDataFrame([(0, 5), (1, -1), (1, 0)], "clicks_in_session bigint, "
                                                   "time_on_page bigint"), model).collect()
    assert [r["input_valid"] for r in flags] == [False, False, True]


def test_ingest_retries_against_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from shopstream.plans.ingest import ingest_retries

    folder = sf001
    raw = pq.read_table(f"{folder}/ingest_requests.parquet").to_pandas()
    raw["us"] = raw["received_at"].astype("int64") // (1_000 if "ns" in str(raw["received_at"].dtype) else 1)
    raw = raw.sort_values(["us", "request_id"])
    last, rows = {}, []
    for r in raw.itertuples():
        prev = last.get(r.body) if r.body is not None else None
        rows.append((r.us // 86_400_000_000, prev is not None and (r.us - prev) <= 30_000_000))
        if r.body is not None:
            last[r.body] = r.us
    expected = {}
    for day, retry in rows:
        n, k = expected.get(day, (0, 0))
        expected[day] = (n + 1, k + int(retry))
    got = {(r["day"].toordinal() - 719163): (r["n_requests"], r["n_retries"])
           for r in ingest_retries(spark, folder).collect()}
    assert got == expected


def test_snapshot_text_is_one_object(spark):
    good = '{"weights": [1, 2], "intercept": %s, "meta": {"stream_id": "%s"}}'
    blobs = {good % ("1", "a +Infinity INF"): True, good % ("-Infinity", "a"): True, good % ("+Infinity", "a"): False,
             good % ("INF", "a"): False, good % ("1", "a") + " more": False, good % ("1", 'a\\" +I'): True}
    rows = [(i, "k", "set", blob) for i, blob in enumerate(blobs)]
    df = spark.createDataFrame(rows, "write_id bigint, model_key string, op string, blob string") \
        .withColumn("written_at", F.current_timestamp())
    got = {r["write_id"]: r["well_formed"] for r in decode_snapshots(df).collect()}
    assert list(got[i] for i in range(len(rows))) == list(blobs.values())


def test_extreme_event_times_do_not_end_the_query(spark):
    rows = [(json.dumps({"session_id": "s", "action": "click", "timestamp": t}).encode(),)
            for t in (9223372036853, -9223372036853, 600)]
    df = spark.createDataFrame(rows, "value binary").select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "value",
        F.current_timestamp().alias("timestamp"))
    found = session_features(decode_events(df)).select(F.unix_seconds("window_start").alias("s"), "clicks_in_session")
    assert (600, 1) in {tuple(r) for r in found.collect()} and found.count() >= 2


def test_final_newline_is_no_digit(spark):
    got = spark.createDataFrame([("5",), ("5\n",), ("-7",)], "t string").select(parse_signed_long(F.col("t"))).collect()
    assert [r[0] for r in got] == [5, None, -7]


def test_unreadable_tables_are_errors(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), "a int").count() == 0
    with pytest.raises(Exception):
        read_if_present(spark, "nosuchstore://bucket/table", "a int").count()


def test_models_that_are_not_finite_are_refused(spark, tmp_path):
    table = ModelTable(spark, str(tmp_path / "models"))
    with pytest.raises(ArithmeticError):
        table.append_many([(1, Model(weights=(float("nan"), 1.0), intercept=0.0), "s", 1, 0)])
    assert table.latest() is None


def test_partitions_that_arrive_one_after_the_other(spark, tmp_path):
    """Made-up records of two topic partitions: the stream trains on the same events as a replay."""
    def records(partition: int) -> list[tuple]:
        return [(partition, h * 10 + k, datetime(2026, 3, 2, h, 5 + k, partition), json.dumps(
            {"user_id": k, "url": "/x", "action": ("purchase", "click", "click")[k], "session_id": f"{partition}{k}",
             "timestamp": 1772409600 + 3600 * h + 60 * k}).encode()) for h in range(4) for k in range(3)]

    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    for partition in (0, 1):
        spark.createDataFrame(records(partition), schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    origin, zero = epoch_micros("2026-03-02T00:00:00Z"), Model(weights=(0.0, 0.0), intercept=0.0)
    streamed = ModelTable(spark, str(tmp_path / "streamed"))
    source = read_stream(spark, str(tmp_path / "in"), "topic_messages", max_files_per_trigger=1)
    start_hourly_training(source, streamed, "s", str(tmp_path / "ckpt"), str(tmp_path / "work"), origin, [0, 1],
                          start=zero, trigger={"availableNow": True}).awaitTermination()
    assert streamed.read().count() == 3 and streamed.newest_batch("s") == 2  # the last hour is still open
    finish_hourly_training(spark, streamed, "s", str(tmp_path / "work"), start=zero)
    replayed = ModelTable(spark, str(tmp_path / "replayed"))
    events = with_batch_id(decode_events(spark.read.parquet(str(tmp_path / "in"))), "broker_time", origin,
                           3_600_000_000)
    train_batches(events, replayed, start=zero, stream_id="s", work_dir=str(tmp_path / "replay"))
    wanted = {r.batch_id: (r.weights, r.last_batch_size) for r in replayed.read().collect()}
    found = {r.batch_id: (r.weights, r.last_batch_size) for r in streamed.read().collect()}
    assert found.keys() == wanted.keys() and {n for _, n in found.values()} == {6}
    assert all(found[b][0] == pytest.approx(wanted[b][0]) for b in wanted)
    assert late_events(spark, str(tmp_path / "work")).count() == 0
