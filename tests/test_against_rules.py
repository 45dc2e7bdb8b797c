"""Row-by-row comparison of the jobs with the plain-Python rules."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstream.operators.decode import decode_events
from shopstream.operators.models import decode_snapshots
from shopstream.operators.scoring import check_prediction_inputs
from shopstream.operators.validate import validate_requests
from shopstream.sources.tables import read_table
from tests import rules as R


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) <= 1e-12 * max(1.0, abs(a))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _compare(spark_rows: dict, expected: dict, fields: list[str]) -> list:
    assert spark_rows.keys() == expected.keys()
    bad = []
    for key, exp in expected.items():
        got = spark_rows[key]
        for f in fields:
            if not _same(got[f], exp[f]):
                bad.append((key, f, got[f], exp[f]))
    return bad


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_decode_matches_rules(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    raw = pq.read_table(f"{folder}/topic_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    expected = {(r["partition"], r["offset"]): R.decode_value(r["value"]) for r in raw}
    got = (decode_events(read_table(spark, folder, "topic_messages"))
           .select("partition", "offset", "user_id", "url", "action", "session_id",
                   F.unix_micros("event_time").alias("event_time_micros"), "amount", "malformed")
           .collect())
    rows = {(r["partition"], r["offset"]): r.asDict() for r in got}
    bad = _compare(rows, expected, ["user_id", "url", "action", "session_id", "event_time_micros",
                                    "amount", "malformed"])
    assert not bad, bad[:10]


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_validation_matches_rules(spark, request, folder_fixture, strict):
    folder = request.getfixturevalue(folder_fixture)
    raw = pq.read_table(f"{folder}/ingest_requests.parquet").to_pylist()
    expected = {r["request_id"]: R.validate_body(r["body"], r["content_type"], strict) for r in raw}
    got = validate_requests(read_table(spark, folder, "ingest_requests"), strict).collect()
    rows = {r["request_id"]: r.asDict() for r in got}
    bad = _compare(rows, expected, ["accepted", "errors", "user_id", "url", "action", "session_id",
                                    "timestamp", "amount"])
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_snapshot_decode_matches_rules(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    raw = pq.read_table(f"{folder}/model_snapshots.parquet").to_pylist()
    expected = {r["write_id"]: R.decode_blob(r["op"], r["blob"]) for r in raw}
    got = decode_snapshots(read_table(spark, folder, "model_snapshots")).collect()
    rows = {r["write_id"]: r.asDict() for r in got}
    bad = _compare(rows, expected, ["well_formed", "weights", "intercept", "update_count",
                                    "last_batch_size", "last_accuracy", "stream_id", "batch_id"])
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_query_parsing_matches_rules(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    raw = pq.read_table(f"{folder}/prediction_requests.parquet").to_pylist()
    expected = {r["request_id"]: R.parse_query(r["query"]) for r in raw}
    got = check_prediction_inputs(read_table(spark, folder, "prediction_requests")).collect()
    rows = {r["request_id"]: r.asDict() for r in got}
    bad = _compare(rows, expected, ["clicks_in_session", "time_on_page", "errors", "input_valid"])
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_rejections_daily_match_rules(spark, request, folder_fixture):
    from shopstream.plans.ingest import ingest_rejections_daily

    folder = request.getfixturevalue(folder_fixture)
    raw = pq.read_table(f"{folder}/ingest_requests.parquet").to_pandas()
    expected = {}
    for r in raw.to_dict("records"):
        verdict = R.validate_body(r["body"], r["content_type"])
        day = r["received_at"].value // 86_400_000_000_000  # pandas timestamps hold nanoseconds
        for e in set(verdict["errors"]):
            expected[(day, e)] = expected.get((day, e), 0) + 1
    got = {(r["day"].toordinal() - 719163, r["error"]): r["n_requests"]
           for r in ingest_rejections_daily(spark, folder).collect()}
    assert got == expected
