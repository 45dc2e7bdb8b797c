"""Windows of a topic that arrives in parts, with late events and wrong clocks."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopstream.live import windows
from shopstream.operators.decode import decode_events
from shopstream.operators.features import session_features
from shopstream.plans import streams, topic
from shopstream.session import new_run_dir
from shopstream.sources.tables import TOPIC_SCHEMA, read_stream

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def deliver(spark, path: str, events: list[tuple]) -> None:
    """Add one file of made-up events: (seconds of arrival, seconds of event time, session, action)."""
    rows = [(0, i + int(at), START + timedelta(seconds=at), 0, "shop-events", None, bytearray(json.dumps(
        {"user_id": 1, "url": "/", "action": action, "session_id": session,
         "timestamp": int(START.timestamp()) + stamp if stamp < 10**12 else stamp}).encode()))
        for i, (at, stamp, session, action) in enumerate(events)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def as_rows(features) -> list[tuple]:
    return sorted(map(tuple, features.select(F.unix_seconds("window_start"), "session_id", "clicks_in_session",
                                             "time_on_page", "label").collect()), key=repr)


def run(spark, root: str) -> int:
    query = windows.start_window_features(read_stream(spark, f"{root}/topic", "topic_messages", max_files_per_trigger=1),
                                          f"{root}/out", f"{root}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return query.lastProgress["batchId"]


HOUR, DAY = 3600, 86400
PARTS = [
    # a click stamped three hours ahead, one stamped two days ahead, and one in milliseconds
    [(10, 3 * HOUR + 10, "a", "click"), (20, 2 * DAY, "b", "click"), (30, int(START.timestamp()) * 1000, "c", "click"),
     (40, 40, "d", "click"), (50, 50, None, "view")],
    [(290, 290, "d", "purchase"), (400, 400, "d", "click"), (500, 100, "d", "scroll")],
    [(3 * HOUR + 40, 3 * HOUR + 40, "a", "purchase")],
    [(2 * DAY + 60, 2 * DAY + 60, "b", "purchase"), (2 * DAY + 70, int(START.timestamp()) * 1000 + 1, "c", "view")],
]


def test_windows_of_parts_come_out_once_and_whole(spark):
    root = new_run_dir(spark, "test-windows")
    for i, part in enumerate(PARTS):
        deliver(spark, f"{root}/topic", part)
        last = run(spark, root)  # stopped and started again after each part
        found = as_rows(windows.read_window_features(spark, f"{root}/out"))
        assert len(found) == len({row[:2] for row in found}) == [0, 0, 3, 4][i]
    windows.finish_window_features(spark, f"{root}/out", last)
    batch = session_features(decode_events(spark.read.parquet(f"{root}/topic")))
    start = int(START.timestamp())
    found = as_rows(windows.read_window_features(spark, f"{root}/out"))
    assert found == as_rows(batch)
    assert (start + 3 * HOUR, "a", 1, 30, 1) in found and (start + 2 * DAY, "b", 1, 60, 1) in found


def test_events_after_their_window_has_closed_are_set_apart(spark):
    root = new_run_dir(spark, "test-windows")
    for part in ([(1, 1, "a", "click")], [(HOUR, HOUR, "b", "view")], [(HOUR + 1, 2, "a", "click")]):
        deliver(spark, f"{root}/topic", part)
        run(spark, root)
    assert as_rows(windows.read_window_features(spark, f"{root}/out")) == [(int(START.timestamp()), "a", 1, 0, 0)]
    assert spark.read.parquet(f"{root}/out/late").select("session_id", "clicks_in_session").collect() == [("a", 1)]


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_streamed_windows_equal_the_table(spark, request, name):
    folder = request.getfixturevalue(name)
    streamed, batch = streams.closed_session_features(spark, folder), topic.topic_session_features(spark, folder)
    assert streamed.columns == batch.columns and streamed.count() == batch.count()
    assert streamed.exceptAll(batch).isEmpty()
