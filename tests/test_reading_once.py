"""Jobs that read each log once, keys that hold most rows, and tables that appear together."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopstream.live import ingest
from shopstream.live.topic import micro_batch_log
from shopstream.operators.asof import previous_in_key
from shopstream.plans import models, serving
from shopstream.sources.tables import INGEST_SCHEMA, TOPIC_SCHEMA, read_stream


@pytest.mark.parametrize("job", [serving.prediction_answers, serving.prediction_traffic, models.model_drift])
def test_stored_input_replaces_the_scans(spark, sf0001, job):
    """The logs are scanned and parsed when the input is stored, and not again by the as-of join."""
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan and "parse_json" not in plan


def test_one_key_with_most_rows(spark):
    """Made-up versions of which nine in ten share a key: each finds the one before it."""
    rng, start = random.Random(2), datetime(2026, 3, 2)
    rows = [(i, "busy" if rng.random() < 0.9 else f"k{i % 5}", start + timedelta(minutes=rng.randrange(5000)))
            for i in range(3000)]
    table = spark.createDataFrame(rows, "i long, key string, at timestamp")
    found = {r.i: r.previous for r in previous_in_key(table, ["key"], "at", "i", F.col("i")).collect()}
    last, wanted = {}, {}
    for i, key, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        wanted[i], last[key] = last.get(key), i
    assert found == wanted


def test_events_and_rejections_appear_together(spark, tmp_path, monkeypatch):
    """The job dies between its two tables: neither shows anything until it has been started again."""
    rows = [(i, datetime(2026, 3, 2), "p", None, body) for i, body in enumerate(
        ['{"user_id": 1, "url": "/", "action": "view", "session_id": "s", "timestamp": 1772409600}', "[]"])]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(rows, INGEST_SCHEMA).coalesce(1).write.parquet(source)
    run = lambda: ingest.start_ingest(read_stream(spark, source, "ingest_requests"), out, str(tmp_path / "checkpoint"),
                                      trigger={"availableNow": True}).awaitTermination()
    sizes = lambda: (ingest.read_published(spark, out).count(), ingest.read_quarantine(spark, out).count())

    def fail(verdicts):
        raise RuntimeError("stopped between the tables")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "published_rows", fail)
        with pytest.raises(StreamingQueryException):
            run()
    assert spark.read.parquet(f"{out}/quarantine").count() == 1 and sizes() == (0, 0)
    run()
    assert sizes() == (1, 1)


def test_an_empty_micro_batch_is_logged(spark):
    assert [tuple(r) for r in micro_batch_log(spark.createDataFrame([], TOPIC_SCHEMA), 7).collect()] == [(7, 0, 0, 0, "empty")]
