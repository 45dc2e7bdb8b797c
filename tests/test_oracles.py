"""Topic jobs against their DuckDB statements, on the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.plans import topic

CASES = [
    ("session_features", topic.topic_session_features, topic.SESSION_FEATURES_SQL),
    ("user_activity_features", topic.topic_user_activity, topic.USER_ACTIVITY_SQL),
    ("window_conversion_summary", topic.topic_window_conversion, topic.WINDOW_CONVERSION_SQL),
    ("batch_log", topic.topic_batch_log, topic.BATCH_LOG_SQL),
    ("decode_quality_hourly", topic.topic_decode_quality, topic.DECODE_QUALITY_SQL),
    ("score_sessions", topic.topic_score_sessions, topic.SCORE_SESSIONS_SQL),
    ("gradient_at_model", topic.topic_gradient, topic.GRADIENT_SQL),
    ("session_sample", topic.topic_session_sample, topic.SESSION_SAMPLE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v
    return v


def _duck_rows(folder: str, sql: str, cols: list[str]) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW topic_messages AS SELECT * FROM read_parquet('{folder}/topic_messages.parquet')")
    rel = con.sql(f"SELECT * FROM ({sql}) q")
    names = rel.columns
    select = ", ".join(f"epoch_us({c}) AS {c}" if str(t).startswith("TIMESTAMP") else c
                       for c, t in zip(names, rel.types))
    rows = con.sql(f"SELECT {select} FROM ({sql}) q").fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def _spark_rows(df, cols: list[str]) -> list:
    exprs = [F.unix_micros(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, T.TimestampType)
             else F.col(c) for c in cols]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*exprs).collect()), key=repr)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    cols = df.columns
    assert _spark_rows(df, cols) == _duck_rows(folder, sql, cols)
