"""The page model against Newton's method on plain-Python features."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from pyspark.sql import functions as F

from shopstream.operators.pages import WEEKDAYS, fit_pages, page_examples
from tests import brute as B


def plain_examples(folder: str) -> list[tuple[dict[str, float], int]]:
    events = B.decoded_events(folder)
    pages = defaultdict(set)
    for e in events[events.event_time_micros.notna()].itertuples():
        if isinstance(e.url, str) and e.action != "purchase":
            at = int(e.event_time_micros)
            pages[at - at % B.FIVE_MIN, e.session_id if isinstance(e.session_id, str) else None].add(e.url.split("?")[0])
    last, out = {}, []
    for f in B.session_features(events).sort_values("window_start").itertuples():
        start = int(f.window_start)
        row = {"clicks_in_session": f.clicks_in_session, "time_on_page": f.time_on_page, "intercept": 1,
               "recency": B.FIVE_MIN / (start - last[f.session_id]) if f.session_id in last else 0.0,
               f"weekday={(start // (24 * B.HOUR) + 3) % 7 + 1}": 1,
               **{f"page={page}": 1 for page in pages[start, f.session_id]}}
        last[f.session_id] = start
        out.append(({k: float(v) for k, v in row.items() if v}, int(f.label)))
    return out


def test_one_label_and_no_pages(spark):
    time = datetime(2026, 3, 2, tzinfo=timezone.utc)
    schema = "event_time timestamp, session_id string, action string, url string"
    rows = [(time, "a", "purchase", "/x"), (time, "b", "click", None), (time, None, None, None)]
    examples = page_examples(spark.createDataFrame(rows, schema)).cache()
    assert {r.feature for r in fit_pages(examples).collect()} == {"intercept", "clicks_in_session", "weekday=1"}
    assert fit_pages(examples.where("label = 0")).count() == 0 and fit_pages(examples.limit(0)).count() == 0


def test_few_jobs_fit_many_pages(spark):
    """Each job reads all examples, so their number decides how long a large shop waits."""
    draw = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) for k in range(6)]  # made-up sessions
    examples = spark.range(4000).select(
        (draw[0] % 6).cast("double").alias("clicks_in_session"), (draw[1] % 300).cast("double").alias("time_on_page"),
        (1 / (1 + draw[2] % 9)).alias("recency"),
        *[(F.col("id") % 7 == day).cast("double").alias(name) for day, name in enumerate(WEEKDAYS)],
        F.array_distinct(F.array(*[F.concat(F.lit("/p/"), F.col("id") * k % 9001) for k in (1, 2, 3)],
                                 F.concat(F.lit("/c/"), draw[3] % 5))).alias("pages"),
        (draw[4] < 50 + draw[1] % 300 / 3 + 40 * (draw[3] % 5)).cast("double").alias("label")).cache()
    examples.count()
    spark.sparkContext.setJobGroup("fit-many-pages", "fit")
    try:
        found = {r.feature: r.weight for r in fit_pages(examples).collect()}
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("fit-many-pages")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) > 5000 and found["page=/c/4"] > found["page=/c/0"]
    assert 0 < len(jobs) < 50
