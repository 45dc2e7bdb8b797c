"""Page links and chances to buy against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopstream.operators.paths import chance_to_buy, page_links
from shopstream.plans import behaviour
from tests import brute as B

HALF_HOUR = 1800 * 1_000_000
START = datetime(2026, 3, 2, 9, 50, tzinfo=timezone.utc)


def plain_chances(events):
    """(views, bought next, chance) by page from (user, micros, partition, offset, url, action)."""
    by_user = defaultdict(list)
    for user, *event in events:
        by_user[user].append(event)
    follows = defaultdict(Counter)
    for own in by_user.values():
        last, page = None, None
        for at, _, _, url, action in sorted(own, key=lambda e: e[:3]):
            if page is not None and at - last > HALF_HOUR:
                follows[page]["end",] += 1
                page = None
            last = at
            if action == "purchase" or url is not None:
                step = ("bought",) if action == "purchase" else ("page", url.split("?")[0])
                if page is not None:
                    follows[page][step] += 1
                page = None if action == "purchase" else step[1]
        if page is not None:
            follows[page]["end",] += 1
    number = {page: i for i, page in enumerate(follows)}
    views = np.array([sum(c.values()) for c in follows.values()])
    bought = np.array([c["bought",] for c in follows.values()])
    links = [(number[p], number[step[1]], n / c.total()) for p, c in follows.items() for step, n in c.items() if step[0] == "page"]
    source, target, share = (np.array(column) for column in zip(*links))
    chance = np.zeros(len(number))
    for _ in range(3000):
        chance = bought / views + np.bincount(source.astype(int), share * chance[target.astype(int)], len(number))
    return {p: (views[i], bought[i], chance[i]) for p, i in number.items()}


def check(found, wanted):
    found = {r.page: r for r in found}
    assert found.keys() == wanted.keys()
    for page, (views, bought, chance) in wanted.items():
        assert (found[page].n_views, found[page].n_bought_next) == (views, bought)
        assert found[page].chance == pytest.approx(chance, abs=1e-6)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_chances_of_the_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    records = pq.read_table(f"{folder}/topic_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    seen, events = set(), []
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        event = B.R.decode_value(r["value"])
        if r["value"] not in seen and event["user_id"] is not None and event["event_time_micros"] is not None:
            events.append((event["user_id"], event["event_time_micros"], r["partition"], r["offset"], event["url"], event["action"]))
        seen.add(r["value"])
    check(behaviour.purchase_chance_by_page(spark, folder).collect(), plain_chances(events))


def table(spark, events):
    """Made-up events: (user, minutes, url, action)."""
    rows = [(u, None if m is None else START + timedelta(minutes=m), 0, i, url, a) for i, (u, m, url, a) in enumerate(events)]
    return rows, spark.createDataFrame(
        rows, "user_id long, event_time timestamp, partition int, offset long, url string, action string")


def test_small_paths(spark):
    events = [
        (1, 0, "/a?x=1", "view"), (1, 5, None, "scroll"), (1, 5, "/b", "view"), (1, 35, "/pay", "purchase"), (1, 36, "/a", "view"),
        (2, 0, "/a", "view"), (2, 30, None, "view"), (2, 60, "/a", None), (2, 91, "/b", "purchase"),  # a pause of 31 minutes
        (3, 0, "/a", "view"), (3, 1, "/a", "view"), (3, 2, "/c", "click"), (3, 3, "/d", "view"), (3, 200, "/d", "view"), (3, 201, "", "view"),
        (4, 0, None, "purchase"), (None, 0, "/x", "view"), (5, None, "/x", "view"), (6, 0, None, "view")]
    rows, frame = table(spark, events)
    known = [(u, int(t.timestamp()) * 1_000_000, *rest) for u, t, *rest in rows if u is not None and t is not None]
    check(chance_to_buy(page_links(frame)).collect(), plain_chances(known))
    assert chance_to_buy(page_links(frame.limit(0))).count() == 0


def test_long_circles_settle(spark):
    """One visit goes round the same pages for hours and buys at last; another one leaves."""
    pages = [f"/{i % 7}" for i in range(400)]
    rows, frame = table(spark, [*((1, i, p, "view") for i, p in enumerate(pages)), (1, 400, None, "purchase"), (2, 0, "/3", "view")])
    known = [(u, int(t.timestamp()) * 1_000_000, *rest) for u, t, *rest in rows]
    check(chance_to_buy(page_links(frame)).collect(), plain_chances(known))
