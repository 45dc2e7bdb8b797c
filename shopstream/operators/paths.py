"""Paths through the shop: which page follows which, and how often they end in a purchase.

The chance to buy from a page is the mean, over its views, of 1 where a purchase
comes next, 0 where the visit ends, and the next page's chance elsewhere: one linear
equation for each page. Most pages are seen once or always lead to the same place.
They take over the chance of the place they lead to, which joins of doubling reach
find, so only pages where paths part are left to solve. There the equations are
applied again and again, and each turn combines the last few results so that the
remaining errors cancel (Anderson's acceleration). Chances stay in tables; the driver
sees the products of a few columns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeutil import MICROS_PER_HOUR, bucket_index
from shopstream.operators.visits import PAUSE_MINUTES, numbered_parts
from shopstream.session import stored

# Earlier results that a turn combines, the largest change at which the turns end, and their limit.
MEMORY, TOLERANCE, MAX_TURNS = 6, 1e-8, 1000


def page_links(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """How often each page was followed by what: ``page``, ``next_page``, ``bought``, ``n``.

    ``next_page`` is null where a purchase (``bought``) or the visit's end came
    next. A page is a url without its query string. Events of other kinds without a
    url are passed over, but count for the pauses that part visits, as do all events
    with a user and a time. Users are handled hour by hour, then the hours of a user
    are joined, so a user with a tenth of all events is spread over many tasks.
    """
    pause, order = pause_minutes * 60 * 1_000_000, ["event_time", "partition", "offset"]
    bought = F.col("action").eqNullSafe("purchase")
    step = F.when(bought | F.col("url").isNotNull(), F.struct(
        F.when(~bought, F.substring_index("url", "?", 1)).alias("page"), bought.alias("bought")))
    known = events.where("user_id is not null and event_time is not null") \
        .select("user_id", *order, step.alias("step"), bucket_index(F.col("event_time"), MICROS_PER_HOUR).alias("hour"))

    def following(what: str, by: list[str], by_time: list[str]) -> Column:
        """The nearest later value of the group; read backwards, so that each row is visited once."""
        backwards = Window.partitionBy(*by).orderBy(*[F.col(c).desc() for c in by_time])
        return F.last(what, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))

    piece = ["user_id", "hour", "part"]
    steps = numbered_parts(known, ["user_id", "hour"], order, F.col("event_time"), "event_time", pause)
    inside = steps.withColumn("next", following("step", piece, order)).where("next is not null")
    placed = F.when(F.col("step").isNotNull(), F.struct(*order, "step"))
    pieces = steps.groupBy(*piece).agg(F.min("event_time").alias("start"), F.max("event_time").alias("end"),
                                       F.min(placed)["step"].alias("first"), F.max(placed)["step"].alias("step")).drop("part")
    across = numbered_parts(pieces, ["user_id"], ["start"], F.col("start"), "end", pause) \
        .withColumn("next", following("first", ["user_id", "part"], ["start"]))
    return inside.select("step", "next").union(across.select("step", "next")).where("step.page is not null") \
        .groupBy(F.col("step.page").alias("page"), F.col("next.page").alias("next_page"),
                 F.coalesce("next.bought", F.lit(False)).alias("bought")).agg(F.count("*").alias("n"))


def _ends_of_single_ways(links: DataFrame) -> DataFrame:
    """Pages that always lead to the same: ``page``, and where that way ends.

    That is a page where paths part (``end``), or null with ``chance`` 1 for a
    purchase and 0 for the end of the visit. Such ways never run in a circle,
    because every visit ends.
    """
    ways = stored(links.groupBy("page").agg(F.count("*").alias("ways"), F.first("next_page").alias("end"),
                                            F.first("bought").cast("double").alias("chance"))
                  .where("ways = 1").drop("ways"), "single-ways")
    while True:
        ahead = ways.select(F.col("page").alias("end"), F.col("end").alias("end2"), F.col("chance").alias("chance2"),
                            F.lit(True).alias("on"))
        moved = stored(ways.join(ahead, "end", "left").select(
            "page", F.when(F.col("on"), F.col("end2")).otherwise(F.col("end")).alias("end"),
            F.when(F.col("on"), F.col("chance2")).otherwise(F.col("chance")).alias("chance"), "on"), "single-ways")
        ways = moved.drop("on")
        if moved.where("on").isEmpty():
            return ways


def _solve(constants: DataFrame, links: DataFrame) -> DataFrame:
    """``page`` and ``chance`` with chance = constant + the sum of share * chance of ``end`` over the page's links."""
    state = constants.select("page", "constant", F.array("constant").alias("results"), F.array("constant").alias("changes"))
    mix = [1.0]  # the chances start at zero, of which the constants are the first result
    for _ in range(MAX_TURNS):
        now = sum((F.lit(float(m)) * F.get("results", F.lit(i)) for i, m in enumerate(mix)), F.lit(0.0))
        current = state.withColumn("chance", now)
        onward = links.join(current.select(F.col("page").alias("end"), "chance"), "end") \
            .groupBy("page").agg(F.sum(F.col("share") * F.col("chance")).alias("onward"))
        result = F.col("constant") + F.coalesce("onward", F.lit(0.0))
        latest = lambda column, value: F.slice(F.concat(F.array(value), column), 1, MEMORY)
        state = stored(current.join(onward, "page", "left").select(
            "page", "constant", latest("results", result).alias("results"),
            latest("changes", result - F.col("chance")).alias("changes")), "chances")
        size = min(len(mix) + 1, MEMORY)
        change = [F.get("changes", F.lit(i)) for i in range(size)]
        largest, *products = state.agg(F.max(F.abs(change[0])), *[F.sum(a * b) for a in change for b in change]).first()
        if largest is None or largest < TOLERANCE:
            return state.select("page", F.get("results", F.lit(0)).alias("chance"))
        gram = np.array(products).reshape(size, size)
        mix = np.linalg.solve(gram / np.trace(gram) + 1e-14 * np.eye(size), np.ones(size))
        mix = (mix / mix.sum()).tolist()
    raise ArithmeticError("the chances do not settle")


def chance_to_buy(links: DataFrame) -> DataFrame:
    """For each page of ``page_links``: ``n_views``, ``n_bought_next`` and the ``chance`` that a purchase follows
    in the same visit, if every step depends on the current page alone."""
    links = stored(links, "page-links")
    pages = links.groupBy("page").agg(F.sum("n").alias("n_views"),
                                      F.sum(F.when(F.col("bought"), F.col("n")).otherwise(0)).alias("n_bought_next"))
    single = _ends_of_single_ways(links)
    ends = single.select(F.col("page").alias("next_page"), "end", "chance", F.lit(True).alias("on"))
    parting = links.join(single, "page", "left_anti").join(pages.select("page", "n_views"), "page") \
        .join(ends, "next_page", "left").select(
            "page", (F.col("n") / F.col("n_views")).alias("share"),
            F.when(F.col("on"), F.col("end")).otherwise(F.col("next_page")).alias("end"),
            F.when(F.col("on"), F.col("chance")).otherwise(F.col("bought").cast("double")).alias("chance"))
    parting = stored(parting.groupBy("page", "end").agg(
        F.sum("share").alias("share"), F.sum(F.col("share") * F.col("chance")).alias("reached")), "parting-links")
    constants = parting.groupBy("page").agg(F.sum(F.when(F.col("end").isNull(), F.col("reached")).otherwise(0.0)).alias("constant"))
    solved = _solve(constants, parting.where("end is not null").select("page", "end", "share"))
    taken = single.join(solved.select(F.col("page").alias("end"), F.col("chance").alias("further")), "end", "left") \
        .select("page", F.coalesce("further", "chance").alias("chance"))
    return pages.join(solved.union(taken), "page").select("page", "n_views", "n_bought_next", "chance")
