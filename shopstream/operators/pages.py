"""The purchase model with every page address as a feature of its own."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeutil import MICROS_PER_DAY, bucket_index, truncate
from shopstream.operators.features import WINDOW, window_micros
from shopstream.session import stored

WEEKDAYS = [f"weekday={day}" for day in range(1, 8)]
NUMBERS = ["clicks_in_session", "time_on_page", "recency", *WEEKDAYS]
# Places of the weights: NUMBERS, the intercept, then the pages, most frequent first.
INTERCEPT, FIRST_PAGE = len(NUMBERS), len(NUMBERS) + 1
# So many of the most frequent pages have their curvature taken together with that of the numbers.
FREQUENT_PAGES = 32
# Gradients are added up in pieces of this many weights.
PIECE = 2**15


def page_examples(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """``session_features`` rows with ``recency``, the weekday and ``pages``, the addresses seen.

    ``recency`` is the window's length over the time since the session's previous window,
    0 without one. A page is a url up to its first question mark; purchases show none.
    """
    length, second = window_micros(window), F.unix_seconds("event_time")
    seen = F.when(F.coalesce(F.col("action") != "purchase", F.lit(True)), F.substring_index("url", "?", 1))
    rows = events.groupBy(truncate(F.col("event_time"), length).alias("window_start"), "session_id").agg(
        F.count_if(F.col("action") == "click").cast("double").alias("clicks_in_session"),
        (F.max(second) - F.min(second)).cast("double").alias("time_on_page"),
        (F.count_if(F.col("action") == "purchase") > 0).cast("double").alias("label"),
        F.collect_set(seen).alias("pages")).where("window_start is not null")
    start = F.unix_micros("window_start")
    since = start - F.lag(start).over(Window.partitionBy("session_id").orderBy("window_start"))  # a row per window
    weekday = F.pmod(bucket_index(F.col("window_start"), MICROS_PER_DAY) + 3, F.lit(7)) + 1  # day 0 was a Thursday
    return rows.select("*", F.coalesce(length / since, F.lit(0.0)).alias("recency"),
                       *[(weekday == day).cast("double").alias(name) for day, name in enumerate(WEEKDAYS, 1)])


def _page_keys(pages: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """A seed that gives every page a hash of its own, the hashes and the pages' ``n_rows``, most frequent first."""
    for seed in count():
        found = pages.select(F.xxhash64("page", F.lit(seed)), "n_rows").toArrow()
        keys, n_rows = (column.to_numpy() for column in found.columns)
        if len(np.unique(keys)) == len(keys):
            order = np.lexsort((keys, -n_rows))
            return seed, keys[order], n_rows[order]


def _packed(examples: DataFrame, seed: int, keys: np.ndarray) -> DataFrame:
    """Examples as arrays, a batch in each row: numbers with a 1 for the intercept, labels,
    pages per example, and the places of their weights."""
    order = np.argsort(keys)
    shared = examples.sparkSession.sparkContext.broadcast((keys[order], (order + FIRST_PAGE).astype(np.int32)))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered, places = shared.value
        for batch in batches:
            *numbers, labels = (column.to_numpy() for column in batch.columns[1:])
            shown = batch.column(0)
            cells = [np.column_stack([*numbers, np.ones(len(batch))]), labels,
                     shown.value_lengths().to_numpy(), places[np.searchsorted(ordered, shown.flatten().to_numpy())]]
            yield pa.RecordBatch.from_arrays([pa.array([cell.tobytes()]) for cell in cells],
                                             names=["numbers", "labels", "lengths", "places"])

    return examples.select(F.transform("pages", lambda page: F.xxhash64(page, F.lit(seed))), *NUMBERS, "label") \
        .mapInArrow(pack, "numbers binary, labels binary, lengths binary, places binary")


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of sums for each piece."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, sums in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            total[piece] = total.get(piece, 0.0) + np.frombuffer(sums)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(total), pa.array([sums.tobytes() for sums in total.values()])],
                                         names=["piece", "sums"])


def _sums(packed: DataFrame, weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Over all examples: log loss, p * (1 - p), the Hessian of the first weights, and the gradient."""
    first = min(len(weights), FIRST_PAGE + FREQUENT_PAGES)
    shared = packed.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        loss, curvature, hessian, gradient = 0.0, 0.0, np.zeros((first, first)), np.zeros(len(w))
        for batch in batches:
            for numbers, labels, lengths, places in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                y, places = np.frombuffer(labels), np.frombuffer(places, np.int32)
                rows = np.repeat(np.arange(len(y)), np.frombuffer(lengths, np.int32))
                x = np.zeros((len(y), first))
                x[:, :FIRST_PAGE] = np.frombuffer(numbers).reshape(-1, FIRST_PAGE)
                z = x[:, :FIRST_PAGE] @ w[:FIRST_PAGE] + np.bincount(rows, w[places], len(y))
                p = (1 + np.tanh(z / 2)) / 2  # the logistic function, without overflow
                slope = p * (1 - p)
                gradient[:FIRST_PAGE] += (p - y) @ x[:, :FIRST_PAGE]
                gradient += np.bincount(places, (p - y)[rows], len(w))
                frequent = places < first
                x[rows[frequent], places[frequent]] = 1
                hessian += (x * slope[:, None]).T @ x
                loss += (np.logaddexp(0, z) - y * z).sum()
                curvature += slope.sum()
        pieces = [np.array([loss, curvature, *hessian.ravel()]),
                  *(gradient[start:start + PIECE] for start in range(0, len(w), PIECE))]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces))), pa.array([piece.tobytes() for piece in pieces])],
                                         names=["piece", "sums"])

    kind = "piece long, sums binary"
    found = dict(map(tuple, packed.mapInArrow(run, kind).repartition("piece").mapInArrow(_add_up, kind).collect()))
    shared.destroy()
    (loss, curvature, *hessian), *gradient = (np.frombuffer(found[piece]) for piece in sorted(found))
    return loss, curvature, np.reshape(hessian, (first, first)), np.concatenate(gradient)


def _minimum(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, Callable[[np.ndarray], np.ndarray]]],
             weights: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Limited-memory BFGS. ``evaluate`` returns the loss, its gradient and a function that
    divides by roughly the Hessian. Ends when a step promises to gain less than ``tol``."""
    loss, gradient, divide = evaluate(weights)
    recent: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=5)  # steps, and how the gradient changed
    for _ in range(max_iter):
        step, shares = -gradient, []
        for moved, change in reversed(recent):
            shares.append(moved @ step / (moved @ change))
            step = step - shares[-1] * change
        step = divide(step)
        if recent:
            moved, change = recent[-1]
            step *= moved @ change / (change @ divide(change))
        for (moved, change), share in zip(recent, reversed(shares), strict=True):
            step += (share - change @ step / (moved @ change)) * moved
        gain = -gradient @ step
        if gain < tol:
            break
        while True:
            found = evaluate(weights + step)
            if found[0] <= loss - 1e-4 * gain + 1e-12 * abs(loss):
                break
            step, gain = step / 2, gain / 2
        if step @ (found[1] - gradient) > 0:
            recent.append((step, found[1] - gradient))
        weights, (loss, gradient, divide) = weights + step, found
    return weights


def fit_pages(examples: DataFrame, penalty: float = 1.0, max_iter: int = 500, tol: float = 1e-8) -> DataFrame:
    """``feature``, ``weight`` and ``n_rows``, the examples in which the feature is not zero.

    Minimizes the sum of log losses plus half of ``penalty`` times the sum of squared
    weights, the intercept's apart. Each step is one pass over the examples, packed into
    arrays. Steps take the curvature along the numbers and the most frequent pages as it
    is, and along every other page from its number of examples, so that few are needed.
    The driver keeps a few numbers for each page of the shop, but no address. Returns no
    rows unless both labels occur. ``examples`` is read several times, so pass a stored table.
    """
    spark, kind = examples.sparkSession, "feature string, weight double, n_rows bigint"
    total, positive, *used = examples.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1),
                                          *[F.count_if(F.col(name) != 0) for name in NUMBERS]).first()
    if positive in (0, total):
        return spark.createDataFrame([], kind)
    pages = stored(examples.select(F.explode("pages").alias("page")).groupBy("page")
                   .agg(F.count(F.lit(1)).alias("n_rows")), "page-counts")
    seed, keys, n_rows = _page_keys(pages)
    shrink = np.full(FIRST_PAGE + len(keys), float(penalty))
    shrink[INTERCEPT] = 0
    packed = _packed(examples, seed, keys).persist()

    def evaluate(weights: np.ndarray):
        loss, curvature, hessian, gradient = _sums(packed, weights)
        first = len(hessian)
        inverse = np.linalg.pinv(hessian + np.diag(shrink[:first]), hermitian=True)
        others = penalty + n_rows[first - FIRST_PAGE:] * curvature / total
        return (loss + shrink @ weights**2 / 2, gradient + shrink * weights,
                lambda v: np.concatenate([inverse @ v[:first], v[first:] / others]))

    weights = np.zeros(len(shrink))
    weights[INTERCEPT] = np.log(positive / (total - positive))
    try:
        weights = _minimum(evaluate, weights, max_iter, tol)
    finally:
        packed.unpersist()
    numbers = [(name, float(weight), n) for name, weight, n in
               zip([*NUMBERS, "intercept"], weights[:FIRST_PAGE], [*used, total], strict=True) if n]
    by_key = spark.createDataFrame(pa.table({"key": keys, "weight": weights[FIRST_PAGE:]}))
    return spark.createDataFrame(numbers, kind).union(
        pages.withColumn("key", F.xxhash64("page", F.lit(seed))).join(by_key, "key")
        .select(F.concat(F.lit("page="), "page"), "weight", "n_rows"))
