"""A model of a visitor's next action, given the session so far."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.timeutil import truncate
from shopstream.operators.features import WINDOW, window_micros

ACTIONS = ["click", "purchase", "scroll", "view"]
STEP_FEATURES = [*[f"last_{action}" for action in ACTIONS], "n_clicks", "seconds"]


def action_steps(events: DataFrame, window: str | int = WINDOW) -> DataFrame:
    """One row for each event that another follows in its window and session.

    ``next_action`` is what follows; the features are the event's own action
    (``last_...``, 0 or 1), the clicks so far and the seconds since the first
    event. Events of other actions are skipped. A session is ordered within one
    window only, so a session that never ends is spread over its windows.
    """
    start = truncate(F.col("event_time"), window_micros(window))
    timed = events.select(start.alias("window_start"), "session_id", "event_time", "partition", "offset",
                          F.when(F.col("action").isin(ACTIONS), F.col("action")).alias("action"))
    group = Window.partitionBy("window_start", "session_id").orderBy("event_time", "partition", "offset")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timed.where("action is not null and window_start is not null").select(
        F.lead("action").over(group).alias("next_action"),
        *[(F.col("action") == action).cast("double").alias(f"last_{action}") for action in ACTIONS],
        F.count_if(F.col("action") == "click").over(so_far).cast("double").alias("n_clicks"),
        ((F.unix_micros("event_time") - F.unix_micros(F.min("event_time").over(so_far))) / 1e6).alias("seconds")) \
        .where("next_action is not null")


def _likelihood(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the probability of every class, and -ln of that of its own class."""
    z = x @ beta.T
    z -= z.max(axis=1, keepdims=True)
    total = np.log(np.exp(z).sum(axis=1))
    return np.exp(z - total[:, None]), total - z[np.arange(len(y)), y]


def _sums(steps: DataFrame, classes: Sequence[str], beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss per class, gradient and Hessian over all rows; each task sends one row of sums per batch of rows."""
    k, d = beta.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns]
            y, n, x = columns[0].astype(int), columns[1], np.column_stack([*columns[2:], np.ones(len(batch))])
            p, loss = _likelihood(x, y, beta)
            gradient = ((p - np.eye(k)[y]) * n[:, None]).T @ x
            hessian = np.zeros((k, d, k, d))
            for a in range(k):
                for b in range(k):
                    hessian[a, :, b] = (x * (n * p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x
            sums = np.concatenate([np.bincount(y, n * loss, k), gradient.ravel(), hessian.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["i", "value"])

    rows = steps.mapInArrow(run, "i long, value double").groupBy("i").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros(k + k * d + (k * d) ** 2)
    for row in rows:
        sums[row["i"]] = row["value"]
    return sums[:k], sums[k:k + k * d], sums[k + k * d:].reshape(k * d, k * d)


def fit_next_action(steps: DataFrame, penalty: float, max_iter: int = 50, tol: float = 1e-8) -> list[tuple]:
    """Fit class probabilities proportional to e^(intercept + weights . features).

    Minimizes the mean -ln(probability of the row's class) plus ``penalty / 2``
    times the sum of squared weights by Newton's method. Intercepts sum to zero.
    Returns per class that occurs: name, weights by feature, intercept, rows, and
    the mean loss over its own rows. Equal rows are counted once.
    """
    counts = dict(map(tuple, steps.groupBy("next_action").count().collect()))
    classes = sorted(counts)
    if not classes:
        return []
    k, d, total = len(classes), len(STEP_FEATURES) + 1, sum(counts.values())
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("next_action")) - 1
    rows = steps.groupBy(number.alias("y"), *STEP_FEATURES).agg(F.count(F.lit(1)).alias("n")) \
        .select("y", "n", *STEP_FEATURES).persist()
    shrink = np.tile([penalty] * (d - 1) + [0.0], k)

    def evaluate(beta: np.ndarray):
        losses, gradient, hessian = _sums(rows, classes, beta.reshape(k, d))
        return (losses.sum() / total + (shrink * beta**2).sum() / 2, gradient / total + shrink * beta,
                hessian / total + np.diag(shrink), losses)

    try:
        beta = np.zeros(k * d)
        value, gradient, hessian, losses = evaluate(beta)
        for _ in range(max_iter):
            # a common shift of all intercepts changes nothing; the smallest solution leaves it out
            step = -np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0]
            while True:
                found = evaluate(beta + step)
                if found[0] <= value + 1e-12 * abs(value) or np.abs(step).max() < 1e-12:
                    break
                step = step / 2
            beta, (value, gradient, hessian, losses) = beta + step, found
            if np.max(np.abs(step) / np.maximum(1.0, np.abs(beta))) < tol:
                break
        else:
            raise ArithmeticError(f"the fit did not settle in {max_iter} steps")
    finally:
        rows.unpersist()
    weights = beta.reshape(k, d)
    weights[:, -1] -= weights[:, -1].mean()
    return [(name, dict(zip(STEP_FEATURES, w[:-1].tolist(), strict=True)), float(w[-1]), counts[name],
             float(loss / counts[name])) for name, w, loss in zip(classes, weights, losses, strict=True)]
