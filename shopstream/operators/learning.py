"""Logistic-regression learning: gradients, online steps and the cold start.

The model is ``p = sigmoid(intercept + sum_j w_j * x_j)``. Every quantity that
touches feature rows is a Spark aggregate (partial on the executors, merged
once), so only a handful of numbers per step reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.math import margin, sigmoid
from shopstream.operators.features import FEATURE_NAMES

LEARNING_RATE = 0.05
L2_PENALTY = 0.01


@dataclass(frozen=True)
class Model:
    """One model version: weights in feature order, intercept and counters."""

    weights: tuple[float, ...]
    intercept: float
    update_count: int = 0
    last_batch_size: int | None = None
    last_accuracy: float | None = None
    feature_names: tuple[str, ...] = field(default_factory=lambda: tuple(FEATURE_NAMES))
    # Fixed divisors the features are scaled by before training and scoring
    # (None: raw values). Weights are in the scaled units.
    feature_divisors: tuple[float, ...] | None = None

    def with_(self, **changes) -> "Model":
        return replace(self, **changes)

    def divisors(self) -> tuple[float, ...]:
        return self.feature_divisors or tuple(1.0 for _ in self.weights)

    def raw_weights(self) -> tuple[float, ...]:
        """Weights for unscaled feature values."""
        return tuple(w / d for w, d in zip(self.weights, self.divisors()))


def scaled_features(names: Sequence[str], divisors: Sequence[float] | None) -> list[Column]:
    """Feature columns as doubles, divided by their fixed divisors."""
    divisors = divisors or [1.0] * len(names)
    return [F.col(c).cast("double") if d == 1.0 else F.col(c).cast("double") / F.lit(float(d))
            for c, d in zip(names, divisors)]


def probability(model: Model, features: Sequence[str] | None = None) -> Column:
    names = features or model.feature_names
    return sigmoid(margin(scaled_features(names, model.feature_divisors), model.weights, model.intercept))


def gradient_aggregates(model: Model, label: str = "label", where: Column | None = None,
                        prefix: str = "grad_") -> list[Column]:
    """Mean log-loss gradient of ``model`` (no penalty) and the row count.

    ``err = p - label``; gradient_j = mean(err * x_j), intercept = mean(err).
    ``where`` restricts the rows that enter these aggregates.
    """
    err = probability(model) - F.col(label).cast("double")
    keep = F.lit(True) if where is None else where
    xs = scaled_features(model.feature_names, model.feature_divisors)
    cols = [F.avg(F.when(keep, err * x)).alias(f"{prefix}{c}") for c, x in zip(model.feature_names, xs)]
    cols.append(F.avg(F.when(keep, err)).alias(f"{prefix}intercept"))
    cols.append(F.count_if(keep).alias("n_rows"))
    return cols


def gradient(features: DataFrame, model: Model) -> DataFrame:
    """One-row DataFrame: the mean gradient per weight, for the intercept and n_rows."""
    return features.agg(*gradient_aggregates(model))


def apply_step(model: Model, grads: Sequence[float | None], grad_intercept: float | None,
               n_rows: int, lr: float = LEARNING_RATE, l2: float = L2_PENALTY) -> Model:
    """One gradient step: ``w_j -= lr * (g_j + l2 * w_j)``, ``b -= lr * g_b``.

    With no rows the weights, intercept and update count stay as they are.
    """
    if n_rows == 0:
        return model
    weights = tuple(w - lr * (g + l2 * w) for w, g in zip(model.weights, grads))
    return model.with_(weights=weights, intercept=model.intercept - lr * grad_intercept,
                       update_count=model.update_count + 1)


def sgd_step(features: DataFrame, model: Model, lr: float = LEARNING_RATE,
             l2: float = L2_PENALTY) -> Model:
    """Run the gradient aggregate and return the stepped model."""
    row = gradient(features, model).first()
    grads = [row[f"grad_{c}"] for c in model.feature_names]
    return apply_step(model, grads, row["grad_intercept"], row["n_rows"], lr, l2)


class NoFiniteFit(ArithmeticError):
    """The best weights lie at infinity, as when a feature separates the labels."""


def newton_fit(features: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES,
               label: str = "label", max_iter: int = 50, tol: float = 1e-8,
               divisors: Sequence[float] | None = None, penalty: float = 0.0,
               count: str | None = None) -> np.ndarray:
    """Maximum-likelihood logistic regression by Newton's method.

    Minimizes the mean log loss plus ``penalty / 2`` times the sum of squared
    weights (not the intercept). Returns the weights in feature order with the
    intercept last. ``count`` names a column that says how many rows each row stands for.

    Equal rows are counted once and kept for all iterations. Each iteration is
    one aggregate over them with the log-likelihood, its gradient and Hessian;
    the driver solves for as many unknowns as there are weights. Steps are
    halved while they lower the likelihood. Without a penalty the weights may
    grow without end: the steps then never settle, or the Hessian loses rank,
    and NoFiniteFit is raised.
    """
    k = len(feature_names) + 1
    xs = scaled_features(feature_names, divisors) + [F.lit(1.0)]
    data = features.groupBy(*[x.alias(f"x{i}") for i, x in enumerate(xs)], F.col(label).cast("double").alias("y")) \
        .agg((F.sum(count) if count else F.count(F.lit(1))).alias("n")).persist()
    xcols, y, n = [F.col(f"x{i}") for i in range(k)], F.col("y"), F.col("n")
    shrink = np.array([penalty] * (k - 1) + [0.0])

    def evaluate(beta: np.ndarray):
        z = margin(xcols[:-1], beta[:-1].tolist(), float(beta[-1]))
        p = sigmoid(z)
        # log-likelihood term: y*z - log(1 + e^z), computed without overflow
        ll = y * z - (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        row = data.agg(F.sum(n), F.sum(n * ll), *[F.sum(n * (y - p) * x) for x in xcols],
                       *[F.sum(n * p * (1 - p) * xcols[i] * xcols[j]) for i, j in pairs]).first()
        if not row[0]:
            raise NoFiniteFit("there are no rows to fit")
        h = np.zeros((k, k))
        for (i, j), value in zip(pairs, row[2 + k:], strict=True):
            h[i, j] = h[j, i] = value
        shrunk = row[0] * shrink
        return row[1] - (shrunk * beta**2).sum() / 2, np.array(row[2:2 + k]) - shrunk * beta, h + np.diag(shrunk)

    try:
        beta = np.zeros(k)
        value, g, h = evaluate(beta)
        full_rank = np.linalg.matrix_rank(h)
        for _ in range(max_iter):
            step, _, rank, _ = np.linalg.lstsq(h, g, rcond=None)
            if rank < full_rank:
                break
            while True:
                found = evaluate(beta + step)
                if found[0] >= value - 1e-12 * max(1.0, abs(value)) or np.abs(step).max() < 1e-12:
                    break
                step = step / 2
            beta = beta + step
            value, g, h = found
            if np.max(np.abs(step) / np.maximum(1.0, np.abs(beta))) < tol:
                return beta
        raise NoFiniteFit("the weights grow without end")
    finally:
        data.unpersist()


def fit_initial(features: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES,
                last_batch_size: int | None = None, max_iter: int = 50,
                divisors: Sequence[float] | None = None) -> Model:
    """The cold-start model: a full unpenalized fit, ``update_count = 1``."""
    beta = newton_fit(features, feature_names, max_iter=max_iter, divisors=divisors)
    return Model(weights=tuple(float(b) for b in beta[:-1]), intercept=float(beta[-1]),
                 update_count=1, last_batch_size=last_batch_size,
                 feature_names=tuple(feature_names),
                 feature_divisors=None if divisors is None else tuple(float(d) for d in divisors))


def _sql_double(x: float) -> str:
    if x != x:
        return "double('NaN')"
    if x in (float("inf"), float("-inf")):
        return f"double('{'-' if x < 0 else ''}Infinity')"
    return f"CAST({float(x)!r} AS DOUBLE)"


def _sql_sigmoid(z: str) -> str:
    return f"(CASE WHEN ({z}) >= 0 THEN 1D / (1D + exp(-({z}))) ELSE exp({z}) / (1D + exp({z})) END)"


def sgd_fold_expr(model: Model, batches_col: str = "batches", lr: float = LEARNING_RATE,
                  l2: float = L2_PENALTY) -> str:
    """SQL expression folding one gradient step per batch over an array.

    ``batches_col`` is ``array<struct<batch_id bigint, rows array<struct<x0
    double, x1 double, ..., y double>>>>`` in training order. The result is
    the array of models after each batch: ``struct<batch_id, w0.., b, uc>``.
    Every row of a batch is scored with the model before that batch's step;
    a batch without rows leaves the model unchanged. The fold runs inside
    one task on bounded input (each batch's rows are a capped sample).
    """
    k = len(model.weights)
    ws = [f"m.w{j}" for j in range(k)]
    z = " + ".join(["m.b"] + [f"{w} * r.x{j}" for j, w in enumerate(ws)])
    err = f"({_sql_sigmoid(z)} - r.y)"
    acc_zero = ", ".join([f"'g{j}', 0D" for j in range(k)] + ["'gb', 0D", "'n', 0L"])
    acc_step = ", ".join([f"'g{j}', a.g{j} + {err} * r.x{j}" for j in range(k)]
                         + [f"'gb', a.gb + {err}", "'n', a.n + 1"])
    lr_s, l2_s = _sql_double(lr), _sql_double(l2)
    stepped = ", ".join(
        ["'batch_id', bt.batch_id"]
        + [f"'w{j}', CASE WHEN a.n = 0 THEN m.w{j} ELSE m.w{j} - {lr_s} * (a.g{j} / a.n + {l2_s} * m.w{j}) END"
           for j in range(k)]
        + [f"'b', CASE WHEN a.n = 0 THEN m.b ELSE m.b - {lr_s} * (a.gb / a.n) END",
           "'uc', CASE WHEN a.n = 0 THEN m.uc ELSE m.uc + 1 END"])
    init_fields = ", ".join(["'batch_id', CAST(NULL AS BIGINT)"]
                            + [f"'w{j}', {_sql_double(w)}" for j, w in enumerate(model.weights)]
                            + [f"'b', {_sql_double(model.intercept)}",
                               f"'uc', CAST({int(model.update_count)} AS BIGINT)"])
    step = (f"aggregate(bt.rows, named_struct({acc_zero}), (a, r) -> named_struct({acc_step}), "
            f"a -> named_struct({stepped}))")
    # The last model is bound to ``m`` by transforming a one-element slice.
    return (f"aggregate({batches_col}, array(named_struct({init_fields})), "
            f"(outs, bt) -> concat(outs, transform(slice(outs, -1, 1), m -> {step})), "
            f"outs -> slice(outs, 2, size(outs)))")
