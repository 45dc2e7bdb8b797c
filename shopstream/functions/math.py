"""The logistic model's scalar math as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z), evaluated on the side of zero that cannot overflow.

    Infinite z gives exactly 0 or 1, NaN gives NaN, and very negative z keeps
    its tiny (possibly subnormal) value instead of collapsing to 0 early.
    """
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(
        F.exp(z) / (F.lit(1.0) + F.exp(z)))


def margin(features: Sequence[Column], weights: Sequence[Column | float],
           intercept: Column | float) -> Column:
    """intercept + sum_i weights[i] * features[i]."""
    z = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    for x, w in zip(features, weights):
        wc = w if isinstance(w, Column) else F.lit(float(w))
        z = z + wc * x.cast("double")
    return z


def margin_from_array(features: Sequence[Column], weights: Column, intercept: Column) -> Column:
    """Margin with weights held in an array column; weights beyond the
    features are ignored (the caller checks that enough weights exist)."""
    z = intercept
    for i, x in enumerate(features):
        z = z + F.get(weights, i) * x.cast("double")
    return z
