"""Does a batch of two-feature rows admit a finite logistic fit?

The unpenalized maximum-likelihood fit is finite exactly when no line
separates the labels, not even weakly: there must be no direction ``u`` and
offset ``c`` with ``u.x >= c`` for every positive row, ``u.x <= c`` for every
negative row and some row off the line (Albert and Anderson, 1984).

Only the convex hulls of the two label classes matter, so the test runs in
two distributed steps:

1. per (group, label, x1) only the smallest and largest x2 are kept -- a
   partial aggregate on the executors. A hull vertex is never strictly
   between two points of its own column, so no vertex is lost, and each
   group shrinks to at most two points per distinct x1 value;
2. per group, the hulls of both labels and the separation test on them --
   an ``applyInPandas`` whose input is bounded by the distinct x1 values,
   not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hull(points: np.ndarray) -> np.ndarray:
    """Vertices of the convex hull (Andrew's monotone chain); collinear
    points and duplicates are dropped, degenerate hulls keep their ends."""
    pts = np.unique(points, axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def weakly_separable(pos: np.ndarray, neg: np.ndarray) -> bool:
    """True when some line has all ``pos`` on one closed side, all ``neg``
    on the other, and not every point on the line itself.

    If such a line exists, one exists whose normal is perpendicular or
    parallel to the segment between two hull vertices, so those directions
    are the only candidates that need checking.
    """
    if len(pos) == 0 or len(neg) == 0:
        return True
    verts = np.vstack([_hull(pos), _hull(neg)]).astype(float)
    diffs = (verts[:, None, :] - verts[None, :, :]).reshape(-1, 2)
    diffs = diffs[np.any(diffs != 0, axis=1)]
    if len(diffs) == 0:
        return False  # every row is the same point: no line separates them
    normals = np.vstack([diffs, np.stack([-diffs[:, 1], diffs[:, 0]], axis=1)])
    normals = np.vstack([normals, -normals])
    pp = pos.astype(float) @ normals.T
    pn = neg.astype(float) @ normals.T
    lo_pos, hi_pos = pp.min(axis=0), pp.max(axis=0)
    lo_neg, hi_neg = pn.min(axis=0), pn.max(axis=0)
    scale = np.maximum(1.0, np.maximum(np.abs(lo_pos), np.abs(hi_neg)))
    eps = 1e-9 * scale
    separated = lo_pos >= hi_neg - eps
    all_on_line = (hi_pos - lo_pos <= eps) & (hi_neg - lo_neg <= eps) & (np.abs(lo_pos - hi_neg) <= eps)
    return bool(np.any(separated & ~all_on_line))


def finite_fit_groups(features: DataFrame, group_col: str,
                      feature_names: Sequence[str] = ("clicks_in_session", "time_on_page"),
                      label: str = "label") -> DataFrame:
    """Per group: ``both_labels`` and ``finite_fit`` (no weak separation)."""
    x1, x2 = feature_names
    extremes = (features
                .groupBy(F.col(group_col).alias("g"), F.col(label).cast("int").alias("y"),
                         F.col(x1).cast("double").alias("x1"))
                .agg(F.min(F.col(x2).cast("double")).alias("lo"), F.max(F.col(x2).cast("double")).alias("hi"))
                .select("g", "y", "x1", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("x2")))

    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        pos = pdf.loc[pdf.y == 1, ["x1", "x2"]].to_numpy()
        neg = pdf.loc[pdf.y == 0, ["x1", "x2"]].to_numpy()
        both = len(pos) > 0 and len(neg) > 0
        finite = both and not weakly_separable(pos, neg)
        return pd.DataFrame({"g": [pdf.g.iloc[0]], "both_labels": [both], "finite_fit": [finite]})

    return (extremes.groupBy("g").applyInPandas(decide, "g bigint, both_labels boolean, finite_fit boolean")
            .withColumnRenamed("g", group_col))
