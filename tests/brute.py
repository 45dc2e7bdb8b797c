"""Brute-force versions of the aggregate jobs over the plain-Python decode."""

from __future__ import annotations

import hashlib
import math

import pandas as pd
import pyarrow.parquet as pq

from tests import rules as R

ORIGIN_MICROS = 1772409600 * 1_000_000  # 2026-03-02T00:00:00Z
HOUR, FIVE_MIN = 3_600 * 1_000_000, 300 * 1_000_000


def decoded_events(folder: str) -> pd.DataFrame:
    raw = pq.read_table(f"{folder}/topic_messages.parquet",
                        columns=["partition", "offset", "timestamp", "value"]).to_pandas()
    dec = pd.DataFrame([R.decode_value(v) for v in raw["value"]])
    dec["partition"], dec["offset"] = raw["partition"].values, raw["offset"].values
    broker = raw["timestamp"].astype("int64")
    unit = str(raw["timestamp"].dtype)
    scale = 1 if "us" in unit else (1_000 if "ns" in unit else 1)
    dec["broker_micros"] = (broker // scale).values
    dec["batch_id"] = (dec["broker_micros"] - ORIGIN_MICROS) // HOUR
    return dec


def session_features(events: pd.DataFrame, keys: list[str] = ()) -> pd.DataFrame:
    ev = events[events["event_time_micros"].notna()].copy()
    t = ev["event_time_micros"].astype("int64")
    ev["window_start"] = t - t % FIVE_MIN
    ev["sec"] = t // 1_000_000
    ev["is_click"] = (ev["action"] == "click").astype(int)
    ev["is_purchase"] = (ev["action"] == "purchase").astype(int)
    ev["session_id"] = ev["session_id"].astype(object).where(ev["session_id"].notna(), None)
    g = ev.groupby([*keys, "window_start", "session_id"], dropna=False)
    out = g.agg(clicks_in_session=("is_click", "sum"), smax=("sec", "max"), smin=("sec", "min"),
                label=("is_purchase", "max")).reset_index()
    out["time_on_page"] = out["smax"] - out["smin"]
    out["session_id"] = [None if isinstance(v, float) else v for v in out["session_id"]]
    return out.drop(columns=["smax", "smin"])


def sample_key(window_start_micros: int, session_id, prefix=None) -> str:
    parts = [] if prefix is None else [str(prefix)]
    parts += [str(window_start_micros // 1_000_000), "" if session_id is None else session_id]
    return hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()


def fold(model, batches, lr=0.05, l2=0.01):
    """Sequential gradient steps; ``batches`` is a list of (batch_id, rows)."""
    w, b, uc = list(model[0]), model[1], model[2]
    out = []
    for batch_id, rows in batches:
        if rows:
            gs, gb = [0.0] * len(w), 0.0
            for x, y in rows:
                err = R.sigmoid(b + sum(wi * xi for wi, xi in zip(w, x))) - y
                gs = [g + err * xi for g, xi in zip(gs, x)]
                gb += err
            n = len(rows)
            w = [wi - lr * (g / n + l2 * wi) for wi, g in zip(w, gs)]
            b, uc = b - lr * gb / n, uc + 1
        out.append((batch_id, list(w), b, uc))
    return out


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
