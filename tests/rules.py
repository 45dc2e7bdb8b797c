"""Plain-Python statements of the rules, used as brute-force oracles.

Each function handles one record the slow, obvious way with the standard
library, so the Spark jobs can be compared with them row by row on small
tables.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal
from urllib.parse import unquote_plus

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
ACTIONS = {"click", "view", "scroll", "purchase"}
MIN_TS, MAX_TS = -62135596800, 253402300799


def _strict_loads(text: str):
    def reject(token):
        raise ValueError(token)

    return json.loads(text, parse_float=Decimal, parse_constant=reject)


def _is_number(v) -> bool:
    return isinstance(v, (int, Decimal, float)) and not isinstance(v, bool)


def decode_value(value: bytes | None) -> dict:
    """Topic record value -> six typed fields and ``malformed``."""
    fields = dict(user_id=None, url=None, action=None, session_id=None, event_time_micros=None,
                  amount=None)
    try:
        obj = _strict_loads(value.decode("utf-8"))
    except Exception:
        obj = None
    if not isinstance(obj, dict):
        return {**fields, "malformed": True}
    uid = obj.get("user_id")
    if isinstance(uid, int) and not isinstance(uid, bool) and INT64_MIN <= uid <= INT64_MAX:
        fields["user_id"] = uid
    for k in ("url", "action", "session_id"):
        if isinstance(obj.get(k), str):
            fields[k] = obj[k]
    ts = obj.get("timestamp")
    if _is_number(ts):
        micros = math.floor(Decimal(ts) * 1_000_000)
        if abs(Decimal(ts)) < Decimal(9_223_372_036_854):
            fields["event_time_micros"] = micros
    amt = obj.get("amount")
    if _is_number(amt):
        fields["amount"] = float(amt)
    return {**fields, "malformed": False}


def _lenient_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT64_MIN <= v <= INT64_MAX else None
    if isinstance(v, Decimal):
        if v.is_finite() and v == v.to_integral_value():
            i = int(v)
            return i if INT64_MIN <= i <= INT64_MAX else None
        return None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        i = int(v)
        return i if INT64_MIN <= i <= INT64_MAX else None
    return None


def validate_body(body: str | None, content_type: str | None, require_amount: bool = False) -> dict:
    """Ingest verdict for one request."""
    out = dict(accepted=False, errors=["body"], user_id=None, url=None, action=None,
               session_id=None, timestamp=None, amount=None)
    ct_ok = content_type is None or content_type.split(";")[0].strip().lower() == "application/json"
    try:
        obj = _strict_loads(body) if body is not None else None
    except Exception:
        obj = None
    if not ct_ok or not isinstance(obj, dict):
        return out
    errors = []
    uid = _lenient_int(obj.get("user_id"))
    if uid is None:
        errors.append("user_id")
    url = obj.get("url") if isinstance(obj.get("url"), str) else None
    if url is None:
        errors.append("url")
    action = obj.get("action") if isinstance(obj.get("action"), str) else None
    if action not in ACTIONS:
        errors.append("action")
    sid = obj.get("session_id") if isinstance(obj.get("session_id"), str) else None
    if sid is None:
        errors.append("session_id")
    ts = _lenient_int(obj.get("timestamp"))
    if ts is None or not (MIN_TS <= ts <= MAX_TS):
        errors.append("timestamp")
    amount, amount_ok = None, True
    if "amount" in obj and obj["amount"] is not None:
        raw = obj["amount"]
        if _is_number(raw):
            amount = float(raw)
        elif isinstance(raw, str) and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
                                                   raw.strip()):
            amount = float(raw.strip())
        else:
            amount_ok = False
    if require_amount and action == "purchase" and amount is None:
        amount_ok = False
    if not amount_ok:
        errors.append("amount")
    if errors:
        return {**out, "errors": errors}
    return dict(accepted=True, errors=[], user_id=uid, url=url, action=action, session_id=sid,
                timestamp=ts, amount=amount)


def decode_blob(op: str, blob: str | None) -> dict:
    """State-store write -> typed model fields."""
    empty = dict(well_formed=False, weights=None, intercept=None, update_count=None,
                 last_batch_size=None, last_accuracy=None, stream_id=None, batch_id=None)
    if op != "set" or blob is None:
        return empty
    try:
        obj = json.loads(blob)
    except Exception:
        return empty
    if not isinstance(obj, dict):
        return empty
    w, b = obj.get("weights"), obj.get("intercept")

    def num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    if not isinstance(w, list) or not all(num(x) for x in w) or not num(b):
        return empty
    meta = obj.get("meta") if isinstance(obj.get("meta"), dict) else {}

    def integer(k):
        v = meta.get(k)
        return v if isinstance(v, int) and not isinstance(v, bool) and INT64_MIN <= v <= INT64_MAX else None

    return dict(well_formed=True, weights=[float(x) for x in w], intercept=float(b),
                update_count=integer("update_count"), last_batch_size=integer("last_batch_size"),
                last_accuracy=float(meta["last_accuracy"]) if num(meta.get("last_accuracy")) else None,
                stream_id=meta.get("stream_id") if isinstance(meta.get("stream_id"), str) else None,
                batch_id=integer("batch_id"))


def parse_query(query: str | None) -> dict:
    """Prediction query string -> both parameters and the failed checks."""
    values: dict = {}
    for part in (query or "").split("&"):
        name, eq, raw = part.partition("=")
        if name in ("clicks_in_session", "time_on_page"):
            try:
                decoded = unquote_plus(raw, errors="strict") if "%" in raw else raw.replace("+", " ")
            except Exception:
                decoded = None
            values[name] = decoded

    def parse(v):
        if v is None or not re.fullmatch(r"-?[0-9]+", v):
            return None
        i = int(v)
        return i if INT64_MIN <= i <= INT64_MAX else None

    c, t = parse(values.get("clicks_in_session")), parse(values.get("time_on_page"))
    errors = []
    if c is None or c < 1:
        errors.append("clicks_in_session")
    if t is None or t < 0:
        errors.append("time_on_page")
    return dict(clicks_in_session=c, time_on_page=t, errors=errors, input_valid=not errors)


def sigmoid(z: float) -> float:
    if math.isnan(z):
        return math.nan
    if z >= 0:
        return 1.0 / (1.0 + math.exp(-z))
    e = math.exp(z)
    return e / (1.0 + e)
