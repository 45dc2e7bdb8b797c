"""Epoch-aligned time arithmetic that does not depend on the session zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_micros(moment: str | datetime) -> int:
    """Microseconds since the epoch of an ISO text or datetime (naive = UTC)."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward minus infinity, in exact 64-bit math."""
    return F.call_function("div", F.try_subtract(x, F.pmod(x, F.lit(d))), F.lit(d).cast("bigint"))


def bucket_index(ts: Column, length_micros: int, origin_micros: int = 0) -> Column:
    """Index of the half-open bucket [origin + k*length, origin + (k+1)*length)."""
    return floor_div(F.unix_micros(ts) - F.lit(origin_micros), length_micros)


def truncate(ts: Column, length_micros: int) -> Column:
    """Start of the epoch-aligned bucket holding ts; null where no timestamp can hold it."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(F.try_subtract(m, F.pmod(m, F.lit(length_micros))))


def later(ts: Column, length_micros: int) -> Column:
    """The time ``length_micros`` after ts; null where no timestamp can hold it."""
    return F.timestamp_micros(F.try_add(F.unix_micros(ts), F.lit(length_micros)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))
