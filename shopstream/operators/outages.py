"""Spans in which a model key could not serve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.asof import asof_join, previous_in_key
from shopstream.operators.models import model_ready, state_events
from shopstream.operators.scoring import request_order


def _finite(x: Column) -> Column:
    return F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN sorts above infinity


def serving_states(decoded: DataFrame) -> DataFrame:
    """Whether each key can serve after each moment with writes.

    A ``usable`` model has at least two weights, the first two and the intercept
    finite; ``reason`` says what an unusable one lacks: 'reset', 'short' (too few
    weights) or 'non_finite'. Of writes at one moment only the last counts, and
    malformed sets change nothing.
    """
    states = state_events(decoded).groupBy("model_key", "written_at").agg(
        F.max_by("state", F.when(F.col("state").isNotNull(), F.col("write_id"))).alias("state"),
        F.max("write_id").alias("write_id")).where(F.col("state").isNotNull())
    state = F.col("state")
    finite = _finite(F.get(state["weights"], 0)) & _finite(F.get(state["weights"], 1)) & _finite(state["intercept"])
    reason = F.when(~state["exists"], "reset").when(~model_ready(state), "short").when(~finite, "non_finite")
    return states.select("model_key", "written_at", "write_id", reason.alias("reason")) \
        .withColumn("usable", F.col("reason").isNull())


def serving_changes(states: DataFrame) -> DataFrame:
    """The moments of ``serving_states`` at which a key stops or starts again to
    be usable. A key's first model is no change if it is usable. ``states`` is
    read three times, so store it first."""
    return previous_in_key(states, ["model_key"], "written_at", "write_id", F.col("usable"), "before") \
        .where(F.col("usable") != F.coalesce("before", F.lit(True))).drop("before")


def outages(changes: DataFrame, checked_requests: DataFrame) -> DataFrame:
    """One row per outage: ``started_at``, ``ended_at`` (null if it lasts), its
    ``reason`` and ``n_requests``, the valid requests that fell into it.

    Starts, ends and request counts meet in one aggregate on (key, start), so a
    key with many outages or requests never lies in one task. ``changes`` comes
    from ``serving_changes``; it is read several times as well.
    """
    ended = F.col("usable")
    spans = previous_in_key(changes, ["model_key"], "written_at", "write_id", F.col("written_at"), "previous").select(
        "model_key", F.when(ended, F.col("previous")).otherwise(F.col("written_at")).alias("started_at"),
        F.when(ended, F.col("written_at")).alias("ended_at"), "reason", F.lit(0).cast("bigint").alias("n"))
    order = F.struct(F.col("written_at").alias("t"), F.lit(0).alias("k"), F.col("write_id").alias("i"))
    asked = asof_join(checked_requests.select("request_id", "requested_at", "model_key", "input_valid"), changes,
                      ["model_key"], "requested_at", "written_at", request_order(), order,
                      F.struct("written_at", "usable"), "change") \
        .groupBy("model_key", F.when(~F.col("change.usable"), F.col("change.written_at")).alias("started_at")) \
        .agg(F.count_if("input_valid").alias("n")).where(F.col("started_at").isNotNull())
    return spans.unionByName(asked, allowMissingColumns=True).groupBy("model_key", "started_at") \
        .agg(F.max("ended_at").alias("ended_at"), F.max("reason").alias("reason"), F.sum("n").alias("n_requests"))
