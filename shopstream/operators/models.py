"""The model state-store log: decode, encode, current state, reports, drift.

A model version is the JSON object ``{"weights": [...], "intercept": x,
"meta": {...}}``; a ``delete`` resets its key. Numbers may be written with
the non-standard tokens NaN, Infinity and -Infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import jsonkinds as J
from shopstream.functions.math import margin_from_array, sigmoid

MODEL_FIELDS = ["weights", "intercept", "update_count", "last_batch_size", "last_accuracy",
                "stream_id", "batch_id"]

# Keys of a snapshot's meta object.
META_KEYS = ["update_count", "last_batch_size", "last_accuracy", "stream_id", "batch_id"]

# Names of the weights in the model's feature order.
WEIGHT_NAMES = ["clicks_in_session", "time_on_page"]

# The probe sessions (clicks, time on page) whose probabilities track drift.
PROBE_POINTS = [(1, 2), (3, 4), (5, 6), (7, 8), (10, 12), (15, 16), (20, 22)]


def decode_snapshots(writes: DataFrame) -> DataFrame:
    """Typed model fields for every write.

    A set is well formed when its blob is an object with ``weights`` an array
    of numbers and ``intercept`` a number (legacy ``w``/``b`` are not read);
    the meta fields keep only values of the right JSON kind. Deletes and
    malformed sets have null model fields.
    """
    blob = F.col("blob")
    parsed = writes.withColumn(
        "_v", F.when((F.col("op") == "set") & J.starts_as_object(blob), J.parse_json_lenient_numbers(blob)))
    # read the three top-level keys and the five meta keys once each
    parsed = J.with_field_kinds(parsed, "_v", ["weights", "intercept", "meta"])
    parsed = J.with_field_kinds(parsed, "_f_meta", META_KEYS, prefix="_m")
    v = F.col("_v")
    raw_weights = F.try_variant_get(F.col("_f_weights"), "$", "array<variant>")
    weights_ok = F.coalesce(F.forall(raw_weights, lambda e: J.is_number(e)), F.lit(False))
    intercept_ok = F.coalesce(F.regexp_like(F.col("_f_intercept_k"), F.lit(J.NUMBER_KIND_PATTERN)),
                              F.lit(False))
    well = v.isNotNull() & weights_ok & intercept_ok

    def keep(c: Column) -> Column:
        return F.when(well, c)

    def meta(name: str, target: str) -> Column:
        return keep(J.typed(F.col(f"_m_{name}"), F.col(f"_m_{name}_k"), target)).alias(name)

    return parsed.select(
        "write_id", "written_at", "model_key", "op", well.alias("well_formed"),
        keep(F.transform(raw_weights, lambda e: F.try_variant_get(e, "$", "double"))).alias("weights"),
        keep(F.try_variant_get(F.col("_f_intercept"), "$", "double")).alias("intercept"),
        meta("update_count", "integer"), meta("last_batch_size", "integer"),
        meta("last_accuracy", "number"), meta("stream_id", "string"), meta("batch_id", "integer"),
    )


def _json_number(x: Column) -> Column:
    """JSON text of a double, with NaN/Infinity/-Infinity as bare tokens."""
    return (F.when(x.isNull(), F.lit("null"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .otherwise(x.cast("string")))


def _json_long(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("null"))


def _json_string(x: Column) -> Column:
    encoded = F.to_json(F.array(x))  # '["..."]' with JSON escaping
    return F.when(x.isNull(), F.lit("null")).otherwise(F.substring(encoded, 2, F.length(encoded) - 2))


def encode_snapshot(decoded: DataFrame) -> Column:
    """Snapshot JSON text of a decoded version (non-finite numbers as tokens)."""
    weights = F.concat(F.lit("["), F.array_join(F.transform(F.col("weights"), _json_number), ","), F.lit("]"))
    return F.concat(
        F.lit('{"weights": '), weights,
        F.lit(', "intercept": '), _json_number(F.col("intercept")),
        F.lit(', "meta": {"update_count": '), _json_long(F.col("update_count")),
        F.lit(', "last_batch_size": '), _json_long(F.col("last_batch_size")),
        F.lit(', "last_accuracy": '), _json_number(F.col("last_accuracy")),
        F.lit(', "stream_id": '), _json_string(F.col("stream_id")),
        F.lit(', "batch_id": '), _json_long(F.col("batch_id")),
        F.lit("}}"))


def encode_snapshots(decoded: DataFrame) -> DataFrame:
    # Explode of null emits no row: malformed writes and deletes drop out
    # without a filter that would be pushed into the blob parsing.
    return decoded.select("write_id", "model_key",
                          F.explode(F.when(F.col("well_formed"), F.array(encode_snapshot(decoded))))
                          .alias("blob_out"))


def is_state_change(decoded: DataFrame) -> Column:
    """Writes that change a key's state: well-formed sets and deletes."""
    return F.col("well_formed") | (F.col("op") == "delete")


def state_events(decoded: DataFrame) -> DataFrame:
    """Every write with the state it leaves behind as one struct, null for
    malformed sets (which change nothing). Keeping those rows instead of
    filtering them out stops Catalyst from pushing the filter into the scan,
    which would parse every blob twice."""
    is_set = F.col("op") == "set"
    state = F.struct(is_set.alias("exists"), F.col("write_id").alias("as_of_write_id"),
                     *[F.col(c) for c in MODEL_FIELDS])
    return decoded.select("model_key", "written_at", "write_id",
                          F.when(is_state_change(decoded), state).alias("state"))


def state_columns(state: Column) -> list[Column]:
    """Flatten a state struct (null = no qualifying write) into the
    published current-model columns."""
    exists = F.coalesce(state["exists"], F.lit(False))

    def if_set(name: str) -> Column:
        return F.when(exists, state[name]).alias(name)

    return [exists.alias("exists"), state["as_of_write_id"].alias("as_of_write_id"),
            if_set("weights"), if_set("intercept"),
            F.when(exists, F.coalesce(state["update_count"], F.lit(0).cast("bigint")))
            .otherwise(F.lit(0).cast("bigint")).alias("update_count"),
            if_set("last_batch_size"), if_set("last_accuracy"), if_set("stream_id"), if_set("batch_id")]


def current_state_aggregate(decoded: DataFrame) -> Column:
    """Aggregate giving each key's current state struct: the latest set or
    delete by (written_at, write_id). Malformed sets carry a null ordering,
    which ``max_by`` skips, so a key with only malformed sets still appears,
    with a null state."""
    valid = F.col("well_formed") | (F.col("op") == "delete")
    state = F.struct((F.col("op") == "set").alias("exists"), F.col("write_id").alias("as_of_write_id"),
                     *[F.col(c) for c in MODEL_FIELDS])
    return F.max_by(F.when(valid, state), F.when(valid, F.struct("written_at", "write_id")))


def latest_state(decoded: DataFrame) -> DataFrame:
    """One current row per key after all writes and resets. A partial
    ``max_by`` per key, so hot keys are combined map-side."""
    return (decoded.groupBy("model_key").agg(current_state_aggregate(decoded).alias("state"))
            .select("model_key", *state_columns(F.col("state"))))


def model_report(state: DataFrame) -> DataFrame:
    """The weights-endpoint view of current state: named weights (stopping
    at the shorter of names and weights), zero update count when absent."""
    names = F.array(*[F.lit(n) for n in WEIGHT_NAMES])
    n = F.least(F.size(F.col("weights")), F.lit(len(WEIGHT_NAMES)))
    named = F.map_from_arrays(F.slice(names, 1, n), F.slice(F.col("weights"), 1, n))
    exists = F.col("exists")
    return state.select(
        "model_key", "exists",
        F.when(exists, F.col("update_count")).otherwise(F.lit(0).cast("bigint")).alias("update_count"),
        F.when(exists, F.col("last_accuracy")).alias("last_accuracy"),
        F.when(exists, F.col("last_batch_size")).alias("last_batch_size"),
        F.when(exists, named).alias("weights"),
        F.when(exists, F.col("intercept")).alias("intercept"))


def model_ready(state: Column) -> Column:
    """A state that exists and has at least the two feature weights."""
    return F.coalesce(state["exists"] & (F.size(state["weights"]) >= len(WEIGHT_NAMES)), F.lit(False))


def probe_grid(decoded: DataFrame) -> DataFrame:
    """Probability of every version with two or more weights at each probe
    session. The seven probes are generated per row (no join)."""
    probes = F.array(*[F.struct(F.lit(c).alias("clicks"), F.lit(t).alias("time_on_page"))
                       for c, t in PROBE_POINTS])
    # Rows that are not usable versions get no probes (inline of null emits
    # nothing), which avoids a filter that would be pushed into the parsing.
    usable = F.col("well_formed") & (F.size("weights") >= 2)
    exploded = decoded.select("write_id", "model_key", "written_at", "weights", "intercept",
                              F.inline(F.when(usable, probes)))
    z = margin_from_array([F.col("clicks"), F.col("time_on_page")], F.col("weights"), F.col("intercept"))
    return exploded.select("write_id", "model_key", "written_at", "clicks", "time_on_page",
                           sigmoid(z).alias("purchase_probability"))


def weight_deltas(decoded: DataFrame, bucket_micros: int | None = None) -> DataFrame:
    """Per version with a predecessor of the same key (deletes and malformed
    sets skipped): first-weight, second-weight and intercept differences."""
    from shopstream.operators.asof import previous_in_key

    # Deletes and malformed sets stay as rows that cannot be a predecessor;
    # dropping them with a filter would push it into the blob parsing.
    versions = decoded.select("model_key", "write_id", "written_at", "weights", "intercept", "well_formed")
    prev = F.struct(F.col("weights").alias("weights"), F.col("intercept").alias("intercept"))
    kwargs = {} if bucket_micros is None else {"bucket_micros": bucket_micros}
    paired = previous_in_key(versions, ["model_key"], "written_at", "write_id", prev, "prev",
                             counts=F.col("well_formed"), **kwargs)
    return (paired.where(F.col("well_formed") & F.col("prev").isNotNull())
            .select("model_key", "write_id", "written_at",
                    (F.get(F.col("weights"), 0) - F.get(F.col("prev.weights"), 0)).alias("d_clicks"),
                    (F.get(F.col("weights"), 1) - F.get(F.col("prev.weights"), 1)).alias("d_time"),
                    (F.col("intercept") - F.col("prev.intercept")).alias("d_intercept")))
