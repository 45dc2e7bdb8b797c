"""Decoding broker records into typed events, and topic health counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import jsonkinds as J
from shopstream.functions.timeutil import MICROS_PER_HOUR, bucket_index, truncate

# The four actions the shop emits; anything else is an unknown action.
KNOWN_ACTIONS = ["click", "view", "scroll", "purchase"]

# Keys of an event message, in the order producers write them.
EVENT_KEYS = ["user_id", "url", "action", "session_id", "timestamp", "amount"]


def decode_events(records: DataFrame) -> DataFrame:
    """Typed events from broker records (``partition, offset, timestamp, value``).

    One row per record: repeats and junk stay. A value that is null, invalid
    UTF-8 or not a JSON object gives ``malformed = true`` and null fields.
    Otherwise each field keeps its value only when the JSON kind is right:
    ``user_id`` an integer token within 64 bits, ``url``/``action``/
    ``session_id`` strings (unchanged), ``event_time`` a number of epoch
    seconds (fraction kept to the microsecond), ``amount`` any number.
    """
    text = F.col("value").cast("string")
    parsed = records.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.when(F.col("value").isNotNull() & F.is_valid_utf8(text) & J.starts_as_object(text),
               J.parse_json_text(text)).alias("_v"))
    fields = J.with_field_kinds(parsed, "_v", EVENT_KEYS)

    def get(name: str, target: str) -> Column:
        return J.typed(F.col(f"_f_{name}"), F.col(f"_f_{name}_k"), target).alias(
            "event_time" if name == "timestamp" else name)

    return fields.select(
        "partition", "offset", "broker_time",
        get("user_id", "integer"), get("url", "string"), get("action", "string"),
        get("session_id", "string"), get("timestamp", "epoch"), get("amount", "number"),
        F.col("_v").isNull().alias("malformed"),
    )


def decode_quality_hourly(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: records, undecodable records, decoded
    records without an event time, and records with an unknown action."""
    return (decoded
            .groupBy(truncate(F.col("broker_time"), MICROS_PER_HOUR).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("malformed")).alias("n_malformed"),
                 F.count_if(~F.col("malformed") & F.col("event_time").isNull()).alias("n_no_event_time"),
                 F.count_if(F.col("action").isNotNull() & ~F.col("action").isin(KNOWN_ACTIONS))
                 .alias("n_unknown_action")))


def with_batch_id(df: DataFrame, time_col: str, origin_micros: int,
                  length_micros: int = MICROS_PER_HOUR, name: str = "batch_id") -> DataFrame:
    """Add the index of the fixed-length training batch holding ``time_col``."""
    return df.withColumn(name, bucket_index(F.col(time_col), length_micros, origin_micros))


def arrival_delay_hourly(decoded: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per UTC hour of broker time: records with an event time, those that
    reached the broker more than ``late_after_seconds`` after it (late),
    those stamped after their broker time (early), and the largest delay in
    seconds -- the figures a stream's watermark delay is chosen from."""
    delay = (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000)
    return (decoded
            .groupBy(truncate(F.col("broker_time"), MICROS_PER_HOUR).alias("hour_start"))
            .agg(F.count("event_time").alias("n_timed"),
                 F.count_if(delay > late_after_seconds).alias("n_late"),
                 F.count_if(delay < 0).alias("n_early"),
                 F.max(delay).alias("max_delay_seconds")))


def repeated_records_hourly(records: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: records, and records whose value bytes
    repeat an earlier record's (earlier by broker time, partition, offset).

    The first copy of every value is found with a partial ``min`` per
    value, so a value repeated millions of times costs one partial row per
    task; values are grouped by their SHA-256 digest, which keeps the long
    message bodies out of the shuffle.
    """
    hour = truncate(F.col("timestamp"), MICROS_PER_HOUR)
    order = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
    totals = records.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("n_records"))
    firsts = (records.groupBy(F.sha2(F.col("value"), 256).alias("_h"))
              .agg(F.min(order).alias("_first"))
              .groupBy(truncate(F.col("_first.timestamp"), MICROS_PER_HOUR).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_first")))
    return (totals.join(firsts, "hour_start", "left")
            .select("hour_start", "n_records",
                    (F.col("n_records") - F.coalesce(F.col("n_first"), F.lit(0))).alias("n_repeats")))
