"""Jobs over the event topic: decoding, health, features, batches, sampling,
and scoring or stepping a fixed model over the whole feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timeutil import MICROS_PER_HOUR, epoch_micros
from shopstream.operators import features as feat
from shopstream.operators.decode import (arrival_delay_hourly, decode_events, decode_quality_hourly,
                                         repeated_records_hourly, with_batch_id)
from shopstream.operators.drift import batch_gradients, drift_alerts
from shopstream.operators.learning import Model, apply_step, gradient_aggregates
from shopstream.operators.sample import SAMPLE_CAP, sample_rows
from shopstream.operators.scoring import score_with_model
from shopstream.session import new_run_dir
from shopstream.sources.tables import read_table

# Training batches are whole hours of broker time counted from this instant.
BATCH_ORIGIN = "2026-03-02T00:00:00+00:00"
BATCH_LENGTH_MICROS = MICROS_PER_HOUR

# The published snapshot used as the fixed model in scoring and step jobs.
DOCUMENTED_SNAPSHOT = Model(weights=(0.12, -0.04), intercept=-0.9069, update_count=17)


def decoded_topic(spark: SparkSession, folder: str) -> DataFrame:
    return decode_events(read_table(spark, folder, "topic_messages"))


def topic_with_batches(spark: SparkSession, folder: str, length_micros: int = BATCH_LENGTH_MICROS) -> DataFrame:
    return with_batch_id(decoded_topic(spark, folder), "broker_time", epoch_micros(BATCH_ORIGIN), length_micros)


def decode_topic_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every broker record as a typed event (malformed ones with null fields),
    written as a Parquet table under ``out_dir`` (a new folder under the
    checkpoint root by default); returns the table as written."""
    out_dir = out_dir or new_run_dir(spark, "decoded-events")
    decoded_topic(spark, folder).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def topic_decode_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly record, malformed, no-event-time and unknown-action counts."""
    return decode_quality_hourly(decoded_topic(spark, folder))


def topic_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of late and early arrivals and the largest delay."""
    return arrival_delay_hourly(decoded_topic(spark, folder))


def topic_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly records and exact repeats of earlier records' bytes."""
    return repeated_records_hourly(read_table(spark, folder, "topic_messages"))


def topic_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly training batch: counts, gate verdict, trained so far."""
    return feat.batch_log(topic_with_batches(spark, folder))


def topic_session_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute session feature table over the whole topic."""
    return feat.session_features(decoded_topic(spark, folder))


def topic_session_features_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Session features computed inside each hourly batch separately."""
    return feat.session_features(topic_with_batches(spark, folder), keys=["batch_id"])


def topic_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-minute window and user: events and mean gap."""
    return feat.user_activity_features(decoded_topic(spark, folder))


def topic_window_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-minute window: sessions, conversions, clicks, rate."""
    return feat.window_conversion_summary(topic_session_features(spark, folder))


def topic_session_sample(spark: SparkSession, folder: str, n: int = SAMPLE_CAP) -> DataFrame:
    """The reproducible sample of at most ``n`` feature rows."""
    return sample_rows(topic_session_features(spark, folder), n)


def topic_score_sessions(spark: SparkSession, folder: str,
                         model: Model = DOCUMENTED_SNAPSHOT) -> DataFrame:
    """Every feature row scored with a fixed snapshot."""
    scored = score_with_model(topic_session_features(spark, folder), model)
    return scored.select("window_start", "session_id", "clicks_in_session", "time_on_page",
                         "input_valid", "model_ready", "purchase_probability")


def topic_gradient(spark: SparkSession, folder: str, model: Model = DOCUMENTED_SNAPSHOT) -> DataFrame:
    """Mean log-loss gradient of a fixed model over all feature rows."""
    return topic_session_features(spark, folder).agg(*gradient_aggregates(model)).select(
        F.col("grad_clicks_in_session").alias("grad_clicks"),
        F.col("grad_time_on_page").alias("grad_time"), "grad_intercept", "n_rows")


def topic_drift_alerts(spark: SparkSession, folder: str, model: Model = DOCUMENTED_SNAPSHOT) -> DataFrame:
    """Hourly training batches whose gradients diverge from those of all batches before."""
    gradients = batch_gradients(topic_with_batches(spark, folder), model).select(
        "batch_id", "n_rows", F.col("grad_clicks_in_session").alias("grad_clicks"),
        F.col("grad_time_on_page").alias("grad_time"), "grad_intercept")
    return drift_alerts(gradients)


def topic_sgd_step(spark: SparkSession, folder: str, model: Model = DOCUMENTED_SNAPSHOT) -> DataFrame:
    """One online step of a fixed model with the whole topic as one batch."""
    grads = topic_gradient(spark, folder, model).first()
    n_records = read_table(spark, folder, "topic_messages").count()
    stepped = apply_step(model, [grads["grad_clicks"], grads["grad_time"]], grads["grad_intercept"],
                         grads["n_rows"])
    return spark.createDataFrame(
        [(float(stepped.weights[0]), float(stepped.weights[1]), float(stepped.intercept),
          int(stepped.update_count), int(n_records))],
        "w_clicks double, w_time double, intercept double, update_count bigint, last_batch_size bigint")


# ---------------------------------------------------------------------------
# The same jobs stated in DuckDB SQL over the tables registered as views under
# their names. They are independent statements of the results, used by the
# tests to check the Spark plans above.
# ---------------------------------------------------------------------------

DECODED_EVENTS_SQL = """
WITH raw AS (
    SELECT "partition", "offset", "timestamp" AS broker_time,
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
    FROM topic_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS ok FROM raw
), objects AS (
    SELECT "partition", "offset", broker_time, ok, CASE WHEN ok THEN txt END AS txt FROM parsed
), typed AS (
    SELECT "partition", "offset", broker_time, ok,
        CASE WHEN ok AND json_type(txt, '$.user_id') IN ('UBIGINT', 'BIGINT')
             THEN try_cast(json_extract_string(txt, '$.user_id') AS BIGINT) END AS user_id,
        CASE WHEN ok AND json_type(txt, '$.url') = 'VARCHAR' THEN json_extract_string(txt, '$.url') END AS url,
        CASE WHEN ok AND json_type(txt, '$.action') = 'VARCHAR' THEN json_extract_string(txt, '$.action') END AS action,
        CASE WHEN ok AND json_type(txt, '$.session_id') = 'VARCHAR'
             THEN json_extract_string(txt, '$.session_id') END AS session_id,
        CASE WHEN ok AND json_type(txt, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN json_extract_string(txt, '$.timestamp') END AS ts_text,
        CASE WHEN ok AND json_type(txt, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(txt, '$.amount') AS DOUBLE) END AS amount
    FROM objects
)
SELECT "partition", "offset", broker_time, user_id, url, action, session_id,
       CASE WHEN abs(CAST(ts_text AS DOUBLE)) < 9223372036854
            THEN make_timestamp(coalesce(
                CAST(floor(try_cast(ts_text AS DECIMAL(38, 9)) * 1000000) AS BIGINT),
                CAST(floor(CAST(ts_text AS DOUBLE) * 1000000) AS BIGINT))) END AS event_time,
       amount, NOT ok AS malformed
FROM typed
"""

SESSION_FEATURES_SQL = f"""
WITH ev AS ({DECODED_EVENTS_SQL}), t AS (
    SELECT *, epoch_us(event_time) AS us FROM ev WHERE event_time IS NOT NULL
), b AS (
    SELECT *, us - (((us % 300000000) + 300000000) % 300000000) AS ws,
           (us - (((us % 1000000) + 1000000) % 1000000)) // 1000000 AS sec
    FROM t
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, session_id,
       CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS clicks_in_session,
       CAST(max(sec) - min(sec) AS BIGINT) AS time_on_page,
       CAST(count(*) FILTER (WHERE action = 'purchase') > 0 AS INTEGER) AS label
FROM b GROUP BY ws, session_id
"""

USER_ACTIVITY_SQL = f"""
WITH ev AS ({DECODED_EVENTS_SQL}), t AS (
    SELECT *, epoch_us(event_time) AS us FROM ev WHERE event_time IS NOT NULL
), b AS (
    SELECT *, us - (((us % 300000000) + 300000000) % 300000000) AS ws,
           (us - (((us % 1000000) + 1000000) % 1000000)) // 1000000 AS sec
    FROM t
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, user_id,
       CAST(count(*) AS BIGINT) AS event_count,
       CASE WHEN count(*) > 1 THEN CAST(max(sec) - min(sec) AS DOUBLE) / (count(*) - 1) END AS mean_gap_seconds
FROM b GROUP BY ws, user_id
"""

WINDOW_CONVERSION_SQL = f"""
WITH f AS ({SESSION_FEATURES_SQL})
SELECT window_start, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_converted,
       CAST(sum(clicks_in_session) AS BIGINT) AS total_clicks,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS conversion_rate
FROM f GROUP BY window_start
"""

BATCH_LOG_SQL = f"""
WITH ev AS ({DECODED_EVENTS_SQL}), b AS (
    SELECT CAST(floor((epoch_us(broker_time) - 1772409600000000) / 3600000000) AS BIGINT) AS batch_id,
           CAST(count(*) AS BIGINT) AS n_events,
           CAST(count(*) FILTER (WHERE action = 'purchase') AS BIGINT) AS n_purchase,
           CAST(count(*) FILTER (WHERE action IS NOT NULL AND action <> 'purchase') AS BIGINT) AS n_other
    FROM ev GROUP BY 1
)
SELECT *, CASE WHEN n_purchase > 0 AND n_other > 0 THEN 'train' ELSE 'one_class' END AS status,
       CAST(sum(CASE WHEN n_purchase > 0 AND n_other > 0 THEN 1 ELSE 0 END)
            OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trained_batches
FROM b
"""

DECODE_QUALITY_SQL = f"""
WITH ev AS ({DECODED_EVENTS_SQL})
SELECT make_timestamp(epoch_us(broker_time) - (epoch_us(broker_time) % 3600000000)) AS hour_start,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE malformed) AS BIGINT) AS n_malformed,
       CAST(count(*) FILTER (WHERE NOT malformed AND event_time IS NULL) AS BIGINT) AS n_no_event_time,
       CAST(count(*) FILTER (WHERE action IS NOT NULL
                             AND action NOT IN ('click', 'view', 'scroll', 'purchase')) AS BIGINT) AS n_unknown_action
FROM ev GROUP BY 1
"""

SCORE_SESSIONS_SQL = f"""
WITH f AS ({SESSION_FEATURES_SQL}), z AS (
    SELECT *, CAST(-0.9069 AS DOUBLE) + CAST(0.12 AS DOUBLE) * clicks_in_session
              - CAST(0.04 AS DOUBLE) * time_on_page AS z FROM f
)
SELECT window_start, session_id, clicks_in_session, time_on_page,
       clicks_in_session > 0 AND time_on_page >= 0 AS input_valid, true AS model_ready,
       CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END AS purchase_probability
FROM z
"""

GRADIENT_SQL = f"""
WITH f AS ({SESSION_FEATURES_SQL}), e AS (
    SELECT clicks_in_session AS x1, time_on_page AS x2,
           (CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END) - label AS err
    FROM (SELECT *, CAST(-0.9069 AS DOUBLE) + CAST(0.12 AS DOUBLE) * clicks_in_session
                    - CAST(0.04 AS DOUBLE) * time_on_page AS z FROM f)
)
SELECT avg(err * x1) AS grad_clicks, avg(err * x2) AS grad_time, avg(err) AS grad_intercept,
       CAST(count(*) AS BIGINT) AS n_rows
FROM e
"""

SESSION_SAMPLE_SQL = f"""
WITH f AS ({SESSION_FEATURES_SQL})
SELECT window_start, window_end, session_id, clicks_in_session, time_on_page, label
FROM f
ORDER BY md5(CAST(epoch(window_start) AS BIGINT) || '|' || coalesce(session_id, '')), session_id NULLS FIRST
LIMIT 5000
"""
