"""Writers for what the jobs publish: events, quarantine, model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.validate import EVENT_FIELDS, event_json

PUBLISHED_COLUMNS = ["request_id", "value", *EVENT_FIELDS]
QUARANTINE_COLUMNS = ["request_id", "received_at", "body", "errors"]


def published_rows(verdicts: DataFrame) -> DataFrame:
    """Accepted requests as topic messages: JSON ``value`` plus the typed fields."""
    return verdicts.where(F.col("accepted")).select("request_id", event_json(verdicts).alias("value"),
                                                    *EVENT_FIELDS)


def quarantine_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~F.col("accepted")).select(*QUARANTINE_COLUMNS)


def publish_events(verdicts: DataFrame, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """Publish accepted events and return them as written.

    ``format="kafka"`` sends keyless messages (``value`` only) to the topic
    named in ``options`` (``topic``, ``kafka.bootstrap.servers``); any file
    format writes the message rows under ``path``.
    """
    rows = published_rows(verdicts)
    spark = verdicts.sparkSession
    if format == "kafka":
        rows.select(F.col("value")).write.format("kafka").options(**options).save()
        return rows
    rows.write.mode("append").format(format).options(**options).save(path)
    return spark.read.format(format).load(path)


def write_quarantine(verdicts: DataFrame, path: str) -> None:
    quarantine_rows(verdicts).write.mode("append").parquet(path)
