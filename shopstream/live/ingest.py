"""The ingest job as a stream: validate, publish, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.validate import validate_requests
from shopstream.sources.sinks import published_rows, quarantine_rows
from shopstream.live.common import batch_dir, commit_batch, is_committed, read_committed, start_foreach

PUBLISHED_SCHEMA = ("request_id bigint, value string, user_id bigint, url string, action string, "
                    "session_id string, timestamp bigint, amount double")
QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp, body string, errors array<string>"


def start_ingest(requests: DataFrame, out_root: str, checkpoint: str, require_amount: bool = False,
                 trigger: dict | None = None) -> StreamingQuery:
    """Validate each micro-batch of requests once, then write accepted
    events to ``<out>/published`` and rejected requests to
    ``<out>/quarantine``. Both land in the micro-batch's own folder and become
    visible together, by a commit that follows them. A micro-batch replayed
    after a restart (same offsets, same rows) replaces what it had not
    committed and leaves the rest, so every request appears once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if is_committed(batch.sparkSession, out_root, batch_id):
            return
        verdicts = validate_requests(batch, require_amount).persist()
        try:
            quarantine_rows(verdicts).write.mode("overwrite").parquet(
                batch_dir(f"{out_root}/quarantine", batch_id))
            published_rows(verdicts).write.mode("overwrite").parquet(
                batch_dir(f"{out_root}/published", batch_id))
            commit_batch(batch.sparkSession, out_root, batch_id)
        finally:
            verdicts.unpersist()

    return start_foreach(requests, write, checkpoint, trigger)


def read_published(spark: SparkSession, out_root: str) -> DataFrame:
    return read_committed(spark, out_root, "published", PUBLISHED_SCHEMA)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return read_committed(spark, out_root, "quarantine", QUARANTINE_SCHEMA)
