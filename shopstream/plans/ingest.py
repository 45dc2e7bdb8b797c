"""Jobs over the ingest log: verdicts, the ingest job itself, rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.validate import rejected_daily, retries_daily, validate_requests
from shopstream.sources.sinks import publish_events, write_quarantine
from shopstream.sources.tables import read_table
from shopstream.session import new_run_dir

VERDICT_COLUMNS = ["request_id", "accepted", "errors", "user_id", "url", "action", "session_id",
                   "timestamp", "amount"]


def ingest_verdicts(spark: SparkSession, folder: str, require_amount: bool = False) -> DataFrame:
    """Every posted body judged against the event schema."""
    return validate_requests(read_table(spark, folder, "ingest_requests"), require_amount) \
        .select(*VERDICT_COLUMNS)


def ingest_verdicts_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The verdicts with the rule that a purchase must carry an amount."""
    return ingest_verdicts(spark, folder, require_amount=True)


def ingest_rejections_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per UTC day and reason."""
    return rejected_daily(validate_requests(read_table(spark, folder, "ingest_requests")))


def ingest_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and client retries (same body within 30 s) per UTC day."""
    return retries_daily(read_table(spark, folder, "ingest_requests"))


def run_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
               require_amount: bool = False) -> DataFrame:
    """The ingest job: validate every request once, write rejected requests
    with their reasons to ``<out>/quarantine`` and publish accepted events as
    keyless JSON messages to ``<out>/published``; returns the published rows.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest")
    verdicts = validate_requests(read_table(spark, folder, "ingest_requests"), require_amount)
    verdicts = verdicts.checkpoint(eager=True)  # one validation pass feeds both sinks
    write_quarantine(verdicts, f"{out_dir}/quarantine")
    return publish_events(verdicts, f"{out_dir}/published")
