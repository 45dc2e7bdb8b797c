"""Jobs over the model state-store log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import models as M
from shopstream.session import checkpoint_root
from shopstream.sources.tables import read_table


def decoded_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every write with its typed model fields."""
    return M.decode_snapshots(read_table(spark, folder, "model_snapshots"))


def stored_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded writes, kept for jobs that read them more than once."""
    checkpoint_root(spark)
    return decoded_snapshots(spark, folder).checkpoint()


def encoded_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed versions re-encoded as snapshot JSON."""
    return M.encode_snapshots(decoded_snapshots(spark, folder))


def current_models(spark: SparkSession, folder: str) -> DataFrame:
    """One current-model row per key after all writes and resets."""
    return M.latest_state(decoded_snapshots(spark, folder))


def model_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The weights-endpoint report per key."""
    return M.model_report(current_models(spark, folder))


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and intercept change of each version from its predecessor."""
    return M.weight_deltas(stored_snapshots(spark, folder))


def probe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every version at the fixed probe sessions."""
    return M.probe_grid(decoded_snapshots(spark, folder))
