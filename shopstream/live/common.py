"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream.sources.tables import read_if_present


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"availableNow": True}``
    for a replay or ``{"processingTime": "10 seconds"}`` for a live job."""
    return writer.trigger(**trigger) if trigger else writer


def batch_dir(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch. Writing it with mode overwrite makes
    a replayed micro-batch replace, not duplicate, its earlier output."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch folders under ``root`` (empty when nothing is written)."""
    df = read_if_present(spark, root, schema)
    return df.drop("batch") if "batch" in df.columns else df


def start_foreach(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether a micro-batch has written all of its tables."""
    return not read_if_present(spark, batch_dir(f"{root}/committed", batch_id), "committed bigint").isEmpty()


def commit_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Make all tables of a micro-batch visible at once to :func:`read_committed`."""
    spark.createDataFrame([(batch_id,)], "committed bigint").coalesce(1).write.mode("overwrite") \
        .parquet(batch_dir(f"{root}/committed", batch_id))


def read_committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """One table of ``root``, of the committed micro-batches only."""
    rows = read_if_present(spark, f"{root}/{table}", f"{schema}, batch bigint")
    done = read_if_present(spark, f"{root}/committed", "committed bigint").select(F.col("committed").alias("batch"))
    return rows.join(F.broadcast(done), "batch", "left_semi").drop("batch")
