"""Readers for the four logs the jobs work on.

Each log is read with a fixed schema (no inference) from Parquet, either as a
table or as a file stream; the event topic can also come straight from Kafka.
Only the columns a job selects are read: the readers return lazy scans and
Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import prepare

TOPIC_SCHEMA = ("partition int, offset bigint, timestamp timestamp, timestamp_type int, "
                "topic string, key binary, value binary")
INGEST_SCHEMA = ("request_id bigint, received_at timestamp, pod string, content_type string, "
                 "body string")
SNAPSHOT_SCHEMA = "write_id bigint, written_at timestamp, model_key string, op string, blob string"
PREDICTION_SCHEMA = "request_id bigint, requested_at timestamp, model_key string, query string"

TABLE_SCHEMAS = {
    "topic_messages": TOPIC_SCHEMA,
    "ingest_requests": INGEST_SCHEMA,
    "model_snapshots": SNAPSHOT_SCHEMA,
    "prediction_requests": PREDICTION_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: int | None = None) -> DataFrame:
    """One log as a static DataFrame from ``<folder>/<name>.parquet``.

    A log that is one large file with a single row group is read by one task;
    ``spread`` deals its raw rows over that many partitions before any parsing.
    """
    prepare(spark)
    rows = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
    return rows.repartition(spread) if spread else rows


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, empty if its folder does not exist yet. Every other
    error is raised: a table that can't be read is not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                **options: str) -> DataFrame:
    """One log as a file stream: every new Parquet file under ``path`` is read
    once, in modification order, with the log's schema."""
    prepare(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log that ``read_table`` reads, as a stream of its files.

    A stream takes the path of a single file only as a pattern, so the last
    letter is written as one; it matches the same file or folder.
    """
    return read_stream(spark, f"{table_path(folder, name)[:-1]}[t]", name, max_files_per_trigger)


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", live: bool = True,
                     **options: str) -> DataFrame:
    """The event topic straight from Kafka, renamed to the broker-dump schema.

    Needs the Kafka connector on the classpath; ``maxOffsetsPerTrigger`` and
    other connector options pass through.
    """
    prepare(spark)
    reader = spark.readStream if live else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select("partition", "offset", "timestamp",
                      F.col("timestampType").alias("timestamp_type"), "topic", "key", "value")
