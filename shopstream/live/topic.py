"""Streaming jobs over the event topic: decoding, per-batch logs and scoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.decode import decode_events
from shopstream.operators.features import WINDOW, gate_status, session_features
from shopstream.operators.learning import Model
from shopstream.operators.scoring import score_with_model
from shopstream.live.common import batch_dir, start_foreach, with_trigger


def start_decode(records: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode every record of a topic stream into the event table at
    ``out_path``. The file sink commits each micro-batch in its metadata
    log, so after any stop and restart every record appears exactly once."""
    writer = (decode_events(records).writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


BATCH_LOG_SCHEMA = "batch_id bigint, n_events bigint, n_purchase bigint, n_other bigint, status string"


def micro_batch_log(batch: DataFrame, batch_id: int) -> DataFrame:
    """The gate's one-row record of a micro-batch (a global aggregate, so an
    empty micro-batch still gives its row)."""
    action = F.col("action")
    return (decode_events(batch)
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(action == "purchase").alias("n_purchase"),
                 F.count_if(action.isNotNull() & (action != "purchase")).alias("n_other"))
            .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "n_events", "n_purchase", "n_other",
                    F.when(F.col("n_events") == 0, F.lit("empty"))
                    .otherwise(gate_status(F.col("n_purchase"), F.col("n_other"))).alias("status")))


def start_batch_log(records: DataFrame, out_root: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Log every micro-batch of the topic stream: events, class counts and
    'empty', 'one_class' or 'train'. Each log row is written to its batch's
    folder, so a replayed micro-batch rewrites the same row."""

    def write(batch: DataFrame, batch_id: int) -> None:
        micro_batch_log(batch, batch_id).coalesce(1).write.mode("overwrite") \
            .parquet(batch_dir(out_root, batch_id))

    return start_foreach(records, write, checkpoint, trigger)


def start_score_sessions(records: DataFrame, model_provider: Callable[[object], Model | None],
                         out_root: str, checkpoint: str, window: str = WINDOW,
                         trigger: dict | None = None) -> StreamingQuery:
    """Score each micro-batch's session features with the model current at
    that batch. ``model_provider`` is called once per micro-batch with the
    batch's newest broker time (None when empty) and returns the model in
    force then, so newly published versions are picked up without
    restarting the stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            newest = batch.agg(F.max("timestamp")).first()[0]
            feats = session_features(decode_events(batch), window)
            scored = score_with_model(feats, model_provider(newest))
            scored.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
                .parquet(batch_dir(out_root, batch_id))
        finally:
            batch.unpersist()

    return start_foreach(records, write, checkpoint, trigger)
