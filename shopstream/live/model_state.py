"""The current-model table kept up to date from the state-store write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.models import current_state_aggregate, decode_snapshots, state_columns
from shopstream.live.common import batch_dir, read_batches, start_foreach

CURRENT_SCHEMA = ("model_key string, exists boolean, as_of_write_id bigint, weights array<double>, "
                  "intercept double, update_count bigint, last_batch_size bigint, last_accuracy double, "
                  "stream_id string, batch_id bigint")


def start_model_state(writes: DataFrame, out_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge the write log into one current row per key.

    A streaming aggregation keyed by ``model_key`` keeps, in the checkpointed
    state store, the latest set or delete by (written_at, write_id); an older
    write arriving later never wins, a delete resets its key and malformed
    sets are ignored. In update mode each micro-batch emits only the keys it
    changed, written to the micro-batch's own folder (a replay rewrites the
    same rows); :func:`read_current` takes the newest row per key.
    """
    decoded = decode_snapshots(writes)
    current = (decoded.groupBy("model_key").agg(current_state_aggregate(decoded).alias("state"))
               .select("model_key", *state_columns(F.col("state"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("epoch", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(batch_dir(out_root, batch_id))

    return start_foreach(current, write, checkpoint, trigger, output_mode="update")


def read_current(spark: SparkSession, out_root: str) -> DataFrame:
    """The current table: per key, its row from the newest micro-batch."""
    changes = read_batches(spark, out_root, CURRENT_SCHEMA + ", epoch bigint")
    cols = [c.split()[0] for c in CURRENT_SCHEMA.split(", ")]
    latest = changes.groupBy("model_key").agg(
        F.max_by(F.struct(*cols[1:]), "epoch").alias("row"))
    return latest.select("model_key", *[F.col(f"row.{c}").alias(c) for c in cols[1:]])
