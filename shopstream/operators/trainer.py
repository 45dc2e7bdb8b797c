"""The online trainer: gate, features, cold start or one step, publish.

Batches must run in order -- each step starts from the previous model -- so
the order lives on the driver while every piece of per-row work is a Spark
job:

* one job decodes the events once, groups them by batch, window and session,
  and writes the groups, range-partitioned and sorted by batch, to the run
  folder; the gate and the features are both read from them;
* a second job keeps the sample of each batch that passes the gate (at most
  ``sample_cap`` rows by hash key, cut map-side by a partial window limit)
  as one array row per batch;
* per chunk of consecutive batches, one job folds the gradient steps over
  the chunk's samples inside a single ``aggregate`` expression (bounded
  input: chunk size times the sample cap), one job measures each pre-step
  model on all of its batch's feature rows, and one write appends the
  chunk's versions to the model table as a single file.

The model table is the trainer's memory: on start it resumes from the
latest version and skips the batches up to the last one that the table
records for its stream id, so a stopped run, restarted any number of times,
publishes every batch exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.features import FEATURE_NAMES, WINDOW, gated_batches, gated_session_features
from shopstream.operators.learning import (L2_PENALTY, LEARNING_RATE, Model, NoFiniteFit, fit_initial,
                                           scaled_features, sgd_fold_expr)
from shopstream.operators.modeltable import ModelTable
from shopstream.operators.sample import SAMPLE_CAP, feature_sample_key, sample_per_group
from shopstream.operators.separation import finite_fit_groups

@dataclass
class TrainerSettings:
    learning_rate: float = LEARNING_RATE
    l2_penalty: float = L2_PENALTY
    sample_cap: int | None = SAMPLE_CAP
    window: str = WINDOW
    feature_names: Sequence[str] = field(default_factory=lambda: list(FEATURE_NAMES))
    # Fixed divisors for the features (e.g. 86400 for a day-long span), stored
    # with every version; None trains on raw values.
    feature_divisors: Sequence[float] | None = None
    cold_start_max_iter: int = 50


@dataclass
class BatchResult:
    batch_id: int
    model: Model | None
    published: bool
    n_rows: int
    accuracy: float | None


def _stored_groups(events: DataFrame, settings: TrainerSettings, work_dir: str) -> DataFrame:
    """Group the events by batch, window and session, and write the groups to the run folder.

    Ranges over (batch, window, session) keep files sorted by batch, so reading
    one batch touches only its files, while a heavy batch is split over several
    tasks.
    """
    order = ["batch_id", "window_start", "session_id"]
    gated_session_features(events, settings.window, keys=["batch_id"]) \
        .repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(f"{work_dir}/groups")
    return events.sparkSession.read.parquet(f"{work_dir}/groups")


def _samples(stored: DataFrame, settings: TrainerSettings, work_dir: str) -> DataFrame:
    """One row per batch holding its sample as an array (at most ``sample_cap``
    rows, in sample-key order), written to the run folder and cached for the
    many small jobs of the loop."""
    names = list(settings.feature_names)
    key = feature_sample_key(F.col("batch_id"))
    sampled = (stored if settings.sample_cap is None
               else sample_per_group(stored, ["batch_id"], key, settings.sample_cap))
    xs = scaled_features(names, settings.feature_divisors)
    row = F.struct(key.alias("k"), F.col("session_id").alias("s"),
                   *[x.alias(f"x{j}") for j, x in enumerate(xs)],
                   F.col("label").cast("double").alias("y"))
    per_batch = (sampled.groupBy("batch_id")
                 .agg(F.array_sort(F.collect_list(row)).alias("rows")))
    per_batch.write.mode("overwrite").parquet(f"{work_dir}/samples")
    return stored.sparkSession.read.parquet(f"{work_dir}/samples").cache()


def _fold_chunk(spark: SparkSession, model: Model, samples: DataFrame, chunk: list[int],
                settings: TrainerSettings) -> list[Model]:
    """Models after each batch of ``chunk``: one job folding the steps."""
    order = spark.createDataFrame([(b, i) for i, b in enumerate(chunk)], "batch_id bigint, pos int")
    batches = (order.join(samples, "batch_id", "left")
               .select("pos", F.struct("batch_id", F.coalesce(
                   "rows", F.array().cast(samples.schema["rows"].dataType)).alias("rows")).alias("bt"))
               .agg(F.array_sort(F.collect_list(F.struct("pos", "bt"))).alias("_b"))
               .select(F.transform("_b", lambda e: e["bt"]).alias("batches")))
    expr = sgd_fold_expr(model, "batches", settings.learning_rate, settings.l2_penalty)
    outs = batches.select(F.expr(expr).alias("outs")).first()["outs"]
    k = len(model.weights)
    return [model.with_(weights=tuple(o[f"w{j}"] for j in range(k)), intercept=o["b"],
                        update_count=o["uc"]) for o in outs]


def _chunk_accuracy(spark: SparkSession, feats: DataFrame, before: list[tuple[int, Model]],
                    names: Sequence[str], divisors: Sequence[float] | None = None
                    ) -> dict[int, tuple[int, float | None]]:
    """Rows and accuracy of each batch's pre-step model on all its feature
    rows. The models table has one row per batch of the chunk, so it is
    broadcast; the features are read only for the chunk's batches."""
    k = len(names)
    models = spark.createDataFrame(
        [(b, [float(w) for w in m.weights], float(m.intercept)) for b, m in before],
        "batch_id bigint, _w array<double>, _b double")
    ids = [b for b, _ in before]
    z = F.col("_b")
    for j, x in enumerate(scaled_features(names[:k], divisors)):
        z = z + F.get(F.col("_w"), j) * x
    from shopstream.functions.math import sigmoid
    correct = ((sigmoid(z) >= 0.5).cast("int") == F.col("label")).cast("double")
    rows = (feats.where(F.col("batch_id").isin(ids)).join(F.broadcast(models), "batch_id")
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("acc"))
            .collect())
    got = {r["batch_id"]: (r["n"], r["acc"]) for r in rows}
    return {b: got.get(b, (0, None)) for b in ids}


def fit_first_model(features: DataFrame, n_events: int, settings: TrainerSettings) -> Model:
    """Fit the cold-start model on one batch, with any number of features.

    Raises NoFiniteFit where no finite model is best. For two features the
    geometric test decides, which is exact; otherwise the fit itself shows it.
    """
    names = list(settings.feature_names)
    if len(names) == 2 and not any(r["finite_fit"] for r in finite_fit_groups(features, "batch_id", names).collect()):
        raise NoFiniteFit("a line separates the labels")
    return fit_initial(features, names, n_events, settings.cold_start_max_iter, settings.feature_divisors)


def train_batches(events: DataFrame, table: ModelTable, start: Model | None = None,
                  stream_id: str | None = None, settings: TrainerSettings | None = None,
                  work_dir: str | None = None, stop_after: int | None = None,
                  chunk_size: int = 96) -> list[BatchResult]:
    """Replay the trainer over ``events`` (decoded, with ``batch_id``).

    ``start`` is the model before the first batch; None means a cold start
    on the first batch that passes the gate and admits a finite fit. The
    model table decides where a restarted run picks up. Versions are
    published ``chunk_size`` batches at a time, each chunk in one atomic
    write; ``stop_after`` stops after that many chunks (to simulate a stop).
    Returns what happened to each gated batch in this call.
    """
    settings = settings or TrainerSettings()
    spark = events.sparkSession
    stream_id = stream_id or uuid.uuid4().hex
    work_dir = work_dir or f"{table.path}-work-{uuid.uuid4().hex[:8]}"
    names = list(settings.feature_names)

    groups = _stored_groups(events, settings, work_dir)
    n_events = {r["batch_id"]: r["n_events"] for r in gated_batches(groups).collect()}  # one row per batch
    newest = table.newest_batch(stream_id)
    todo = sorted(b for b in n_events if newest is None or b > newest)
    if not todo:
        return []
    resumed, version = table.current_model()
    model = resumed if (resumed is not None or version > 0) else start
    if model is not None and settings.feature_divisors is not None and model.feature_divisors is None:
        model = model.with_(feature_divisors=tuple(float(d) for d in settings.feature_divisors))
    feats = groups.where(F.col("timed") & F.col("batch_id").isin(todo)).cache()
    samples = _samples(feats, settings, work_dir)

    results: list[BatchResult] = []
    try:
        while todo and model is None:
            b = todo.pop(0)
            batch_feats = feats.where(F.col("batch_id") == b)
            try:
                model = fit_first_model(batch_feats, n_events[b], settings)
            except NoFiniteFit:
                results.append(BatchResult(b, None, False, 0, None))
                continue
            version += 1
            table.append_many([(version, model, stream_id, b, batch_feats.count())])
            results.append(BatchResult(b, model, True, 0, None))
        chunks = 0
        while todo:
            chunk, todo = todo[:chunk_size], todo[chunk_size:]
            after = _fold_chunk(spark, model, samples, chunk, settings)
            before = list(zip(chunk, [model] + after[:-1]))
            quality = _chunk_accuracy(spark, feats, before, names, model.feature_divisors)
            rows = []
            for b, m in zip(chunk, after):
                n_rows, acc = quality[b]
                m = m.with_(last_batch_size=n_events[b], last_accuracy=acc)
                version += 1
                rows.append((version, m, stream_id, b, n_rows))
                results.append(BatchResult(b, m, True, n_rows, acc))
            table.append_many(rows)
            model = rows[-1][1]
            chunks += 1
            if stop_after is not None and chunks >= stop_after:
                break
    finally:
        feats.unpersist()
        samples.unpersist()
    return results


def history(table: ModelTable, stream_id: str | None = None) -> DataFrame:
    """The published versions as (batch_id, w_clicks, w_time, intercept,
    update_count, last_batch_size, accuracy columns)."""
    df = table.read().where(~F.col("is_reset"))
    if stream_id is not None:
        df = df.where(F.col("stream_id") == stream_id)
    return df.select("batch_id", F.get(F.col("weights"), 0).alias("w_clicks"),
                     F.get(F.col("weights"), 1).alias("w_time"), "intercept", "update_count",
                     "last_batch_size", "last_accuracy", "accuracy_rows", "version")
