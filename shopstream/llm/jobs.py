"""Corpus jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads its whole table and returns a
DataFrame. Texts are digested in the result; the operators behind the jobs
return the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (
    bpe,
    centroids,
    chat,
    decontamination,
    linedup,
    mixing,
    passages,
    pii,
    quality,
    simhash,
    tokens,
    warc,
)
from shopstream.llm.worktables import WorkTables
from shopstream.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its counts and by its distance from its language."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    counted = WorkTables(spark, "quality").save(
        quality.measured(docs).withColumn("row", F.struct("row.doc_id")), "counts")
    return quality.judge(counted, quality.language_references(counted)).select("row.*", "*").drop("row", "lang")


def page_archives(spark: SparkSession, folder: str, fetched: str = "2026-03-02T00:00:00Z") -> DataFrame:
    """Write every page into web archives, shared payloads once, and list what the archives hold."""
    path = f"{new_run_dir(spark, 'warc')}/pages"
    warc.write_archives(warc.chunked(warc.with_originals(_table(spark, folder, "pages"))), path, fetched)
    return warc.read_archives(spark, path).select(
        F.col("page").alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold a benchmark item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to one and a half times their words, with weights 5, 2 and 1 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.copies(docs, mixing.cycled_weights(docs, (5, 2, 1))).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of twenty words or more that stand earlier in the corpus."""
    return passages.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the later copies of long lines and of runs of two lines or more."""
    return linedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data by patterns, and more of it and secrets by a model."""
    docs = _table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.train(pii.sample_texts(docs)))
    listed = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda name, kind: F.size(F.filter(name, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[number("base", kind) for kind in pii.PATTERN_KINDS], F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), number("spans", "secret"))


def whole_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render the conversations that are no snapshot of a longer one."""
    return chat.render_whole_conversations(_table(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints chains of four-bit steps connect."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every document and flag those over the context ``limit``."""
    return tokens.count_tokens(_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > limit)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token ids, decode them again, and digest both."""
    encoded = bpe.encode(_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return bpe.decode(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Put every embedding into one of 40 clusters, with the tightness of each cluster and of all."""
    vectors, centers = centroids.cluster(_table(spark, folder, "embeddings"), count=40, rounds=5, size=64, seed=2)
    inertia = vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = centers.select("cluster", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
                             .alias("centroid_sha256"))
    clusters = inertia.join(digests, "cluster").crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
