"""Prepares a text corpus for training: five stages from raw documents to the mix.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on.
``docs`` has the columns of the ``documents`` table; the folder also holds the
``benchmark`` table. ``run`` writes every stage's result as a table, so a lost
executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import decontamination, linedup, mixing, quality, simhash
from shopstream.llm.worktables import WorkTables


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of long lines and runs of lines, and documents that had nothing else."""
    return linedup.without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target sizes."""
    return mixing.mix(docs, mixing.cycled_weights(docs, (5, 2, 1)))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the mix."""
    work = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
