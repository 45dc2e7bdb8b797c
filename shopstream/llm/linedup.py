"""Removal of repeated runs of lines.

The lines of all documents form sequences. A suffix array sorts every place in
them by the lines that follow, so places with a common prefix stand together;
a group that shares ``depth`` lines is an interval of the array whose longest
common prefix reaches ``depth``. The array is built by prefix doubling: ranks by
``depth`` lines, paired with the ranks ``depth`` lines further on, give ranks by
twice as many. Places whose prefix is unique leave the search, so each pass
handles only what still repeats, and the passes end with the longest repeated
run. In each interval all places but the earliest are later copies.

Short lines recur by chance or by custom, so one alone is no run. A line of
``LONG_LINE`` words or more is a passage and counts by itself.

Pairs are joined on (document, line), never grouped by document, and groups are
counted before they meet, so neither a long document nor a line that a third of
the corpus shares falls to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import GAP_PATTERN, WORD_PATTERN
from shopstream.llm.worktables import WorkTables

PLACE = ["id", "content", "at"]
# Words that make a single line a run.
LONG_LINE = 20
# Possessive, so that a shorter line is read once.
LONG_PATTERN = f"^(?:{GAP_PATTERN}+)?(?:{WORD_PATTERN}+{GAP_PATTERN}+){{{LONG_LINE - 1}}}{WORD_PATTERN}"


def _places(docs: DataFrame, min_lines: int) -> DataFrame:
    """Every run of ``min_lines`` lines with a word and every long line, as place, ``depth`` in lines and two hashes."""
    lines = docs.select("id", "content", F.filter(
        F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, GAP_PATTERN, "")) > 0).alias("lines"))

    def run(i: Column, depth: int) -> Column:
        name = lambda seed: F.xxhash64(F.lit(seed), *[F.get("lines", i + k) for k in range(depth)])
        return F.struct(i.alias("at"), F.lit(depth).alias("depth"), name(1).alias("r1"), name(2).alias("r2"))

    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    runs = F.transform(F.filter(numbers, lambda i: i <= F.size("lines") - min_lines), lambda i: run(i, min_lines))
    long = F.transform(F.filter(numbers, lambda i: F.get("lines", i).rlike(LONG_PATTERN)), lambda i: run(i, 1))
    return lines.where(F.size("lines") > 0).select("id", "content", F.explode(F.concat(runs, long)).alias("run")) \
        .select("id", "content", "run.*").distinct()


def _ranked(pairs: DataFrame, work: WorkTables, depth: int) -> DataFrame:
    """Places whose pair of ranks repeats, with their new ``rank`` and the ``first`` place of their interval."""
    groups = pairs.groupBy("r1", "r2").agg(F.count("*").alias("n"), F.min(F.struct(*PLACE)).alias("first")) \
        .where("n > 1").drop("n")
    # ids rise along the sorted partitions, which makes them ranks
    ranks = work.save(groups.repartitionByRange("r1", "r2").sortWithinPartitions("r1", "r2")
                      .withColumn("rank", F.monotonically_increasing_id()), f"ranks-{depth}")
    return work.save(pairs.join(ranks, ["r1", "r2"]).select(*PLACE, "depth", "rank", "first"), f"places-{depth}")


def later_runs(docs: DataFrame, min_lines: int, work: WorkTables) -> DataFrame:
    """Places (``id``, ``content``, ``at``) from which ``depth`` lines repeat an earlier place.

    ``docs`` has ``id``, ``content`` (a hash of the text) and ``text``.
    """
    depth, later = min_lines, None
    pairs = _places(docs, min_lines)
    while True:
        places = _ranked(pairs, work, depth)
        own = places.where(~F.struct(*PLACE).eqNullSafe(F.col("first"))).select(*PLACE, "depth")
        later = own if later is None else later.union(own)
        if places.isEmpty():
            return later
        places = places.where(F.col("depth") == depth)  # long lines of the first pass end here
        ahead = places.select(F.col("id").alias("id2"), F.col("content").alias("content2"),
                              (F.col("at") - depth).alias("at2"), F.col("rank").alias("r2"))
        pairs = places.join(ahead, F.col("id").eqNullSafe(F.col("id2")) & (F.col("content") == F.col("content2"))
                            & (F.col("at") == F.col("at2"))).select(*PLACE, F.col("rank").alias("r1"), "r2")
        depth *= 2
        pairs = pairs.withColumn("depth", F.lit(depth))


def _rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_removed = [], [], []
        for value, runs in zip(batch.column(1), batch.column(2), strict=True):
            text = value.as_py()
            lines = (text or b"").split(b"\n")
            worded = [i for i, line in enumerate(lines) if line.strip()]
            gone = np.zeros(len(worded) + 1, np.int64)
            for run in runs.as_py() or ():
                gone[run["at"]] += 1
                gone[run["at"] + run["depth"]] -= 1
            drop = {worded[i] for i in np.flatnonzero(np.cumsum(gone[:-1]))}
            texts.append(b"\n".join(line for i, line in enumerate(lines) if i not in drop) if drop else text)
            n_lines.append(len(worded))
            n_removed.append(len(drop))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()), pa.array(n_lines, pa.int64()),
             pa.array(n_removed, pa.int64())], names=["row", "text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Delete the later copies of long lines and of every run of ``min_lines`` lines or more.

    Returns ``row`` (the document's other columns), ``text`` (what is left, null if
    it was null), ``n_lines`` (lines with a word) and ``n_removed``. A run is a
    later copy if it also starts in a document with a smaller id, or earlier in
    the same one; null ids come first. Lines without a word are no part of runs
    and stay. Runs are judged on the given texts. Equal rows under one id count
    as one document and do not remove each other; rows that share an id with
    other texts are ordered by a hash of the text.
    """
    work = WorkTables(docs.sparkSession, "linedup")
    keys = [F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content")]
    runs = later_runs(docs.select(*keys, F.col(text_column).alias("text")), min_lines, work) \
        .groupBy("id", "content").agg(F.collect_list(F.struct("at", "depth")).alias("runs")) \
        .select(F.col("id").alias("id2"), F.col("content").alias("content2"), "runs")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column]).alias("row"),
                       F.col(text_column).cast("binary").alias("text"), *keys)
    joined = rows.join(runs, F.col("id").eqNullSafe(F.col("id2")) & (F.col("content") == F.col("content2")), "left") \
        .select("row", "text", "runs")
    return joined.mapInArrow(_rewrite, joined.drop("runs").schema.add("n_lines", "long").add("n_removed", "long")) \
        .withColumn("text", F.col("text").cast("string"))


def without_repeated_lines(docs: DataFrame, min_lines: int = 2, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """The documents with their columns, less the later copies of line runs.

    Documents of which nothing but later copies was there go; those that had no
    line with a word stay.
    """
    return remove_repeated_lines(docs, min_lines, id_column, text_column) \
        .where("n_removed = 0 or n_removed < n_lines") \
        .select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns])
