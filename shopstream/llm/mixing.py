"""Mixing sources to target sizes by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import WORD_PATTERN
from shopstream.llm.worktables import WorkTables

# Sources up to which their table is broadcast; about 100 bytes each.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (columns ``source``, ``source_size``, ``weight``).

    The targets sum to ``share`` times all sizes and follow the weights, but stop
    at ``most`` times a source's size; the excess goes to the others by weight
    until none is above. Each pass adds up the sources and fixes those that are
    full, so it ends after as many passes as there are levels, few in practice.
    Should every source be full, the sum stays below the share. Sources without
    words get none.
    """
    full = F.lit(most) * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= full
        row = sources.agg(F.sum(F.when(over, full)), F.sum(F.when(~over, F.col("weight"))),
                          F.count(F.when(over, 1))).first()
        if not row[1] or row[2] == capped:
            break
        capped = row[2]
        level = (share * total - (row[0] or 0)) / row[1]
    return sources.withColumn("target", F.when(over, full).otherwise(F.col("weight") * F.lit(level)).cast("double"))


def copies(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0,
           id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``row`` (all columns of the document), ``size`` (words), ``source_size``,
    ``target`` (both of its source) and ``copies``. A source's repetition rate is
    its target over its size; each document is taken floor(rate) times, and once
    more with the fraction as probability. The draw is a hash of the seed, the id
    and the text, so reruns agree, and equal rows draw alike.

    ``weights`` has ``source`` and ``weight``; null is a source of its own, and
    sources that it lacks are left out. Documents without words are never taken.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")) \
        .agg(F.sum(word_count(F.col(text_column))).alias("source_size"))
    named = weights.select(F.col("source").alias("name"), "weight")
    table = WorkTables(docs.sparkSession, "mixing").save(
        sizes.join(named, sizes.source.eqNullSafe(named.name)).drop("name"), "sources")
    targets = target_sizes(table, share, most)
    if table.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("of"),
                       word_count(F.col(text_column)).alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(2.0**53)
    taken = F.floor(rate) + F.when(uniform < rate - F.floor(rate), 1).otherwise(0)
    return rows.join(targets, rows.of.eqNullSafe(targets.source)) \
        .select("row", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).alias("copies"))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    sources = docs.select(F.col(source_column).cast("string").alias("source")).distinct() \
        .orderBy(F.col("source").asc_nulls_last())
    numbered = sources.rdd.zipWithIndex().map(lambda pair: (pair[0][0], float(weights[pair[1] % len(weights)])))
    return docs.sparkSession.createDataFrame(numbered, "source string, weight double")


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix itself: every document as often as ``copies`` decides, with all its columns."""
    return copies(docs, weights, share, most, seed, id_column, text_column, source_column) \
        .where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
