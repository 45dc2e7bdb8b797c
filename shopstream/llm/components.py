"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.worktables import WorkTables


def _point_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node."""
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both_ways:
        pairs = pairs.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = pairs.join(smallest, "u")
    if both_ways:  # larger neighbours only
        out = linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")) \
            .union(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """Map every linked ``node`` to the smallest node it can reach, ``root``.

    ``links`` has two long columns, ``a`` and ``b``, in any order; nulls and
    self-links are ignored. Alternates between linking larger and smaller
    neighbours to the smallest one until the links stay as they are; the number
    of passes grows with the logarithm of the longest chain. Each pass is
    written as a table, so a lost executor repeats one pass at most.
    """
    edges = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links-0")
    state, turn = None, 0
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(found) == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, turn = tuple(found), turn + 1
        edges = work.save(_point_to_smallest(_point_to_smallest(edges, True), False), f"links-{turn}")
        work.drop(f"links-{turn - 1}")
