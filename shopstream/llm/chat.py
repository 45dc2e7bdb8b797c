"""Chat logs: keep whole conversations and render them.

Some services log a conversation anew after every turn, so the table holds
snapshots of which each begins the next. A rolling hash over the turns names
every beginning of every conversation; a conversation whose own name is the
proper beginning of another one is a snapshot and goes, and of equal ones the
smallest id stays.

A conversation may hold very many turns. Numbers and hashes are therefore summed
up by slices of it, and the slices' totals are carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.llm.worktables import WorkTables

# Turns in one slice, and in one rendered part.
SLICE = 1000
# What stands before, between and after the role and the text of a turn.
MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def _running(turns: DataFrame, values: list[str], combine, add) -> DataFrame:
    """Replace ``values`` by their running totals over each conversation's turns.

    ``combine`` is the aggregate and ``add`` joins two of its results. Totals run
    inside each slice; what earlier slices add up to is carried over.
    """
    inside = Window.partitionBy("conv", "slice").orderBy("turn", "role", "text") \
        .rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("c").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy(F.col("conv").alias("c"), F.col("slice").alias("s")) \
        .agg(*[combine(v).alias(f"{v}_all") for v in values])
    carried = totals.select("c", "s", *[F.coalesce(combine(f"{v}_all").over(earlier), F.lit(0)).alias(f"{v}_before")
                                        for v in values])
    return turns.withColumns({v: combine(v).over(inside) for v in values}) \
        .join(carried, F.col("conv").eqNullSafe(F.col("c")) & (F.col("slice") == F.col("s"))) \
        .withColumns({v: add(F.col(v), F.col(f"{v}_before")) for v in values}) \
        .select(*turns.columns)


def numbered_turns(log: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Turns with their ``position`` in the conversation and two hashes, ``h1`` and
    ``h2``, of the conversation up to and including them.

    Repeated rows count once. Turns are ordered by number, role and text, nulls
    first.
    """
    turns = log.select(F.col(id_column).alias("conv"), F.col(turn_column).cast("long").alias("turn"),
                       F.col(role_column).alias("role"), F.col(text_column).alias("text")).distinct() \
        .withColumns({"slice": F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(2**62))), "position": F.lit(1)})
    turns = _running(turns, ["position"], F.sum, lambda a, b: a + b)
    part = lambda seed: F.xxhash64(F.lit(seed), "position", F.coalesce("role", F.lit("")), F.isnull("text"), "text")
    return _running(turns.withColumns({"h1": part(1), "h2": part(2)}), ["h1", "h2"], F.bit_xor,
                    lambda a, b: a.bitwiseXOR(b))


def render_whole_conversations(log: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                               role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Return the conversations that no other one continues, as chat text.

    One row for each SLICE turns of a conversation: id, ``part`` (from 0),
    ``n_turns`` (of the whole conversation) and ``chat``, the part's turns between
    MARKS. Joined in order, the parts give the whole text; most conversations
    have one. Null roles and texts are rendered as empty, and a null id is a
    conversation of its own.
    """
    work = WorkTables(log.sparkSession, "chat")
    turns = work.save(numbered_turns(log, id_column, turn_column, role_column, text_column), "turns")
    name = ["position", "h1", "h2"]
    whole = turns.groupBy("conv").agg(F.max(F.struct(*name)).alias("end")).select("conv", "end.*")
    ends = whole.groupBy(*name).agg(F.count("*").alias("n_ends"),
                                    F.min(F.struct(F.isnull("conv").alias("last"), "conv")).alias("kept"))
    # a conversation that others continue has more turns with its name than ends
    ongoing = turns.groupBy(*name).agg(F.count("*").alias("n"))
    kept = ends.join(ongoing, name).where("n = n_ends").select(F.col("kept.conv").alias("c"),
                                                               F.col("position").alias("n_turns"))
    text = F.concat(F.lit(MARKS[0]), F.coalesce("role", F.lit("")), F.lit(MARKS[1]),
                    F.coalesce("text", F.lit("")), F.lit(MARKS[2]))
    part = F.floor((F.col("position") - 1) / SLICE).alias("part")
    return turns.join(kept, F.col("conv").eqNullSafe(F.col("c"))) \
        .groupBy(F.col("conv").alias(id_column), part, "n_turns") \
        .agg(F.sort_array(F.collect_list(F.struct("position", text.alias("t")))).alias("turns")) \
        .select(id_column, "part", "n_turns", F.array_join("turns.t", "").alias("chat"))
