"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set where it is set in more than half of
the hashes of the text's shingles. Documents whose fingerprints differ in few
bits are linked. Links are found with BK-trees, whose children are keyed by
their Hamming distance to the parent, so that a search follows only the edges
within its radius.

One tree over all fingerprints would grow with the corpus, so the search is cut
into shards: two fingerprints within ``d`` bits agree on at least ``k - d`` of
any ``k`` bit ranges, and meet in the shard of those ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from shopstream.llm.components import connected_components
from shopstream.llm.worktables import WorkTables

SEED = 42
# Fingerprints that a shard should hold on average.
SHARD_SIZE = 256
# Hashes added up before 16-bit counters could overflow.
LANE = 60_000
SHIFTS = np.arange(16, dtype=np.uint64)[:, None]


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, joined by one space, in lower case (A-Z only)."""
    words = text.lower().split()
    if len(words) <= length:
        return np.array([xxh64_intdigest(b" ".join(words), SEED)] if words else [], np.uint64)
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends + 1 - sizes
    n = len(words) - length + 1
    return np.fromiter((xxh64_intdigest(joined[a:b], SEED)
                        for a, b in zip(starts[:n].tolist(), ends[length - 1:].tolist(), strict=True)), np.uint64, n)


def fingerprint(hashes: np.ndarray) -> int:
    """Bits set in more than half of the hashes."""
    counts = np.zeros((16, 4), np.int64)
    for at in range(0, len(hashes), LANE):  # four counters of 16 bits in each number
        lanes = (hashes[at: at + LANE] >> SHIFTS) & np.uint64(0x0001000100010001)
        counts += lanes.sum(axis=1, dtype=np.uint64).view(np.uint16).reshape(16, 4)
    return int(np.packbits((2 * counts > len(hashes)).T.ravel(), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return ``id``, ``content`` (a hash of the text) and ``fingerprint`` (long) of every document.

    A text of fewer words than a shingle is one shingle; a null or blank text
    has the fingerprint zero.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(shingle_hashes(text.as_py() or b"", shingle))
                                 for text in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=["id", "content", "fingerprint"])

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("content"),
                       text.cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, content long, fingerprint long")


class BKTree:
    """Integers under the Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Insert a new value and return its number."""
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        at = 0
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)
        return new

    def within(self, value: int, radius: int) -> list[int]:
        """Numbers of all values within ``radius`` bits."""
        found, rest = [], [0] if self.values else []
        while rest:
            at = rest.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            children = self.children[at]
            if children:
                rest += [child for d, child in children.items() if -radius <= d - distance <= radius]
        return found


def _link_shard(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected in one shard: one less than its members at most."""
    tree, parent = BKTree(), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for value in values:
        near = tree.within(value, radius)
        new = tree.add(value)
        parent.append(new)
        for other in near:
            a, b = root(other), root(new)
            if a != b:
                parent[b] = a
                yield tree.values[other], value


def _ranges(count: int) -> list[tuple[int, int]]:
    """64 bits cut into ``count`` ranges, as (shift, mask)."""
    cuts = [round(64 * i / count) for i in range(count + 1)]
    return [(a, (1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]


def ranges_needed(n: int, radius: int) -> int:
    """The fewest bit ranges whose shards hold about SHARD_SIZE of ``n`` fingerprints."""
    count = radius + 1
    while n / 2 ** (64 * (count - radius) / count) > SHARD_SIZE and count < radius + 5:
        count += 1
    return count


def links(prints: DataFrame, radius: int, n: int) -> DataFrame:
    """Links (``a``, ``b``) that join all ``fingerprint`` values, each given once,
    which chains of steps of ``radius`` bits or fewer connect."""
    cuts = _ranges(ranges_needed(n, radius))
    keep = len(cuts) - radius
    value = F.col("fingerprint")
    shards = [F.xxhash64(F.lit(i), *(F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(mask))
                                     for shift, mask in chosen))
              for i, chosen in enumerate(combinations(cuts, keep))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values = None, []

        def out() -> Iterator[pa.RecordBatch]:
            pairs = list(_link_shard(values, radius)) if len(values) > 1 else []
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(side, np.uint64).view(np.int64)) for side in zip(*pairs, strict=True)],
                    names=["a", "b"])

        for batch in batches:
            for key, one in zip(batch.column(0).to_pylist(),
                                batch.column(1).to_numpy().view(np.uint64).tolist(), strict=True):
                if key != shard:
                    yield from out()
                    shard, values = key, []
                values.append(one)
        yield from out()

    return prints.select(F.explode(F.array(*shards)).alias("shard"), "fingerprint") \
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int, id_column: str, text_column: str) -> DataFrame:
    """id, content, fingerprint and ``root``, the fingerprint that names the component."""
    work = WorkTables(docs.sparkSession, "simhash")
    prints = work.save(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = work.save(prints.select("fingerprint").distinct(), "distinct")
    roots = connected_components(links(distinct, radius, distinct.count()), work)
    return prints.join(roots, prints.fingerprint == roots.node, "left") \
        .select("id", "content", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Return id, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of ``radius`` bits or fewer
    reach from the document. Equal texts have equal fingerprints and are
    searched once. Null and blank texts share the fingerprint zero, which is
    linked like any other. A null id names a component only where it has no
    other id. Repeated rows each get their row.
    """
    found = _grouped(docs, shingle, radius, id_column, text_column)
    smallest = found.groupBy("root").agg(F.min("id").alias("component_id"))
    return found.join(smallest, "root").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest id.

    All columns stay. A null id comes last. Of rows that share the id one stays,
    and of fully equal rows too.
    """
    kept = _grouped(docs, shingle, radius, id_column, text_column).groupBy("root") \
        .agg(F.min(F.struct(F.isnull("id").alias("last"), "id", "content")).alias("kept")).select("kept.id", "kept.content")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                       F.xxhash64(text_column).alias("content"))
    one = Window.partitionBy(rows.id, rows.content).orderBy(F.xxhash64("row"))
    return rows.join(kept, rows.id.eqNullSafe(kept.id) & (rows.content == kept.content), "left_semi") \
        .withColumn("place", F.row_number().over(one)).where("place = 1").select("row.*")
