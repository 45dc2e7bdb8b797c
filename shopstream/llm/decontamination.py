"""Search for benchmark items inside documents.

An item leaks where a document holds at least ``threshold`` of the item's
distinct five-word shingles. Documents are far longer than items, so their
resemblance says little; what counts is containment, and only the items are
sketched. An item of ``q`` shingles that leaks misses at most
``(1 - threshold) * q`` of them, so each leak shares one of the item's
``floor((1 - threshold) * q) + 1`` smallest shingle hashes. Items are cut into
size partitions, each with the sketch length that its largest item needs. The
sketches propose candidates, and exact shingle sets decide.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import blocks, hash_words, rolling, whole_runs

# Bytes of item text that are searched, and so broadcast, at a time.
BLOCK_BYTES = 32_000_000


def shingles(words: list[bytes], length: int) -> set[bytes]:
    """Distinct runs of ``length`` words; fewer words make one shingle."""
    if len(words) < length:
        return {b" ".join(words)} if words else set()
    return {b" ".join(words[i: i + length]) for i in range(len(words) - length + 1)}


def sketch_length(size: int, threshold: float) -> int:
    """Smallest hashes to keep for items of up to ``size`` shingles."""
    return size - math.ceil(Fraction(str(threshold)) * size) + 1


class ItemIndex:
    """Items with their sketches, in size partitions (powers of two)."""

    def __init__(self, items: list[tuple], length: int, threshold: float):
        self.length = length
        self.needed = Fraction(str(threshold))
        self.items: list[tuple] = []
        by_size: dict[int, list[int]] = defaultdict(list)
        hashes = []
        for item, text in items:
            words = text.lower().split()
            found = shingles(words, length)
            # items shorter than a shingle have no place in a long text that would mean a leak
            if len(words) >= length:
                by_size[len(found).bit_length()].append(len(self.items))
                self.items.append((item, found))
                hashes.append(np.unique(rolling(hash_words(words), length)))
        keys: dict[int, list[int]] = defaultdict(list)
        for bits, members in by_size.items():
            kept = sketch_length(2**bits - 1, threshold)
            for i in members:
                for h in hashes[i][:kept].tolist():
                    keys[h].append(i)
        self.owners = [keys[h] for h in sorted(keys)]
        self.keys = np.array(sorted(keys), np.uint64)
        self.seen = np.zeros(1 << 22, bool)  # most document shingles end here
        self.seen[self.keys >> np.uint64(42)] = True

    def search(self, block) -> Iterator[tuple[int, object, int, int]]:
        """(document's place in the block, item, shared shingles, item's shingles)."""
        if not len(self.keys):
            return
        hashes = rolling(block.hashes, self.length)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)] & whole_runs(block.counts, self.length))
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[place] == hashes[at]
        doc = np.searchsorted(block.ends, at[hit], side="right")
        candidates: dict[int, set[int]] = defaultdict(set)
        for d, key in set(zip(doc.tolist(), place[hit].tolist(), strict=True)):
            candidates[d].update(self.owners[key])
        for d in sorted(candidates):
            own = shingles(block.texts[d].lower().split(), self.length)
            for i in sorted(candidates[d]):
                item, wanted = self.items[i]
                shared = len(wanted & own)
                if shared >= self.needed * len(wanted):
                    yield d, item, shared, len(wanted)


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    rows = items.select(F.col(item_id), F.col(text).cast("binary")).where(F.col(text).isNotNull())
    for row in rows.toLocalIterator():
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _leaks(texts: pa.Array, index: ItemIndex) -> list[tuple]:
    """(place in ``texts``, item, shared shingles, item's shingles) of every leak."""
    before, found = 0, []
    for block in blocks([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", lower=True):
        found += [(before + d, *rest) for d, *rest in index.search(block)]
        before += len(block.texts)
    return found


def find_leaks(docs: DataFrame, items: DataFrame, length: int = 5, threshold: float = 0.8,
               id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id") -> DataFrame:
    """Return one row for each document and item it leaks: id, ``item_id``,
    ``n_shared`` and ``n_shingles`` (distinct shingles, of both and of the item).

    Words are compared in lower case (A-Z only). Items with fewer words than a
    shingle and null texts match nothing; items that share an id or a text are
    searched one by one. Documents are read whole and never shuffled; the items
    are broadcast in blocks of BLOCK_BYTES, with one pass over the documents for
    each block. Repeated documents each give their rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " \
             f"item {items.schema[item_id].dataType.simpleString()}, n_shared long, n_shingles long"

    def searcher(index):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = _leaks(batch.column(1), index.value)
                if leaks:
                    at, item, shared, size = zip(*leaks, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(item), pa.array(shared), pa.array(size)],
                        names=["id", "item", "n_shared", "n_shingles"])
        return run

    found = [rows.mapInArrow(searcher(docs.sparkSession.sparkContext.broadcast(ItemIndex(block, length, threshold))),
                             schema) for block in _item_blocks(items, item_id, text_column)]
    return reduce(DataFrame.union, found) \
        .select(F.col("id").alias(id_column), F.col("item").alias("item_id"), "n_shared", "n_shingles")


def drop_leaks(docs: DataFrame, items: DataFrame, length: int = 5, threshold: float = 0.8,
               text_column: str = "text", item_id: str = "item_id") -> DataFrame:
    """The documents that leak no item, with all their columns.

    Same search as ``find_leaks``; the rows stay in the task that reads them, so
    neither the texts nor a list of ids is shuffled.
    """
    text_at = docs.columns.index(text_column)

    def cleaner(index):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays = np.ones(len(batch), bool)
                for leak in _leaks(batch.column(0).field(text_at).cast(pa.binary()), index.value):
                    stays[leak[0]] = False
                yield batch.filter(pa.array(stays))
        return run

    for block in _item_blocks(items, item_id, text_column):
        rows = docs.select(F.struct("*").alias("row"))
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, length, threshold))
        docs = rows.mapInArrow(cleaner(index), rows.schema).select("row.*")
    return docs
