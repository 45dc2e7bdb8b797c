"""Removal of repeated passages.

A passage repeats where a window of ``length`` consecutive words also starts
earlier: in a document with a smaller id, or earlier in the same document.
``remove_repeated_passages`` deletes every word that such a window covers, so
the first copy of each passage stays.

Every window gets a Rabin-Karp hash. Windows that share the smallest hash of
the five-word runs inside them travel together, which keeps neighbours of one
text in one row of the shuffle. Each block of documents sends a window once and
reports its own repeats itself, so a passage that a third of all documents
share reaches the counting task once for each block and not once for each copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import blocks, hash_words, rolling, whole_runs

ANCHOR_WORDS = 5
NO_ID = -(2**63)
RUNS = "anchor long, doc long, start int, n int, hashes binary"
LATER = "doc long, start int, n int, first long"


def _run_starts(*parts: np.ndarray) -> np.ndarray:
    """Where a new run begins: any of the arrays changes there."""
    new = np.ones(len(parts[0]), bool)
    new[1:] = np.logical_or.reduce([part[1:] != part[:-1] for part in parts])
    return np.flatnonzero(new)


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _later_places(order: np.ndarray, hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Those of ``order`` (by hash, document, start) that stand later than the first of their hash."""
    if not len(order):
        return order
    new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order[(doc[order] != doc[earliest]) | (start[order] != start[earliest])]


def _rows(anchor, doc, start, n, hashes, offsets) -> pa.RecordBatch:
    """Rows of RUNS; ``offsets`` cut ``hashes`` into the values of each row."""
    data = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(hashes))])
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)),
         pa.array(n.astype(np.int32)), data], names=["anchor", "doc", "start", "n", "hashes"])


def _windows(length: int):
    anchor_words = min(ANCHOR_WORDS, length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            inside = np.flatnonzero(whole_runs(block.counts, length))
            if not len(inside):
                continue
            ids = np.array([row[0] for row in block.rows], np.int64)
            which = np.repeat(np.arange(len(ids)), block.counts)[inside]
            start = inside - (block.ends - block.counts)[which]
            doc = ids[which]
            hashes = rolling(block.hashes, length)[inside]
            anchor = _smallest(rolling(block.hashes, anchor_words), length - anchor_words + 1)[inside]
            # the earliest place of each hash in this block is compared with other blocks
            order = np.lexsort((start, doc, hashes)) if np.any(ids[1:] <= ids[:-1]) \
                else np.argsort(hashes, kind="stable")
            again = np.zeros(len(order), bool)
            again[_later_places(order, hashes, doc, start)] = True
            for flag in (False, True):
                at = np.flatnonzero(again == flag)
                if not len(at):
                    continue
                cut = _run_starts(which[at], start[at] - np.arange(len(at)), *(() if flag else (anchor[at],)))
                first = at[cut]
                size = np.diff(np.append(cut, len(at)))
                if flag:  # known repeats: their number, and the first one's hash
                    yield _rows(anchor[first], doc[first], start[first], size, hashes[first],
                                np.arange(len(cut) + 1))
                else:
                    yield _rows(anchor[first], doc[first], start[first], np.zeros(len(cut)), hashes[at],
                                np.append(cut, len(at)))
    return run


def _later(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by anchor, document and start -> runs that repeat an earlier place.

    Works on whole anchors at a time and carries the last one of each batch on.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column(0).to_numpy()
        if not len(anchors):
            continue
        last = int(np.searchsorted(anchors, anchors[-1]))
        if last or (held and held[-1].column(0)[-1].as_py() != anchors[0]):
            yield from _compare([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    yield from _compare(held)


def _compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks() if batches else None
    if not table or not len(table):
        return
    rows = table.to_batches()[0]
    doc, start, n = (rows.column(i).to_numpy() for i in (1, 2, 3))
    _, offsets, data = rows.column(4).buffers()
    cuts = np.frombuffer(offsets, np.int32)[rows.column(4).offset:][: len(rows) + 1]
    hashes = np.frombuffer(data, np.uint8)[cuts[0]: cuts[-1]].view(np.uint64)
    sizes = np.diff(cuts) // 8
    row = np.repeat(np.arange(len(rows)), sizes)
    place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    known = n[row] > 0
    open_ = np.flatnonzero(~known)
    # places come in order within an anchor, and equal windows have equal anchors
    order = open_[np.argsort(hashes[open_], kind="stable")]
    later = np.sort(_later_places(order, hashes, doc[row], place))
    if len(later):
        cut = _run_starts(row[later], place[later] - np.arange(len(later)))
        yield _found(doc[row[later[cut]]], place[later[cut]], np.diff(np.append(cut, len(later))), hashes[later[cut]])
    if known.any():
        yield _found(doc[row[known]], place[known], n[row[known]], hashes[known])


def _found(doc, start, n, first) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
         pa.array(first.view(np.int64))], names=["doc", "start", "n", "first"])


def _cut(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                gone = np.zeros(len(words) + 1, np.int64)
                for found in runs.as_py() or ():
                    start, end = found["start"], found["start"] + found["n"] - 1 + length
                    window = rolling(hash_words(words[start: start + length]), length)
                    # rows that share an id may differ: a run counts where its first window stands
                    if end <= len(words) and len(window) and window.view(np.int64)[0] == found["first"]:
                        gone[start] += 1
                        gone[end] -= 1
                if gone.any():
                    stays = np.cumsum(gone[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary())], names=["id", "n_words", "n_removed", "kept"])
    return run


def repeated_windows(docs: DataFrame, length: int, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Runs of windows that repeat an earlier place: ``doc``, the first window's
    ``start``, their number ``n`` and the first one's hash ``first``.

    A null id comes before all others.
    """
    words = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.col(text_column).cast("binary").alias("text"))
    runs = words.mapInArrow(_windows(length), RUNS)
    return runs.repartition("anchor").sortWithinPartitions("anchor", "doc", "start").mapInArrow(_later, LATER)


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Return id, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    ``kept_text`` has the words that stay, joined by one space. Windows are
    judged on the given texts, not on what is left of them. Null, empty and
    short texts lose nothing (null: no words, an empty text). Rows that share an
    id, null included, count as one document: copies of one row do not remove
    each other. Further columns are not read.
    """
    runs = repeated_windows(docs, length, id_column, text_column).groupBy("doc") \
        .agg(F.collect_list(F.struct("start", "n", "first")).alias("runs"))
    words = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = words.schema["id"].dataType.simpleString()
    return words.join(runs, "doc", "left").select("id", "text", "runs") \
        .mapInArrow(_cut(length), f"id {kind}, n_words long, n_removed long, kept binary") \
        .select(F.col("id").alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
