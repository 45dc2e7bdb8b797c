"""Periodic runs in texts: stretches that repeat a group of words again and again.

A run is a longest possible stretch of words in which words one period apart are
equal, for the smallest such period. ``periodic_runs`` finds every run of a text
and what is left of the text when only the first period of each run stays.

The words of some documents are compressed together, in turns: blocks of equal
neighbours become one symbol, then pairs of neighbours do. The levels form a
grammar in which equal stretches have equal symbols except near their borders,
so two places are compared in a few steps for each level, however far they agree.
A run of three periods or more covers two neighbouring multiples of its period.
Only these places are compared, for all periods together as many as there are
words times a logarithm, and the grammar tells how far each one extends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that are compressed together, and places that are compared together.
BLOCK_WORDS = 500_000
PLACES = 500_000

RUN = "struct<start: long, length: long, period: long>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """One level of the grammar, read from left to right."""

    symbols: np.ndarray
    ahead: np.ndarray | None    # equal symbols from here to the end of their block; None: always one
    parent: np.ndarray | None   # index of the symbol above; None at the top
    begins: np.ndarray | None   # whether the symbol is the first one below its parent
    below: np.ndarray | None    # index of the first symbol below; None at the bottom


def _names(left: np.ndarray, right: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    """Equal pairs get equal numbers from ``first`` on; also the next free number."""
    order = np.lexsort((right, left))
    new = np.ones(len(order), bool)
    new[1:] = (left[order[1:]] != left[order[:-1]]) | (right[order[1:]] != right[order[:-1]])
    names = np.empty(len(order), np.int64)
    names[order] = first - 1 + np.cumsum(new)
    return names, first + int(new.sum())


def _sides(symbols: np.ndarray, turn: int) -> np.ndarray:
    """Puts every symbol on one of two sides, anew in each turn."""
    mixed = (symbols.astype(np.uint64) + np.uint64(turn * 0x517CC1 + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(63)).astype(bool)


class Grammar:
    """Run-length grammar of a sequence in which negative numbers, each used once, part the documents."""

    def __init__(self, symbols: np.ndarray):
        free = int(symbols.max(initial=0)) + 1
        # for each level: its symbols, and where those of the next level begin
        self.steps: list[tuple[np.ndarray, np.ndarray | None, bool]] = []
        for turn in count():
            starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            if len(starts) < len(symbols):
                sizes = np.diff(np.append(starts, len(symbols)))
                self.steps.append((symbols, starts, True))
                symbols = symbols[starts]
                many = np.flatnonzero(sizes > 1)
                symbols[many], free = _names(symbols[many], sizes[many], free)
            if np.diff(np.flatnonzero(symbols < 0)).max(initial=0) <= 2:  # one symbol for each document
                break
            side = _sides(symbols, turn)
            word = symbols >= 0
            pairs = np.flatnonzero(side[:-1] & word[:-1] & ~side[1:] & word[1:])
            if len(pairs):
                names, free = _names(symbols[pairs], symbols[pairs + 1], free)
                stays = np.ones(len(symbols), bool)
                stays[pairs + 1] = False
                self.steps.append((symbols, np.flatnonzero(stays), False))
                symbols = symbols.copy()
                symbols[pairs] = names
                symbols = symbols[stays]
        self.steps.append((symbols, None, False))

    def levels(self, backwards: bool = False) -> list[Level]:
        """The levels from the words up; ``backwards`` gives those of the reversed sequence."""
        out, below = [], None
        for symbols, starts, blocks in self.steps:
            n = len(symbols)
            if backwards:
                symbols = symbols[::-1]
                if starts is not None:
                    starts = (n - np.append(starts[1:], n))[::-1]
            if starts is None:
                out.append(Level(symbols, None, None, None, below))
                break
            begins = np.zeros(n, bool)
            begins[starts] = True
            parent = np.cumsum(begins) - 1
            ahead = np.append(starts[1:], n)[parent] - np.arange(n) if blocks else None
            out.append(Level(symbols, ahead, parent, begins, below))
            below = starts
        return out


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from each place ``a`` on equal those from ``b`` on (``a`` and ``b`` differ)."""
    result = -a
    query = np.arange(len(a))
    left_at: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for level in levels:  # up, as long as the places agree
        at = np.arange(len(query))
        while len(at):
            x, y = a[at], b[at]
            go = level.symbols[x] == level.symbols[y]
            if level.begins is not None:
                go &= ~(level.begins[x] & level.begins[y])
            at, x, y = at[go], x[go], y[go]
            step = 1 if level.ahead is None else np.minimum(level.ahead[x], level.ahead[y])
            a[at], b[at] = x + step, y + step
        differ = level.symbols[a] != level.symbols[b]
        left_at.append((query[differ], a[differ], b[differ]))
        query, a, b = query[~differ], a[~differ], b[~differ]
        if not len(query):
            break
        a, b = level.parent[a], level.parent[b]
    query = a = b = np.empty(0, np.int64)
    for level, (more, x, y) in zip(levels[len(left_at) - 1::-1], left_at[::-1], strict=True):  # down to the first difference
        at = np.arange(len(query))
        while len(at):
            at = at[level.symbols[a[at]] == level.symbols[b[at]]]
            step = 1 if level.ahead is None else np.minimum(level.ahead[a[at]], level.ahead[b[at]])
            a[at] += step
            b[at] += step
        query, a, b = np.append(query, more), np.append(a, x), np.append(b, y)
        if level.below is not None:
            a, b = level.below[a], level.below[b]
    result[query] += a
    return result


def _places(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray, least: int,
            periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where a run may be, some at a time; the longest documents come first."""
    found, total = [], 0
    for period in range(1, int(sizes.max(initial=0)) // periods + 1):
        long_enough = int(np.searchsorted(-sizes, -max(least, periods * period), side="right"))
        if not long_enough:
            break
        grid = words[: ends[long_enough - 1]: period]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[1:] & same[:-1]) * period
        if len(at):
            found.append((at, np.full(len(at), period)))
            total += len(at)
            if total >= PLACES:
                yield tuple(map(np.concatenate, zip(*found, strict=True)))
                found, total = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def find_runs(texts: list[list], least: int = 24, periods: int = 3) -> list[np.ndarray]:
    """Start, length and period of every run of each list of words, by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    ends = np.cumsum(sizes + 1) + 1         # behind the mark that closes each document
    words = np.empty(int(ends[-1]) if len(ends) else 1, np.int64)
    words[0] = -1
    for k, i in enumerate(order):
        words[ends[k] - 1 - sizes[k]: ends[k] - 1] = np.fromiter(map(number.__getitem__, texts[i]), np.int64, len(texts[i]))
        words[ends[k] - 1] = -2 - k
    runs = np.empty((0, 3), np.int64)       # start, end, period
    forwards = backwards = None
    for at, period in _places(words, ends, sizes, least, periods):
        if forwards is None:
            grammar = Grammar(words)
            forwards, backwards = grammar.levels(), grammar.levels(backwards=True)
        end = at + period + common_length(forwards, at.copy(), at + period)
        start = at - common_length(backwards, len(words) - at, len(words) - at - period)
        whole = end - start >= np.maximum(least, periods * period)
        runs = np.concatenate([runs, np.stack([start, end, period], 1)[whole]])
        # one stretch shows up at several places, and with multiples of its period
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        new = np.ones(len(runs), bool)
        new[1:] = np.any(runs[1:, :2] != runs[:-1, :2], axis=1)
        runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    doc = np.searchsorted(ends, runs[:, 0], side="right")
    starts = ends - 1 - sizes
    runs = np.stack([runs[:, 0] - starts[doc], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    out = [runs[:0]] * len(texts)
    cuts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))[: len(doc)]
    for k, own in zip(doc[cuts], np.split(runs, cuts[1:]), strict=False):
        out[order[k]] = own
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that stay: of each run, those of its first period."""
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
    return b" ".join(words)


def _search(least: int, periods: int):
    def judge(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = find_runs(texts, least, periods)
        table = np.concatenate(runs)
        listed = pa.ListArray.from_arrays(
            np.append(0, np.cumsum([len(own) for own in runs])).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], fields=list(RUN_TYPE)))
        kept = [_collapsed(words, own) for words, own in zip(texts, runs, strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids), pa.array(map(len, texts), pa.int64()), listed, pa.array(kept, pa.binary())],
            names=["id", "n_words", "runs", "kept"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, total = [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                ids.append(batch.column(0).slice(i, 1))
                texts.append((text.as_py() or b"").split())
                total += len(texts[-1])
                if total >= BLOCK_WORDS:
                    yield judge(ids, texts)
                    ids, texts, total = [], [], 0
        if ids:
            yield judge(ids, texts)
    return run


def periodic_runs(docs: DataFrame, least: int = 24, periods: int = 3, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Return id, ``n_words``, ``runs`` and ``kept_text`` of every document.

    ``runs`` lists start (in words, from 0), length and period of every run of at
    least ``least`` words and ``periods`` periods, by start, then period.
    ``kept_text`` has the words that stand in no run behind its first period,
    joined by one space. Null, empty and short texts have no runs (null: no
    words, an empty text). Every row is judged by itself: repeated rows and ids,
    null ids and further columns change nothing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_search(least, periods), f"id {kind}, n_words long, runs array<{RUN}>, kept binary") \
        .select(F.col("id").alias(id_column), "n_words", "runs", F.col("kept").cast("string").alias("kept_text"))
