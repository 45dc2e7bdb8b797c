"""Words of a text and rolling hashes over them.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
``bytes.split()`` cuts UTF-8 text at exactly those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"

# Multiplier of the rolling hash; odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


@dataclass
class Block:
    """The word hashes of some documents, one after the other."""

    rows: list[tuple]          # the other columns of each document
    texts: list[bytes]
    counts: np.ndarray         # words of each document
    hashes: np.ndarray         # uint64, one for each word

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.counts)


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def blocks(batches: Iterable[pa.RecordBatch], text: str, lower: bool = False,
           size: int = 1_000_000) -> Iterator[Block]:
    """Group documents into blocks of about ``size`` words.

    ``text`` names a binary column; a null text has no words. Every text is
    taken whole: a longer one makes a larger block.
    """
    rows: list[tuple] = []
    texts: list[bytes] = []
    hashes: list[np.ndarray] = []
    total = 0
    for batch in batches:
        others = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != text]
        for i, value in enumerate(batch.column(batch.schema.get_field_index(text))):
            data = value.as_py() or b""
            rows.append(tuple(column[i].as_py() for column in others))
            texts.append(data)
            hashes.append(hash_words((data.lower() if lower else data).split()))
            total += len(hashes[-1])
            if total >= size:
                yield Block(rows, texts, np.array([len(h) for h in hashes]), np.concatenate(hashes))
                rows, texts, hashes, total = [], [], [], 0
    if rows:
        yield Block(rows, texts, np.array([len(h) for h in hashes]), np.concatenate(hashes))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` values, modulo 2**64.

    Entry ``i`` is the sum of ``values[i + j] * BASE**j`` over the run, taken
    from prefix sums and then mixed so that every bit depends on all others.
    """
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    out = (sums[length:] - sums[:n]) * powers(pow(BASE, -1, 2**64), n)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def whole_runs(counts: np.ndarray, length: int) -> np.ndarray:
    """Which of the runs of ``rolling`` lie inside one document."""
    total = int(counts.sum())
    end = np.repeat(np.cumsum(counts), counts)
    return np.arange(max(0, total - length + 1)) + length <= end[: max(0, total - length + 1)]
