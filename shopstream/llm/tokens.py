"""Token counts by byte-pair merging.

``count_tokens`` says how many tokens a byte-level BPE tokenizer would make of
each text, without making them. The text is cut into pieces as the tokenizer
cuts it; in each piece a heap yields the adjacent pair with the lowest rank and
a linked list joins it, until no pair has a rank. The count of a piece is its
bytes less its merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers cut text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A space beside other white space, or at an end of the text.
WIDE_GAP = re.compile(r" \s|\s |^ | $")

# Distinct words whose counts one Python worker remembers.
REMEMBERED = 1 << 19


def _symbol_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeCounter:
    """Counts tokens under one tokenizer definition (the JSON form)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        cut = spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) \
                or cut.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without a normalizer or a prefix space is supported")
        of = _symbol_bytes()
        ids: dict[str, int] = dict(of)
        # (left, right) packed into one number -> (rank, joined symbol)
        self.ranks: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            joined = ids.setdefault(left + right, len(ids))
            self.ranks.setdefault(ids[left] << 32 | ids[right], (rank, joined))
        added = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) \
            if added else None
        self.piece = lru_cache(REMEMBERED // 8)(self.count_piece)
        self.spaced = lru_cache(REMEMBERED)(lambda word: self.count_stretch(" " + word))

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece: its bytes less its merges."""
        symbols = list(piece.encode())
        n = count = len(symbols)
        ranks = self.ranks
        heap = []
        for i in range(n - 1):
            found = ranks.get(symbols[i] << 32 | symbols[i + 1])
            if found:
                heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        if not heap:
            return count
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            _, i, left, right, joined = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = joined, -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                found = ranks.get(joined << 32 | symbols[k])
                if found:
                    heapq.heappush(heap, (found[0], i, joined, symbols[k], found[1]))
            h = before[i]
            if h >= 0:
                found = ranks.get(symbols[h] << 32 | joined)
                if found:
                    heapq.heappush(heap, (found[0], h, symbols[h], joined, found[1]))
        return count

    def count_stretch(self, text: str) -> int:
        """Tokens of a stretch of text that no piece leaves."""
        return sum(map(self.piece, PIECE.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's own string counts as one."""
        total, parts = 0, [text]
        if self.special:
            parts = self.special.split(text)
            total = len(parts) - 1
        for part in parts:
            if WIDE_GAP.search(part):
                total += self.count_stretch(part)
            elif part:  # pieces begin at every lone space, so words can be remembered as they stand
                first, *rest = part.split(" ")
                total += self.count_stretch(first) + sum(map(self.spaced, rest))
        return total


@lru_cache(1)
def _counter(definition: str) -> MergeCounter:
    return MergeCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the driver
    (default: ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names); its
    content, a few MB, travels with the tasks. Null and empty texts have no
    bytes and no tokens. Rows are counted one by one: repeated rows and ids,
    null ids and further columns change nothing.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([counter.count(text.as_py()) for text in batch.column(2)], pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long") \
        .withColumnRenamed("id", id_column)
