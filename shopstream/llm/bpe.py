"""Byte-level BPE: texts to token ids and back.

``encode`` cuts each text into pieces, as the tokenizer does, and turns every
distinct piece of a partition into tokens with recursive DuckDB queries: the
rows are the tokens of all pieces with their positions, neighbours are joined
with the merge table, and each turn contracts the leftmost pair of lowest rank
in every piece, until no piece has a pair that merges. ``decode`` joins ids with
the vocabulary and aggregates the bytes in order.

The vocabulary is a rank file: one base64 token and its rank on each line.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tokens import PIECE

# What is handled at a time: characters of text, bytes of new pieces, ids to decode.
TEXT_CHARACTERS = 2_000_000
PIECE_BYTES = 500_000
DECODED_IDS = 1_000_000

# Pieces whose tokens one task remembers.
REMEMBERED = 400_000

# Pieces of more bytes take the second query below, which needs fewer turns for them.
LONG_PIECE = 200

# Rows that the turns of one query for long pieces may gather.
GATHERED_ROWS = 4_000_000

MERGE = """
WITH RECURSIVE state(turn, word, pos, stop, token) AS (
    SELECT 0, word, pos, stop, token FROM start
    UNION ALL
    SELECT turn + 1, s.word, s.pos,
           CASE WHEN s.pos = h.pos THEN h.stop ELSE s.stop END,
           CASE WHEN s.pos = h.pos THEN h.joined ELSE s.token END
    FROM state s JOIN (
        SELECT word, best & 4294967295 AS pos, best >> 32 AS joined, (best & 4294967295) + size AS stop
        FROM (SELECT a.word, min(joined << 32 | a.pos) AS best
              FROM state a JOIN state b ON a.stop = b.pos JOIN merges ON lhs = a.token AND rhs = b.token
              GROUP BY a.word)
        JOIN vocabulary v ON v.token = best >> 32
    ) h ON s.word = h.word
    WHERE s.pos <= h.pos OR s.pos >= h.stop
)"""

# All places of the lowest pair merge in one turn if its token is settled: no token of
# lower rank begins or ends with it, so nothing else can come first. Of places that
# overlap, every second one merges.
MERGE_ALL_PLACES = """
WITH RECURSIVE state(turn, word, pos, stop, token) AS (
    SELECT 0, word, pos, stop, token FROM start
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT a.word, a.pos, a.stop AS middle, b.stop, joined
        FROM state a JOIN state b ON a.stop = b.pos JOIN merges ON lhs = a.token AND rhs = b.token
    ), lowest AS MATERIALIZED (
        SELECT word, min(joined << 32 | pos) AS best FROM pairs GROUP BY word
    ), places AS (
        SELECT p.*, lag(middle) OVER (ORDER BY pos) IS DISTINCT FROM pos AS opens
        FROM pairs p JOIN lowest USING (word) JOIN vocabulary v ON v.token = joined
        WHERE joined = best >> 32 AND (settled OR pos = best & 4294967295)
    ), chains AS (
        SELECT *, sum(opens::INT) OVER (ORDER BY pos) AS chain FROM places
    ), hits AS MATERIALIZED (
        SELECT * FROM chains QUALIFY row_number() OVER (PARTITION BY chain ORDER BY pos) % 2 = 1
    )
    SELECT turn + 1, s.word, s.pos, coalesce(h.stop, s.stop), coalesce(h.joined, s.token)
    FROM state s SEMI JOIN lowest ON s.word = lowest.word
    LEFT JOIN hits h ON s.pos = h.pos ANTI JOIN hits g ON s.pos = g.middle
    WHERE turn < $turns)
)"""

LAST_TURN = """
SELECT turn, word, pos, stop, token FROM state JOIN (SELECT word, max(turn) AS turn FROM state GROUP BY word)
USING (word, turn)"""

DECODE = """
SELECT row, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes FROM ids JOIN vocabulary USING (token) GROUP BY row"""


class Vocabulary:
    """A rank file in DuckDB tables of this process."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        if len(self.single) != 256:
            raise ValueError("the rank file lacks tokens for some single bytes")
        merges, early = [], set()
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    merges.append((left, right, rank))
                    early.update(part for part in (left, right) if part > rank)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        columns = pa.array([m[0] for m in merges]), pa.array([m[1] for m in merges]), pa.array([m[2] for m in merges])
        self._store("merges", pa.table(columns, ["lhs", "rhs", "joined"]))
        self._store("vocabulary", pa.table({
            "token": pa.array(self.ranks.values()), "size": pa.array(map(len, self.ranks)),
            "hex": [token.hex() for token in self.ranks],
            "settled": [rank not in early for rank in self.ranks.values()]}))

    @property
    def single(self) -> np.ndarray:
        """The token of each byte."""
        return np.array([self.ranks[bytes([i])] for i in range(256) if bytes([i]) in self.ranks], np.int64)

    def _store(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece, as 32-bit numbers."""
        sizes = np.array([len(piece) for piece in pieces])
        word = np.repeat(np.arange(len(pieces)), sizes)
        pos = np.arange(len(word)) + word  # a gap keeps pieces apart
        rows = pa.table({"word": word, "pos": pos, "stop": pos + 1,
                         "token": self.single[np.frombuffer(b"".join(pieces), np.uint8)]})
        if sizes.max() <= LONG_PIECE:
            rows = self._last_turn(MERGE, rows)
        else:
            turns, unfinished = max(1, GATHERED_ROWS // len(rows)), True
            while unfinished:
                rows = self._last_turn(MERGE_ALL_PLACES, rows, {"turns": turns})
                unfinished = rows["turn"].to_numpy().max() >= turns
        order = np.argsort(rows["pos"].to_numpy())
        tokens = rows["token"].to_numpy()[order].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(rows["word"].to_numpy(), minlength=len(pieces)))
        return [tokens[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _last_turn(self, query: str, rows: pa.Table, values: dict | None = None) -> pa.Table:
        self.db.register("start", rows)
        return self.db.sql(query + LAST_TURN, params=values).to_arrow_table()

    def learn(self, pieces: set[str]) -> None:
        """Remember the tokens of further pieces."""
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = pieces
        waiting: list[tuple[str, bytes]] = []
        for piece in new:
            data = piece.encode()
            if data in self.ranks:  # a token of its own, however its parts would merge
                self.known[piece] = np.int32(self.ranks[data]).tobytes()
            else:
                waiting.append((piece, data))
        waiting.sort(key=lambda pair: len(pair[1]))
        first = size = 0
        for i, (_, data) in enumerate(waiting):
            size += len(data)
            following = len(waiting[i + 1][1]) if i + 1 < len(waiting) else None
            if size >= PIECE_BYTES or following is None or len(data) <= LONG_PIECE < following:
                part = waiting[first: i + 1]
                self.known.update(zip([p for p, _ in part], self.merged([d for _, d in part]), strict=True))
                first, size = i + 1, 0

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text."""
        pieces = list(map(PIECE.findall, texts))
        self.learn(set().union(*pieces))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in pieces]
        offsets = np.append(0, np.cumsum([len(own) // 4 for own in ids])).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes behind each list of ids."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        tokens = ids.flatten()
        self.db.register("ids", pa.table({"row": np.repeat(np.arange(len(ids)), sizes),
                                          "pos": np.arange(len(tokens)), "token": tokens}))
        found = self.db.sql(DECODE).to_arrow_table()
        out = [b""] * len(ids)
        for row, data in zip(found["row"].to_pylist(), found["bytes"].to_pylist(), strict=True):
            out[row] = data
        return pa.array(out, pa.binary())


@lru_cache(1)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def _content(docs: DataFrame, ranks: str | None):
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _cuts(sizes: np.ndarray, most: int) -> list[int]:
    """Where to cut rows into parts of about ``most`` in size; a larger row is a part of its own."""
    part = np.cumsum(sizes) // most
    return [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(sizes)]


def encode(docs: DataFrame, ranks: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return id and ``ids``, the token ids of every text, without special tokens.

    ``ranks`` is the path of a rank file on the driver (default:
    ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names); its
    content, about a MB, travels with the tasks. Null and empty texts have no
    ids. Rows are encoded one by one: repeated rows and ids, null ids and further
    columns change nothing.
    """
    content = _content(docs, ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(content.value)
        for batch in batches:
            cuts = _cuts(pc.utf8_length(batch.column(1)).to_numpy(), TEXT_CHARACTERS)
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    part = batch.slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([part.column(0), vocabulary.encode(part.column(1).to_pylist())],
                                                     names=["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(rows: DataFrame, ranks: str | None = None, ids_column: str = "ids") -> DataFrame:
    """Return ``rows`` with the column of ids replaced by ``decoded``, their bytes.

    Null and empty lists give no bytes; null ids and ids that the vocabulary lacks
    are left out. The bytes need not be whole characters. All other columns stay.
    """
    content = _content(rows, ranks)
    others = [name for name in rows.columns if name != ids_column]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(content.value)
        for batch in batches:
            ids = batch.column(len(others))
            cuts = _cuts(ids.value_lengths().fill_null(0).to_numpy(), DECODED_IDS)
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(i).slice(a, b - a) for i in range(len(others))),
                         vocabulary.decode(ids.slice(a, b - a))], names=[*others, "decoded"])

    chosen = rows.select(*others, ids_column)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in chosen.schema[:-1])
    return chosen.mapInArrow(run, f"{schema}{', ' if others else ''}decoded binary")
