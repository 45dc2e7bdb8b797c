"""Round trips through web archives, and whole conversations."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.llm import chat, jobs, warc
from shopstream.session import new_run_dir


def test_archives_hold_every_page(spark, odd):
    rows = spark.read.parquet(f"{odd}/pages.parquet").collect()
    found = {r.page_id: r for r in jobs.page_archives(spark, odd).collect()}
    first = {}
    for r in sorted(rows, key=lambda r: r.page_id):
        first.setdefault(r.html or "", r.page_id)
    assert len(found) == len(rows)
    for r in rows:
        data, got = (r.html or "").encode(), found[r.page_id]
        refers = first[r.html or ""] if len(data) >= 100 and first[r.html or ""] != r.page_id else None
        assert (got.payload_bytes, got.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got.record_type, got.refers_to) == ("revisit" if refers is not None else "response", refers)


def test_oversized_payloads_travel_in_chunks(spark):
    """Made-up pages whose text looks like the marks of the format."""
    pages = ["", "\r\n\r\n", "a\r\n\r\nWARC/1.1\r\n\r\n" * 30, "x" * 1001 + "\r\n", "é" * 333, "\r", "y" * 100]
    table = spark.createDataFrame([(i, None if i == 4 else f"http://h/{i}", t) for i, t in enumerate(pages + pages)]
                                  + [(None, "http://h/none", "z" * 200), (50, "http://h/null", None)],
                                  "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    chunks = warc.chunked(warc.with_originals(table), size=50).cache()
    assert chunks.agg(F.max(F.length("data"))).first()[0] == 50
    whole = {r.page: r for r in chunks.where("last").collect()}
    assert all(r.digest == r.digest_so_far for r in whole.values() if r.refers_to is None)
    path = new_run_dir(spark, "warc-test")
    warc.write_archives(chunks, path, "2026-01-01T00:00:00Z")
    found = {r.page: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages) * 2 + 2 and found[None].n_bytes == 200 and found[50].n_bytes == 0
    for i, text in enumerate(pages + pages):
        data = text.encode()
        again = i >= len(pages) and len(data) >= 100
        assert (found[i].n_bytes, found[i].digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[i].refers_to == (i - len(pages) if again else None)
        assert found[i].url == (None if i == 4 else f"http://h/{i}")
    some = spark.read.format("binaryFile").load(path).first().content
    assert gzip.decompress(some).startswith(b"WARC/1.1\r\nWARC-Type: ")


@pytest.mark.parametrize("size", [1000, 3])
def test_snapshots_collapse(spark, monkeypatch, size):
    """Made-up chats: snapshots, copies, and one that only shares its first turn."""
    monkeypatch.setattr(chat, "SLICE", size)
    say = [("user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(11)]
    chats = {1: say[:2], 2: say[:4], 3: say, 4: say, 5: [say[0], ("assistant", "else")], 6: say[1:3],
             7: [(None, None)], 8: [(None, ""), ("user", "x")]}
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    log = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string") \
        .withColumn("position", F.lit("clash"))
    found = {}
    for r in sorted(chat.render_whole_conversations(log).collect(), key=lambda r: (r.conv_id, r.part)):
        found[r.conv_id] = found.get(r.conv_id, "") + r.chat
        assert r.n_turns == len(chats[r.conv_id])
    assert found.keys() == {3, 5, 6, 7, 8}
    assert found[5] == "<|im_start|>user\nturn 0<|im_end|>\n<|im_start|>assistant\nelse<|im_end|>\n"
    assert found[3].count("<|im_start|>") == 11 and found[3].index("turn 9") < found[3].index("turn 10")
    assert chat.render_whole_conversations(log.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_conversations_of_the_tables(spark, request, name):
    """Compares every conversation with every beginning of all others.

    The tables hold whole conversations only, so the test logs the beginnings of some of them again.
    """
    log = spark.read.parquet(f"{request.getfixturevalue(name)}/conversations.parquet")
    log = log.union(log.where("turn <= conv_id % 4").withColumn("conv_id", F.col("conv_id") - 1_000_000)) \
        .select("conv_id", "turn", "role", "text")
    turns = defaultdict(set)
    for r in log.collect():
        turns[r.conv_id].add((r.turn, r.role, r.text))
    nulls_first = lambda turn: [(v is not None, v) for v in turn]
    chats = {c: tuple((role or "", text) for _, role, text in sorted(own, key=nulls_first)) for c, own in turns.items()}
    begun = {own[:n] for own in chats.values() for n in range(1, len(own))}
    wanted, seen = {}, set()
    for c in sorted(chats, key=lambda c: (c is None, c)):
        if chats[c] not in begun | seen:
            wanted[c] = "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in chats[c])
        seen.add(chats[c])
    found = defaultdict(str)
    for r in chat.render_whole_conversations(log).orderBy("part").collect():
        found[r.conv_id] += r.chat
    assert found == wanted and len(wanted) < len(chats)
