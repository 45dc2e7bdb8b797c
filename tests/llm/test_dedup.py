"""Repeated passages, repeated lines and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstream.llm import jobs, linedup, passages, simhash
from shopstream.llm.components import connected_components
from shopstream.llm.worktables import WorkTables
from tests.llm.corpora import ODD, documents, prose, words


def kept_words(rows: list[tuple[int, str]], length: int) -> dict[int, list[str]]:
    seen, out = set(), {}
    for doc, text in sorted(rows):
        own = words(text)
        gone = set()
        for i in range(len(own) - length + 1):
            window = tuple(own[i: i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[doc] = [w for i, w in enumerate(own) if i not in gone]
    return out


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_passages_of_the_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    wanted = kept_words([(r.doc_id, r.text or "") for r in rows], 20)
    found = {r.doc_id: r for r in jobs.repeated_passages(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for r in rows:
        kept, got = wanted[r.doc_id], found[r.doc_id]
        assert (got.n_words, got.n_removed) == (len(words(r.text)), len(words(r.text)) - len(kept))
        assert got.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert sum(r.n_removed for r in found.values()) > 0


def test_passages_of_small_documents(spark):
    shared, loop = prose(1, 12), "x y " * 20
    rows = [(5, f"start {shared} end"), (2, shared), (9, loop), (7, f"{shared} {shared}"), *ODD]
    docs = documents(spark, rows).withColumn("doc", F.lit(1)).withColumn("runs", F.lit("clash")).repartition(3)
    found = {(r.doc_id, r.n_words): r.kept_text for r in passages.remove_repeated_passages(docs, 5).collect()}
    wanted = kept_words([(i, t) for i, t in rows[:4]], 5)
    for doc, text in rows[:4]:
        assert found[doc, len(words(text))] == " ".join(wanted[doc])
    assert found[3, 1] == "one" and found[None, 0] == "" and found[None, 3] == "a b c"
    empty = passages.remove_repeated_passages(docs.limit(0), 5)
    assert empty.count() == 0


def without_lines(rows: list[tuple[int, str]], least: int) -> dict[int, str]:
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if words(line)]
        gone = set()
        for k in range(len(worded) - least + 1):
            run = tuple(lines[i] for i in worded[k: k + least])
            if run in seen:
                gone.update(worded[k: k + least])
            seen.add(run)
        for i in worded:
            if len(words(lines[i])) >= 20:
                if (lines[i],) in seen:
                    gone.add(i)
                seen.add((lines[i],))
        out[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_lines_of_the_tables(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    wanted = without_lines(rows, 2)
    found = {r.doc_id: r for r in jobs.repeated_lines(spark, sf001).collect()}
    assert {d: r.kept_sha256 for d, r in found.items()} == \
        {d: hashlib.sha256(t.encode()).hexdigest() for d, t in wanted.items()}
    assert any(r.n_removed for r in found.values())


def test_lines_of_small_documents(spark):
    block = "\n".join(f"line {i}" for i in range(7))
    rows = [(4, f"own\n{block}\n\nmore"), (1, block), (6, "same\n" * 9), (8, block), (9, "line 1\nline 3"), *ODD]
    docs = documents(spark, rows).withColumn("at", F.lit(0)).withColumn("row", F.lit("clash"))
    left = linedup.without_repeated_lines(docs, 3)
    assert left.columns == docs.columns
    found = {r.doc_id: r.text for r in left.where("doc_id > 3").collect()}
    wanted = without_lines(rows[:5], 3)
    assert found == {i: wanted[i] for i in (4, 6, 9)}  # nothing is left of 8
    assert left.where("doc_id is null").count() == 2 and left.where("doc_id = 3").count() == 2
    assert linedup.without_repeated_lines(docs.limit(0), 3).count() == 0


def test_long_lines_count_alone(spark):
    long, short = " ".join(words(prose(5, 20))), " ".join(words(prose(6, 19)))
    rows = [(1, f"{long}\n{short}"), (2, long), (3, short), (4, f"own\n {long}\nmore"), (5, f"own 5\n{long}\n{short} "),
            (6, f"{long}\nown 6\n{long}")]
    found = {r.doc_id: r.text for r in linedup.without_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 3: short, 4: rows[3][1], 5: f"own 5\n{short} ", 6: "own 6"}


def plain_fingerprint(text: str | None) -> int:
    own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(own[i: i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, radius: int) -> dict:
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: root(i) for i in prints}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_near_duplicates_of_the_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    prints = {r.doc_id: plain_fingerprint(r.text)
              for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    wanted = groups(prints, 4)
    found = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == \
        {i: (f"{p:016x}", wanted[i]) for i, p in prints.items()}


@pytest.mark.parametrize("ranges", [5, 7])
def test_links_connect_chains(spark, monkeypatch, ranges):
    """Values in steps of up to four bits, searched with few and with many bit ranges."""
    monkeypatch.setattr(simhash, "ranges_needed", lambda n, radius: ranges)
    values, state = [], 1
    for i in range(300):
        state = (state * 6364136223846793005 + 1442695040888963407) % 2**64
        values.append(state if i % 5 == 0 else values[-1] ^ (1 << state % 64) ^ (1 << (state >> 9) % 64)
                      ^ (1 << (state >> 20) % 64) ^ (i % 2 << (state >> 31) % 64))
    values = list(dict.fromkeys(values))
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint long"), 4, len(values))
    found = {r.node: r.root for r in connected_components(links, WorkTables(spark, "test")).collect()}
    wanted = groups({v[0]: v[0] % 2**64 for v in signed}, 4)
    assert {v: found.get(v, v) for v in wanted} == wanted


def test_one_of_each_group_stays(spark):
    text = prose(3, 400)
    rows = [(8, text), (5, text), (5, text), (6, text + " end"), (7, prose(4, 50)), (None, prose(4, 50)), *ODD[:4]]
    docs = documents(spark, rows).withColumn("place", F.lit(1)).withColumn("id", F.lit("clash"))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 5, 7]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
