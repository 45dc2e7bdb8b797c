"""Periodic runs, token ids and clusters against brute force and the tokenizer library."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopstream.llm import bpe, centroids, jobs
from shopstream.llm.periodic import find_runs, periodic_runs
from shopstream.llm.tokens import PIECE
from tests.llm.corpora import ODD, documents, prose


def plain_runs(words: list, least: int, periods: int) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, periods * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(1, 8)):
            n, kinds = rng.choice([0, 1, 5, 30, 80, 150]), rng.choice([1, 2, 3, 50])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n and rng.random() < 0.6:
                at = rng.randrange(n)
                stretch = words[at: at + 1 + rng.randrange((n - at) // 3 + 1)]
                words = words[:at] + stretch * rng.randrange(2, 9) + [rng.randrange(kinds) for _ in range(rng.randrange(9))]
            texts.append(words)
        least = rng.choice([2, 6, 24])
        assert [list(map(tuple, own.tolist())) for own in find_runs(texts, least)] == \
            [plain_runs(words, least, 3) for words in texts]


def test_runs_of_very_long_texts():
    assert [own.tolist() for own in find_runs([["a"] * 100_000, ["b", "c"] * 9 + ["d"]], 10)] == \
        [[[0, 100_000, 1]], [[0, 18, 2]]]


def test_runs_of_small_documents(spark):
    rows = [(7, "start " + "x y z\n" * 12 + "end"), (8, "a " * 30), (9, prose(2, 60)), *ODD]
    docs = documents(spark, rows).withColumn("runs", F.lit("clash")).withColumn("id", F.lit(1)).repartition(3)
    found = {(r.doc_id, r.n_words): r for r in periodic_runs(docs).collect()}
    assert found[7, 38].kept_text == "start x y z end" and [tuple(run) for run in found[7, 38].runs] == [(1, 36, 3)]
    assert found[8, 30].kept_text == "a" and found[9, 60].kept_text == " ".join(prose(2, 60).split())
    assert found[None, 0].runs == [] and found[None, 0].kept_text == "" and found[None, 3].kept_text == "a b c"
    assert periodic_runs(docs).count() == len(rows)
    assert periodic_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def test_token_ids_equal_the_library(ranks):
    ours = bpe.Vocabulary(ranks)
    library = tiktoken.Encoding("own", pat_str=PIECE.pattern, mergeable_ranks=ours.ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["", " ", " \n\n x", "a" * 50_000, " " * 5001 + "x", "the" * 300, "中文字" * 200, "é" * 999, "<|endoftext|>",
             *("".join(rng.choice(kinds) for _ in range(rng.randrange(2, 400)))
               for kinds in ("ab", "abc ", "aeinorst", "aé中 \t\n.'s1") for _ in range(20))]
    ids = ours.encode(texts)
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert ours.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_long_pieces_in_many_queries(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "GATHERED_ROWS", 1000)
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    ours = bpe.Vocabulary(ranks)
    library = tiktoken.Encoding("own", pat_str=PIECE.pattern, mergeable_ranks=ours.ranks, special_tokens={})
    text = "strengthening" * 30 + " and some words more"
    assert ours.encode([text, text]).to_pylist() == [library.encode_ordinary(text)] * 2


def test_encoding_and_decoding_of_the_tables(spark, ranks, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    library = tiktoken.Encoding("own", pat_str=PIECE.pattern, mergeable_ranks=bpe.Vocabulary(ranks).ranks, special_tokens={})
    found = {r.doc_id: r for r in jobs.token_ids(spark, odd).collect()}
    for row in docs.collect():
        ids, got = library.encode_ordinary(row.text or ""), found.pop(row.doc_id)
        assert (got.n_tokens, got.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert got.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert not found


def test_encoding_of_odd_rows(spark, ranks):
    docs = documents(spark, ODD).withColumn("ids", F.lit("clash")).withColumn("id", F.lit(0))
    encoded = bpe.encode(docs).withColumn("decoded_before", F.lit(None).cast("string"))
    assert sorted(bytes(r.decoded).decode() for r in bpe.decode(encoded).collect()) == sorted(t or "" for _, t in ODD)
    assert bpe.encode(docs.limit(0)).count() == 0
    lists = spark.createDataFrame([(1, None), (2, [10**6, None]), (3, [])], "k int, ids array<int>")
    assert [r.decoded for r in bpe.decode(lists).collect()] == [b""] * 3


def plain_clusters(vectors: dict, count: int, rounds: int, seed: int) -> dict:
    points = np.array(list(vectors.values()))
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:count]
    centers = np.array([vectors[i] for i in first])
    for turn in range(rounds + 1):
        distance = ((points[:, None] - centers) ** 2).sum(2)
        own = distance.argmin(1)
        if turn < rounds:
            centers = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else center
                                for c, center in enumerate(centers)])
    return {i: (int(own[n]), int(distance[n].min()), centers[own[n]].tolist()) for n, i in enumerate(vectors)}


def clustered(tables) -> dict:
    vectors, centers = tables
    return {r.vec_id: (r.cluster, r.distance, r.centroid) for r in vectors.join(centers, "cluster").collect()}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_clusters_of_the_tables(spark, request, name):
    rows = spark.read.parquet(f"{request.getfixturevalue(name)}/embeddings.parquet")
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int) for r in rows.collect()
               if r.embedding is not None and len(r.embedding) == 64
               and all(x is not None and math.isfinite(x) for x in r.embedding)}
    assert clustered(centroids.cluster(rows, 40, 5, 64, seed=2)) == plain_clusters(vectors, 40, 5, 2)


def test_clusters_of_small_vectors(spark):
    rng = random.Random(5)
    near = [(i, [rng.gauss(i % 3 * 9, 1), rng.gauss(i % 3 * 9, 1)]) for i in range(700)]
    same = [(i, [1.0, -2.0]) for i in range(1000, 1600)]
    large = [(2000, [2.0e5, -2.0e5]), (2001, [-2.0e5, 2.0e5])]
    odd = [(3000, None), (3001, []), (3002, [1.0]), (3003, [1.0, None]), (3004, [math.nan, 1.0]), (3005, [1.0, math.inf]),
           (3006, [1e30, 0.0])]
    rows = spark.createDataFrame([*near, *same, *large, *odd], "vec_id long, embedding array<double>") \
        .withColumn("cluster", F.lit("clash")).withColumn("id", F.lit(1))
    vectors = {i: np.floor(np.array(v) * 256).astype(int) for i, v in [*near, *same, *large]}
    assert clustered(centroids.cluster(rows, 7, 4, 2)) == plain_clusters(vectors, 7, 4, 0)
    few = rows.where("vec_id < 3").unionByName(rows.where("vec_id = 2").withColumn("vec_id", F.lit(None).cast("long")))
    found = centroids.cluster(few, 7, 4, 2)[0].collect()
    assert len(found) == 4 and {r.distance for r in found} == {0} and None in {r.vec_id for r in found}
    assert centroids.cluster(rows.limit(0), 7, 4, 2)[0].count() == 0


def test_curve_visits_neighbours():
    """Through a square of four by four cells each step leads to a cell beside the last."""
    cells = np.array([(x, y) for x in range(4) for y in range(4)])
    keys = centroids.curve_keys(cells.copy(), np.array([0, 0]), np.array([3, 3]))
    path = cells[sorted(range(16), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
