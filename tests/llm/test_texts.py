"""Quality rules, tokens, personal data, benchmark search and mixing against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.llm import decontamination, jobs, mixing, pii, quality, tokens
from tests.conftest import data_dir
from tests.llm.corpora import ODD, documents, prose, words


def counts(text: str | None) -> tuple:
    own = words(text)
    phrases = [tuple(own[i: i + 5]) for i in range(len(own) - 4)]
    often = Counter(phrases)
    covered = {i + k for i, p in enumerate(phrases) if often[p] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), len(own) < 10 or 100 * len(covered) > 20 * len(own))


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_quality_counts(spark, request, name):
    folder = request.getfixturevalue(name)
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        got = found[r.doc_id]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words,
                got.base_failed) == counts(r.text), r.doc_id
        assert not (got.base_failed and got.kept)


def test_quality_verdicts_follow_the_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = jobs.quality_verdicts(spark, sf001).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def lettered(seed: int, n: int) -> list[str]:
    return words(prose(seed, n).translate(str.maketrans("0123456789", "ghijklmnop")))


def test_junk_does_not_become_the_reference(spark):
    """Two thirds of the documents are junk, made up for the test: every other word is symbols."""
    clean = [(i, " ".join(lettered(i, 120))) for i in range(10)]
    junk = [(i, " ".join(w if k % 2 else "#$%*&|" for k, w in enumerate(lettered(i, 120)))) for i in range(10, 30)]
    assert {r.doc_id for r in quality.passing(documents(spark, clean + junk)).collect()} == set(range(10))


def test_characters_of_short_documents_count(spark):
    """The short document of symbols is made up for the test."""
    clean = [(i, " ".join(lettered(i, 120 if i else 60))) for i in range(10)]
    junk = (10, " ".join(w if k % 2 else "#$%*&|" for k, w in enumerate(lettered(10, 60))))
    assert {r.doc_id for r in quality.passing(documents(spark, [*clean, junk])).collect()} == set(range(10))


def test_quality_of_odd_rows(spark):
    docs = documents(spark, [*ODD, (9, prose(1, 200))], lang="xx").withColumn("words", F.lit("clash"))
    kept = quality.passing(docs)
    assert [r.doc_id for r in kept.collect()] == [9] and kept.columns == docs.columns
    assert quality.passing(docs.limit(0)).count() == 0


def test_divergence(spark):
    a, b = F.array(F.lit(0.5), F.lit(0.5), F.lit(0.0)), F.array(F.lit(0.0), F.lit(0.0), F.lit(1.0))
    row = spark.range(1).select(quality.divergence(a, b), quality.divergence(a, a)).first()
    assert row[0] == pytest.approx(1.0) and row[1] == 0.0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_token_counts(spark, request, name):
    from tokenizers import Tokenizer

    folder = request.getfixturevalue(name)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: r for r in jobs.token_counts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (found[r.doc_id].n_tokens, found[r.doc_id].n_bytes) == (n, len((r.text or "").encode()))
        assert found[r.doc_id].over_limit == (n > 1024)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab'stlé \n\t .1!<|>"), max_size=30) | st.text(max_size=20))
def test_token_counts_of_any_text(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if not hasattr(test_token_counts_of_any_text, "pair"):
        with open(path, encoding="utf-8") as file:
            test_token_counts_of_any_text.pair = Tokenizer.from_file(path), tokens.MergeCounter(file.read())
    library, counter = test_token_counts_of_any_text.pair
    for one in (text, f"{text}<|endoftext|>{text}"):
        assert counter.count(one) == len(library.encode(one, add_special_tokens=False).ids)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The patterns as they are written, with Python's own search."""
    out = []
    digits = lambda s: re.sub("[^0-9]", "", s)
    for kind, pattern, good in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)):
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if good(m[0])]
    return out


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("a_@..@1234 50-+()é"), max_size=40))
def test_patterns_of_any_text(text):
    assert pii.base_spans(text) == plain_spans(text)


def test_luhn():
    assert pii.luhn("4242424242424242") and not pii.luhn("4242424242424241")


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_personal_data_of_the_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    found = {r.doc_id: r for r in jobs.personal_data(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        base = [f"{k}:{a}:{b}" for k, a, b in plain_spans(r.text or "")]
        got = found[r.doc_id]
        assert got.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(got.spans.split(",")) or not base
        assert got.n_email == sum(s.startswith("email") for s in base)


def test_model_finds_held_out_spans(spark):
    """Learns from one half of the texts and is asked for the patterns' finds in the other."""
    texts = pii.sample_texts(spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet"))
    model, right, found, wanted = pii.train(texts[::2]), 0, 0, 0
    for text in texts[1::2]:
        for stretch, spans in pii.examples(text):
            got = [s for s in model.find(stretch) if s[0] in pii.PATTERN_KINDS]  # no pattern knows secrets
            right, found, wanted = right + len(set(got) & set(spans)), found + len(got), wanted + len(spans)
    assert right >= 0.85 * found and right >= 0.85 * wanted and wanted > 50


def test_secrets_of_the_tables(spark):
    """The tables' texts hold tokens of 40 hexadecimal digits, always in the same form."""
    folder = data_dir("sf0.1")
    found = {r.doc_id: r.spans.split(",") for r in jobs.personal_data(spark, folder).select("doc_id", "spans").collect()}
    wanted, right, all_found = 0, 0, sum(s.startswith("secret") for spans in found.values() for s in spans)
    for r in spark.read.parquet(f"{folder}/documents.parquet").where("text is not null").collect():
        for m in re.finditer(r'(?i)token = "([0-9a-f]{40})"', r.text):
            wanted, right = wanted + 1, right + (f"secret:{m.start(1)}:{m.end(1)}" in found[r.doc_id])
    assert wanted > 100 and right >= 0.9 * wanted and right >= 0.9 * all_found


def test_secrets_are_known_by_name():
    """Learns from made-up lines and is asked for others."""
    model = pii.train([])
    lines = list(pii.secret_examples(200, seed=2))
    assert sum(model.find(line) == spans for line, spans in lines) >= 0.9 * len(lines)


@pytest.mark.parametrize("text", ["+1 (2) 3-4", 'key="a1b2c3d4e5f6a7b8c9"', "a@b.c, 1.2.3.4", "12 34 5@6", "", "no digits"])
def test_best_cut_beats_every_other(text):
    """Adds up the scores of every way to cut a short text, under random weights."""
    lattice = pii.Lattice(text)
    draw = random.Random(len(text))
    names = sorted({f for row in lattice.ending for _, features in row for f in features})
    model = pii.SegmentModel({f: [draw.uniform(-1, 1) for _ in pii.KINDS] for f in names})

    def cuts(j: int) -> list[tuple[float, tuple]]:
        if j == 0:
            return [(0.0, ())]
        own = [(i, pii.KINDS[k], s) for i, features in lattice.ending[j] for k, s in enumerate(model.scores(features))]
        return cuts(j - 1) + [(score + s, (*spans, (kind, lattice.cuts[i], lattice.cuts[j])))
                              for i, kind, s in own for score, spans in cuts(i)]

    assert tuple(model.find(text)) == max(cuts(len(lattice.cuts) - 1))[1]


def leaks(docs: list, items: list) -> set:
    sets = lambda text: {tuple(w[i: i + 5]) for w in [words(text.lower())] for i in range(len(w) - 4)}
    wanted = [(i, sets(t)) for i, t in items]
    return {(d, i, len(s & own), len(s)) for d, t in docs for own in [sets(t)] for i, s in wanted
            if s and len(s & own) >= 0.8 * len(s)}


def test_benchmark_leaks_of_the_tables(spark, sf001):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()]
    found = {tuple(r) for r in jobs.benchmark_leaks(spark, sf001).collect()}
    assert found == leaks(read("documents", "doc_id"), read("benchmark", "item_id")) and found


def test_partial_leaks_in_long_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)  # several blocks of items
    items = [(i, prose(100 + i, 24 + i)) for i in range(8)] + [(90, None), (91, "too short")]
    docs = []
    for i in range(8):  # ever more of the item's end is missing
        own = words(items[i][1])
        docs.append((i, prose(i, 3000) + " " + " ".join(own[: len(own) - i]) + " " + prose(50 + i, 2000)))
    table = documents(spark, [*docs, *ODD]).withColumn("row", F.lit("clash"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    wanted = leaks(docs, items[:8])
    assert 2 < len(wanted) < 8
    assert {tuple(r) for r in decontamination.find_leaks(table, bench).collect()} == wanted
    clean = decontamination.drop_leaks(table, bench)
    assert clean.columns == table.columns and clean.count() == table.count() - len(wanted)
    assert decontamination.drop_leaks(table, bench.limit(0)).count() == table.count()


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_source_mix(spark, request, name):
    folder = request.getfixturevalue(name)
    sizes, of = defaultdict(int), {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        sizes[r.source] += len(words(r.text))
        of[r.doc_id] = r.source, len(words(r.text))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    low, high = 0.0, 1e9  # the level at which the capped targets use up the budget
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * n, weight[s] * level) for s, n in sizes.items())
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    found = jobs.source_mix(spark, folder).collect()
    assert len(found) == len(of)
    for r in found:
        source, size = of[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.taken in (0, size, 2 * size)
        assert r.target == pytest.approx(min(2 * sizes[source], weight[source] * level), rel=1e-6)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(sizes.values()), rel=0.1)
    assert sorted(found) == sorted(jobs.source_mix(spark, folder).collect())


def test_mix_of_odd_rows(spark):
    docs = documents(spark, ODD, source=None).withColumn("target", F.lit("clash"))
    out = mixing.mix(docs, mixing.cycled_weights(docs, (1,)), share=2.0)
    assert out.columns == docs.columns and out.where("doc_id = 3").count() == 4 and out.where("doc_id = 1").count() == 0
    assert mixing.mix(docs.limit(0), mixing.cycled_weights(docs, (1,))).count() == 0
