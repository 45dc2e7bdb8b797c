"""Personal data in texts: fixed patterns, and a semi-Markov model beside them.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their plain forms. A semi-Markov conditional random field finds further spans:
it scores whole candidate segments by features of the segment (its digits,
grouping, marks and surroundings), and dynamic programming over all ways to cut
a stretch of text chooses boundaries and kinds together. Entities have at most
MAX_PARTS parts; everything else is cut into single parts.

The model learns from what the patterns find in a bounded sample of documents, and
from made-up settings and log lines, which show it secrets: passwords, keys and tokens,
for which there is no pattern. A secret is known by its shape and by the name it is
given, so a checksum of the same shape is none. Secrets without a digit are not found.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
Span = tuple[str, int, int]  # kind, start, end in code points

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9][0-9.]*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Documents that the model learns from, and passes over them.
SAMPLE_DOCUMENTS = 300
PASSES = 6
MAX_PARTS = 14
# Characters of context on either side of digits and at signs that no pattern explains.
MARGIN = 24
# Characters within which the word around them is completed first.
REACH = 200
WORD = string.ascii_letters + string.digits + "._%+-/"

EVIDENCE = re.compile(r"[0-9@]+")
# A long mix of letters and digits is one part.
MIXED = "(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,}"
PARTS = re.compile(rf"{MIXED}|[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)
KEY = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/-]{16,}={0,2}")
NAMED = re.compile(r"""([A-Za-z]+)["']?\s*([=:]?)>?\s*["']?$""")

# Names of secrets, and of values that look like secrets but are none.
SECRET_NAMES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private-key", "auth", "credential")
OPEN_NAMES = ("commit", "sha", "checksum", "digest", "etag", "md5", "build", "revision", "file", "id", "image", "session")
MADE_UP = 400


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    # every address has its at sign after a run of local characters, so both are read once
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[Span]:
    for found in DOTTED.finditer(text):
        parts = found[0].split(".")
        if len(parts) < 4:
            continue
        starts, i = [found.start()], 0
        for part in parts:
            starts.append(starts[-1] + len(part) + 1)
        while i + 4 <= len(parts):
            four = parts[i: i + 4]
            if all(four):
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four):
                    yield "ip", starts[i], starts[i + 4] - 1
                i += 4
            else:
                i += 1


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; matches of one kind never overlap."""
    if not EVIDENCE.search(text):
        return []
    found = [*_emails(text), *_ips(text)]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


@lru_cache(1 << 16)
def _shape(body: str) -> tuple[str, ...]:
    """Features of a candidate segment's own text."""
    groups = re.findall("[0-9]+", body)
    digits = "".join(groups)
    quad = len(groups) == 4 and body.count(".") == 3 and len(body) == len(digits) + 3
    ends = lambda c: "9" if c in "0123456789" else "a" if c.isalpha() else " " if c.isspace() else c
    return (f"ends {ends(body[0])}{ends(body[-1])}", f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}",
            f"sizes {'-'.join(str(min(len(g), 9)) for g in groups[:6])}",
            f"luhn {12 < len(digits) < 20 and luhn(digits)}", f"quad {quad and all(int(g) < 256 for g in groups)}",
            f"at {min(body.count('@'), 2)} {'.' in body.rpartition('@')[2]} {any(c.isspace() for c in body)}",
            f"letters {any(c.isalpha() for c in body)} {'@' in body}",
            f"marks {''.join(sorted({c for c in body if not c.isalnum()}))[:8]}")


def _name(text: str, start: int) -> tuple[str, ...]:
    """Features of a possible secret: the name before it, and the sign between them."""
    name = NAMED.search(text[max(0, start - MARGIN): start])
    return ("key", f"name {name[1].lower()}", f"sign {name[2]}") if name else ("key", "no name")


class Lattice:
    """All ways to cut a stretch of text into segments.

    ``ending[j]`` lists the candidate entities that end at cut ``j``, as (cut where
    they begin, features). They have a digit or an at sign and no space beside a
    letter or at either end.
    """

    def __init__(self, text: str) -> None:
        parts = PARTS.findall(text)
        self.cuts = [0]
        for part in parts:
            self.cuts.append(self.cuts[-1] + len(part))
        self.ending: list[list[tuple[int, tuple[str, ...]]]] = [[]]
        for j in range(1, len(self.cuts)):
            found: list[tuple[int, tuple[str, ...]]] = []
            self.ending.append(found)
            end = self.cuts[j]
            after = text[end: end + 1]
            goes_on = after in "." and text[end + 1: end + 2].isalnum()
            for i in range(j - 1, max(-1, j - 1 - MAX_PARTS), -1):
                if parts[i].isspace():
                    if i == j - 1 or parts[i + 1].isalpha() or i and parts[i - 1].isalpha():
                        break
                    continue
                body = text[self.cuts[i]: end]
                if EVIDENCE.search(body):
                    before = text[max(0, self.cuts[i] - 1): self.cuts[i]]
                    named = _name(text, self.cuts[i]) if KEY.fullmatch(body) else ()
                    found.append((i, (*_shape(body), *named, f"open {before.isalnum()} {before in '+-._%@'} "
                                      f"{after.isalnum()} {after in '-_@'} {goes_on}", "any")))


class SegmentModel:
    """Semi-Markov conditional random field; what is no entity scores zero."""

    def __init__(self, weights: dict[str, list[float]] | None = None) -> None:
        self.weights = weights or {}
        self.squares: dict[str, list[float]] = {}

    def scores(self, features: tuple[str, ...]) -> list[float]:
        """Score of a segment as each of KINDS."""
        known = [self.weights[f] for f in features if f in self.weights]
        return [sum(column) for column in zip(*known, strict=True)] if known else [0.0] * len(KINDS)

    def learn(self, lattice: Lattice, spans: list[Span], kinds: int = len(KINDS), rate: float = 0.5) -> None:
        """One step up the log-likelihood of the right cut, of which only the first ``kinds`` are known."""
        n, cuts = len(lattice.cuts), lattice.cuts
        scored = [[(i, features, self.scores(features)[:kinds]) for i, features in row] for row in lattice.ending]
        forward, backward = [0.0] * n, [0.0] * n
        for j in range(1, n):
            forward[j] = _log_sum([forward[j - 1], *(forward[i] + s for i, _, row in scored[j] for s in row)])
        onward: list[list[float]] = [[] for _ in range(n)]
        for j in range(n - 1, 0, -1):
            backward[j] = _log_sum(onward[j]) if j < n - 1 else 0.0
            onward[j - 1].append(backward[j])
            for i, _, row in scored[j]:
                onward[i] += [backward[j] + s for s in row]
        right, slope = set(spans), {}
        for j in range(1, n):
            for i, features, row in scored[j]:
                for k, s in enumerate(row):
                    change = ((KINDS[k], cuts[i], cuts[j]) in right) - math.exp(forward[i] + s + backward[j] - forward[-1])
                    if abs(change) > 1e-4:
                        for feature in features:
                            slope.setdefault(feature, [0.0] * len(KINDS))[k] += change
        for feature, values in slope.items():
            squares = self.squares.setdefault(feature, [1e-6] * len(KINDS))
            weights = self.weights.setdefault(feature, [0.0] * len(KINDS))
            for k, value in enumerate(values):
                squares[k] += value * value
                weights[k] += rate * value / math.sqrt(squares[k])

    def find(self, text: str) -> list[Span]:
        """The entities of the best cut."""
        lattice = Lattice(text)
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)]
        for j in range(1, len(lattice.cuts)):
            best.append(max([(best[j - 1][0], j - 1, -1), *(
                (best[i][0] + s, i, k) for i, features in lattice.ending[j] for k, s in enumerate(self.scores(features)))]))
        out, j = [], len(best) - 1
        while j > 0:
            _, i, k = best[j]
            if k >= 0:
                out.append((KINDS[k], lattice.cuts[i], lattice.cuts[j]))
            j = i
        return out[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _stretches(text: str, evidence: Iterable[tuple[int, int]], taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches of text around the evidence, free of ``taken`` spans."""
    taken = sorted((start, end) for _, start, end in taken)
    low, k, held = 0, 0, None
    for start, end in evidence:
        while k < len(taken) and taken[k][1] <= start:
            low = max(low, taken[k][1])
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue  # a pattern explains it
        high = taken[k][0] if k < len(taken) else len(text)
        before, after = text[max(low, start - REACH): start], text[end: min(high, end + REACH)]
        begin = max(low, start - len(before) + len(before.rstrip(WORD)) - MARGIN)
        stop = min(high, end + len(after) - len(after.lstrip(WORD)) + MARGIN)
        if held and begin <= held[1]:
            held = (held[0], stop)
        else:
            if held:
                yield held
            held = (begin, stop)
    if held:
        yield held


def more_spans(text: str, taken: list[Span], model: SegmentModel) -> list[Span]:
    """What the model finds outside the spans that the patterns took."""
    evidence = (match.span() for match in EVIDENCE.finditer(text))
    return [(kind, start + a, start + b) for start, end in _stretches(text, evidence, taken)
            for kind, a, b in model.find(text[start:end])]


def examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Stretches of text with the spans that the patterns find there.

    Phone numbers are shown a second time without their plus sign, which people
    often leave out and the pattern needs.
    """
    spans = base_spans(text)
    for start, end in _stretches(text, (match.span() for match in EVIDENCE.finditer(text)), []):
        inside = [(kind, a - start, b - start) for kind, a, b in spans if start <= a and b <= end]
        yield text[start:end], inside
        if len(inside) == 1 and inside[0][0] == "phone":
            _, a, b = inside[0]
            yield text[start: start + a] + text[start + a + 1: end], [("phone", a, b - 1)]


def secret_examples(count: int = MADE_UP, seed: int = 1) -> Iterator[tuple[str, list[Span]]]:
    """Made-up lines with a random value, in every second one a secret; the same for the same seed."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))
    for i in range(count):
        letters = draw.choice(("0123456789abcdef", string.ascii_letters + string.digits))
        value = "".join(draw.choices(letters, k=draw.choice((20, 24, 32, 40, 64)))) + draw.choice(string.digits)
        name = draw.choice(OPEN_NAMES if i % 2 else SECRET_NAMES)
        left, right = draw.choice((('{} = "', '"'), ("{}=", ""), ("{}: ", ""), ('"{}": "', '"'), ("{}='", "'"), ("{} ", "")))
        before = f"{word()} {word()}{draw.choice((' ', '. ', chr(10)))}" + left.format(draw.choice((name, name.upper())))
        spans = [] if i % 2 else [("secret", len(before), len(before) + len(value))]
        yield f"{before}{value}{right}{draw.choice((' ', ', ', chr(10)))}{word()} {word()}", spans


def train(texts: Iterable[str], passes: int = PASSES) -> SegmentModel:
    """Fit a model to what the patterns find in ``texts``, which says nothing of secrets, and to made-up secrets."""
    model = SegmentModel()
    shown = [(Lattice(stretch), spans, len(PATTERN_KINDS)) for text in texts for stretch, spans in examples(text)]
    shown += [(Lattice(line), spans, len(KINDS)) for line, spans in secret_examples()]
    for _ in range(passes):
        for lattice, spans, kinds in shown:
            model.learn(lattice, spans, kinds)
    return model


def sample_texts(docs: DataFrame, text_column: str = "text", documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Texts with digits or at signs of at most ``documents`` documents, the same in every run.

    Of each text come the surroundings of its first such characters.
    """
    text = F.col(text_column)
    first = F.regexp_instr(text, F.lit("[0-9@]"))
    near = F.when(first > 0, F.substring(text, F.greatest(first - 80, F.lit(1)), F.lit(200)))
    rows = docs.select(near.alias("near")).where("near is not null")
    return [row.near for row in rows.orderBy(F.xxhash64("near"), "near").limit(documents).collect()]


def find_personal_data(docs: DataFrame, model: SegmentModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Return id, ``base`` and ``spans`` for every document.

    Both are arrays of (kind, start, end) by kind (in the order of KINDS) and
    start; positions are code points, the end exclusive. ``base`` has what the
    patterns find and ``spans`` the model's finds as well. Null and empty texts
    have none. Every row is searched by itself and whole.
    """
    order = {kind: i for i, kind in enumerate(KINDS)}
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SegmentModel(shared.value)
        key = lambda span: (order[span[0]], span[1])
        row = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=key)]
        for batch in batches:
            base, spans = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = base_spans(text)
                base.append(row(found))
                spans.append(row(found + more_spans(text, found, model)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(spans, kind)],
                                             names=["id", "base", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, base {found}, spans {found}") \
        .withColumnRenamed("id", id_column)
