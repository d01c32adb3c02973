"""Find personal data with exact patterns and a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A
conditional random field then labels every number-like or address-like
stretch of a document: neighbours in the text are linked, and so are distant
stretches with the same digits or name, so that a number recognised in one
place is also recognised where it is written in another way.  Its weights are
fitted to counts over all documents, with the patterns' finds as labels.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # the last label is "none of them"
NONE = len(KINDS)
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What the field labels: unbroken stretches around an @, and numbers with their usual separators.
#: The part before an @ is only looked for where a stretch begins, so that long ones are read once.
STRETCH = re.compile(r"(?<![^\s@<>,;:])[^\s@<>,;:]++@[^\s@<>,;:]+|\+?\(?[0-9](?:[\x20().-]{0,2}[0-9])*+")
MARK = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[^0-9]+")
#: A stretch is labelled only where the field is this sure.
SURE = 0.95
NEIGHBOUR, REPEAT = 0, 1
#: Added to the log-odds of what a pattern has found.
CERTAIN = 10
#: Prior count of repeats with equal labels; the patterns alone would teach that other spellings are harmless.
SAME = 1000
NEAR = 40

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind."""
    found: list[Span] = []
    if not MARK.search(text):
        return found
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def shape(stretch: str, digits: str) -> int:
    """The stretch's features as bits: signs in it, and its number of digits by range."""
    signs = ["@" in stretch, stretch.count(".") == 3, "(" in stretch, "-" in stretch, " " in stretch, stretch[:1] == "+"]
    length = bisect_right((1, 4, 7, 10, 12, 14, 20), len(digits))
    checked = 14 <= len(digits) <= 19 and luhn(digits)
    return sum(bool(s) << i for i, s in enumerate([*signs, checked])) | 1 << 7 + length


FEATURES = 7 + 8


@dataclass
class Graph:
    """The stretches of one document, their features, pattern labels and links."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    labels: np.ndarray
    links: np.ndarray  # from, to, kind of link


def graph(text: str, found: list[Span]) -> Graph:
    """Link each stretch to the one close before it and to the last one with the same digits or name."""
    spans, shapes, labels, links = [], [], [], []
    if not MARK.search(text):
        return Graph(spans, *(np.zeros(0, np.int64),) * 2, np.zeros((0, 3), np.int64))
    before: dict[str, int] = {}
    known = iter([*found, (len(text) + 1, NONE, len(text) + 2)])
    start, kind, end = next(known)
    for i, m in enumerate(STRETCH.finditer(text)):
        digits = DIGITS.sub("", m[0])
        while end <= m.start():
            start, kind, end = next(known)
        spans.append(m.span())
        shapes.append(shape(m[0], digits))
        labels.append(kind if start < m.end() else NONE)
        if i and m.start() - spans[i - 1][1] <= NEAR:
            links.append((i - 1, i, NEIGHBOUR))
        key = m[0].partition("@")[0].lower() if "@" in m[0] else digits[-10:] if len(digits) >= 7 else ""
        if key:
            if key in before:
                links.append((before[key], i, REPEAT))
            before[key] = i
    return Graph(spans, np.array(shapes, np.int64), np.array(labels, np.int64), np.array(links, np.int64).reshape(-1, 3))


def bits(shapes: np.ndarray) -> np.ndarray:
    """Features as a matrix of zeros and ones."""
    return (shapes[:, None] >> np.arange(FEATURES) & 1).astype(float)


@dataclass
class Field:
    """Weights of features by label, and of label pairs by kind of link."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, g: Graph, rounds: int = 12) -> np.ndarray:
        """Each stretch's probability of each label, by loopy message passing along all links at once."""
        own = bits(g.shapes) @ self.weights
        given = np.flatnonzero(g.labels != NONE)
        own[given, g.labels[given]] += CERTAIN
        if len(g.links):
            a, b, kind = g.links.T
            source, target = np.append(a, b), np.append(b, a)
            weight = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(a))
            sent = np.zeros((len(source), LABELS))
            for _ in range(rounds):
                belief = own.copy()
                np.add.at(belief, target, sent)
                new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + weight, axis=1)
                sent = (sent + new - new.max(1, keepdims=True)) / 2
            own = own + 0
            np.add.at(own, target, sent)
        p = np.exp(own - own.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def fit(shapes: np.ndarray, labels: np.ndarray, counts: np.ndarray, pairs: np.ndarray, steps: int = 400) -> Field:
    """Fit the features' weights to label counts; the links' weights are the labels' association in `pairs`.

    Features that the patterns use to decide are damped, so that a stretch
    that lacks one of them still resembles its kind.
    """
    x, y = bits(shapes), np.eye(LABELS)[labels]
    n = np.log1p(counts)[:, None]
    weights = np.zeros((FEATURES, LABELS))
    for _ in range(steps if len(x) else 0):
        p = np.exp(x @ weights)
        p /= p.sum(1, keepdims=True)
        weights += 0.5 * (x.T @ (n * (y - p)) / n.sum() - 0.002 * weights)
    joint = pairs + 1.0
    joint[REPEAT] += SAME * np.eye(LABELS)
    joint /= joint.sum((1, 2), keepdims=True)
    expected = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    return Field(weights, np.clip(np.log(joint / expected), -3, 3))


def per_row(rows: DataFrame, make: Callable[[list], dict[str, list]], schema: str) -> DataFrame:
    """Run `make` over the texts of each Arrow batch, a null text as an empty one; keeps the id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = make([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | made)

    return rows.select("doc_id", "text").mapInArrow(run, "doc_id long, " + schema)


def train(documents: DataFrame) -> Field:
    """Fit the field to all documents.

    Each task counts features with labels, and label pairs by kind of link;
    there are only so many of either, so what reaches the driver is bounded.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                g = graph(text, pattern_spans(text))
                pairs = ((g.links[:, 2] * LABELS + g.labels[g.links[:, 0]]) * LABELS + g.labels[g.links[:, 1]]) if len(g.links) else []
                for code in [*(g.shapes * LABELS + g.labels).tolist(), *(-1 - np.asarray(pairs, np.int64)).tolist()]:
                    counts[code] = counts.get(code, 0) + 1
        yield pa.RecordBatch.from_pydict({"code": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    held = documents.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code")
    rows = np.array([(r["code"], r["n"]) for r in held.collect()], np.int64).reshape(-1, 2)
    nodes, links = rows[rows[:, 0] >= 0], rows[rows[:, 0] < 0]
    pairs = np.zeros(2 * LABELS * LABELS)
    pairs[-1 - links[:, 0]] = links[:, 1]
    return fit(nodes[:, 0] // LABELS, nodes[:, 0] % LABELS, nodes[:, 1], pairs.reshape(2, LABELS, LABELS))


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that together with what the field adds beside it."""
    base = pattern_spans(text)
    g = graph(text, base)
    if not (g.labels == NONE).any():
        return base, base
    sure = field.marginals(g)
    kind = sure.argmax(1)
    new = (g.labels == NONE) & (kind != NONE) & (sure.max(1) >= SURE)
    return base, sorted(base + [(g.spans[i][0], int(kind[i]), g.spans[i][1]) for i in np.flatnonzero(new)])


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(documents: DataFrame, field: Field) -> DataFrame:
    """Counts by kind, and all spans in code points, end exclusive.

    One row per input row; a null text has none.  The counts and
    `base_sha256` are of the patterns' finds, `spans` also holds what the
    field adds.  Other columns than doc_id and text are ignored.
    """

    def make(texts: list[str]) -> dict[str, list]:
        found = [all_spans(t, field) for t in texts]
        counts = {f"n_{k}": [sum(s[1] == i for s in base) for base, _ in found] for i, k in enumerate(KINDS)}
        digests = [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]
        return counts | {"base_sha256": digests, "spans": [written(spans) for _, spans in found]}

    return per_row(documents, make, ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def redact(documents: DataFrame, field: Field) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets; other columns stay as they are."""

    def clean(text: str | None) -> str | None:
        parts, last = [], 0
        for start, kind, end in all_spans(text or "", field)[1]:
            if start >= last:
                parts += [text[last:start], f"<{KINDS[kind]}>"]
            last = max(last, end)
        return "".join(parts) + text[last:] if parts else text

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(clean, batch.column(at).to_pylist()), batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
