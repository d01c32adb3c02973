"""Personal data against the plain patterns; all addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from paytrust.llm.personal_data import KINDS, find, graph, pattern_spans, redact, train
from tests.llm.odd_rows import documents, texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text: str) -> list:
    return sorted((m.start(), i, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(PLAIN[k], text) if valid(k, m[0]))


def test_patterns_equal_plain_search():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "+", "1", "22", "255", "4111 1111 1111 1111", "4111111111111111", " ", "-", "_", "(", "x@y.zz", "1.2.3.4", "é"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert pattern_spans(text) == plain(text), text


def test_long_unbroken_texts_take_linear_time():
    rng = random.Random(5)
    text = "".join(rng.choice("abcXYZ0123456789+/") for _ in range(10**6)) + "@"
    start = time.perf_counter()
    graph(text, pattern_spans(text))
    assert time.perf_counter() - start < 20


def test_field_adds_repeats_and_keeps_the_rest(spark):
    given = texts(3, 30) + [f"call +1 (212) 555-{i:04} or a{i}@mail.example now, room {i} of 10.0.0.{i % 250}" for i in range(300)]
    given += ["call +1 (212) 555-0199 today. " + "text " * 50 + "Again: (212) 555-0199. In 2016 we sold 350 of them."]
    rows = documents(spark, given, extra=True)
    field = train(rows)
    found = {r["doc_id"]: r for r in find(rows, field).collect()}
    assert len(found) == len(given)
    for i, text in enumerate(given):
        spans = plain(text or "")
        assert [found[i][f"n_{k}"] for k in KINDS] == [sum(s[1] == j for s in spans) for j in range(4)]
        assert set(found[i]["spans"].split(",")) >= {f"{KINDS[k]}:{a}:{b}" for a, k, b in spans}
    last = redact(rows, field).where(f"doc_id = {len(given) - 1}").first()
    assert last["text"].count("<phone>") == 2 and "In 2016 we sold 350 of them." in last["text"] and last["key"] == "x"
    assert find(rows.limit(0), train(rows.limit(0))).count() == 0
