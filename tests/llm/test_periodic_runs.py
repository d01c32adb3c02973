"""Runs of repeated words against a plain search of all periods."""

from __future__ import annotations

import random
import re

import numpy as np

from paytrust.llm.periodic_runs import collapse_runs, runs
from paytrust.llm.queries import run_summary
from tests.llm.odd_rows import documents, texts


def expected(words: list) -> list[tuple[int, int, int]]:
    """Every run (start, length, period): for each period, the longest stretches of words equal to those a period earlier."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at - period, length), period)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_plain_search():
    rng = random.Random(6)
    rows = [[rng.randrange(k) for _ in range(n)] for k in (1, 2, 3) for n in (*range(12), 40, 90, 200)]
    for _ in range(200):
        row = []
        for _ in range(rng.randrange(1, 5)):
            base = [rng.randrange(rng.choice([2, 4, 90])) for _ in range(rng.randrange(1, 12))]
            row += base * rng.randrange(1, 9) + base[: rng.randrange(len(base))]
        rows.append(row)
    rows.append(([7] * 9 + [1, 2, 3]) * 12)
    words = np.array([w + 1 for r in rows for w in r], np.uint64)
    first = np.append(0, np.cumsum([len(r) for r in rows]))
    found = np.stack(runs(words, first), 1)
    for i, row in enumerate(rows):
        own = found[(found[:, 0] >= first[i]) & (found[:, 0] < first[i + 1])] - [first[i], 0, 0]
        assert list(map(tuple, own.tolist())) == expected(row), row


def test_collapsed_texts(spark):
    given = texts(9, 60) + ["so on and so on and so on and so on and then", "ha " * 5, "ha\n" * 6 + "ho", "x " * 30000 + "end"]
    rows = collapse_runs(documents(spark, given, extra=True).repartition(3)).collect()
    assert len(rows) == len(given)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", given[row["doc_id"]] or "")
        found = [tuple(r) for r in row["runs"]]
        if len(words) < 5000:
            assert found == expected(words)
        gone = {i for s, n, p in found for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [r["collapsed"] for r in rows if r["doc_id"] >= len(given) - 4 and r["runs"]] and collapse_runs(documents(spark, ["a"]).limit(0)).count() == 0


def test_summary_names_the_most_repetitive_run(spark):
    given = [None, "a b " * 4 + "x " + "c " * 6 + "d " * 6, "no run here"]
    rows = {r["doc_id"]: r for r in run_summary(documents(spark, given)).collect()}
    assert tuple(rows[1])[1:6] == (3, 9, 6, 1, 6000)
    assert tuple(rows[0])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[0]["runs_sha256"] == rows[0]["collapsed_sha256"] == rows[2]["runs_sha256"]
