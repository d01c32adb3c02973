"""Repeated windows against a dictionary of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from paytrust.llm.repeats import WINDOW, Index, remove_repeats
from tests.llm.odd_rows import documents, texts


def expected(given: list) -> dict:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in given]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in words for i in range(len(w) - WINDOW + 1))
    found = {}
    for d, w in enumerate(words):
        gone = {i + k for i in range(len(w) - WINDOW + 1) if seen[tuple(w[i : i + WINDOW])] > 1 for k in range(WINDOW)}
        found[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return found


def test_index_counts_patterns():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 5, 700), 0)
    start = np.arange(600)
    patterns = [text[start + i] for i in range(5)]
    counts = Counter(tuple(text[i : i + 5]) for i in range(697))
    assert Index(text).count(patterns).tolist() == [counts[tuple(text[i : i + 5])] for i in start]


def test_repeats_equal_plain_search(spark):
    rng = random.Random(8)
    pool = [[f"{p}w{rng.randrange(400)}" for _ in range(rng.choice([34, 35, 36, 60, 120]))] for p in range(12)]
    given = texts(8, 30)
    for i in range(300):
        parts = [rng.choice(pool) if rng.random() < 0.4 else [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(50))] for _ in range(5)]
        given.append(rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part))
    given += given[-20:] + ["one two " * 300]
    rows = remove_repeats(documents(spark, given, extra=True).repartition(3)).collect()
    assert len(rows) == len(given)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == expected(given)


def test_nothing_repeats(spark):
    rows = documents(spark, ["a b", None])
    assert sorted((r["n_removed"], r["text"]) for r in remove_repeats(rows).collect()) == [(0, ""), (0, "a b")]
    assert remove_repeats(rows.limit(0)).count() == 0
