"""Near-copy groups against comparing every pair."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from paytrust.llm.ngram_join import differences, distinct_documents, identities, join, likely, outline, repeated
from paytrust.llm.texts import pieces
from tests.llm.odd_rows import documents, texts


def grams(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(given: list) -> dict:
    sets = [grams(t) for t in given]
    name = list(range(len(given)))

    def root(i: int) -> int:
        while name[i] != i:
            i = name[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                name[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def edited(rng: random.Random, words: list, edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("pqrst") + str(rng.randrange(99))
    return " ".join(words[rng.randrange(2) :])


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_comparing_all(spark, seed):
    rng = random.Random(seed)
    given = texts(seed, 40)
    passage = [f"common{i}" for i in range(60)]
    for size in [5, 6, 9, 12, 14, 15, 18, 25, 40, 90, 200, 300]:
        for _ in range(4):
            base = [f"w{rng.randrange(60)}" for _ in range(size)] + (passage if size > 50 else [])
            given += [edited(rng, base, rng.randrange(0, 1 + max(1, size // 25))) for _ in range(8)]
    base = [f"x{i}" for i in range(150)]
    given += [edited(rng, base, rng.randrange(4)) for _ in range(60)]
    rows = join(documents(spark, given, extra=True)).collect()
    assert len(rows) == len(given)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(given)


def test_one_document_of_each_group_stays(spark):
    given = ["a b c d e f", "A b c d e f", "", None, "other words stand here now", "a b c d e f"]
    kept = distinct_documents(documents(spark, given, extra=True))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4] and "component_id" in kept.columns
    assert join(kept.limit(0)).count() == 0


def test_documents_without_ids_stay(spark):
    given = [(None, "a b c d e f"), (None, "other words stand here now"), (None, ""), (3, "A b c d e f"), (4, "words of one more text")]
    kept = distinct_documents(documents(spark, given, extra=True)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, ""), (0, "other words stand here now"), (3, "A b c d e f"), (4, "words of one more text")]


def test_one_row_stays_of_a_repeated_document(spark):
    given = [(1, "a b c d e f")] * 5 + [(2, "a b c d e f"), (7, "one text under this id"), (7, "quite another under the same id")]
    kept = distinct_documents(documents(spark, given)).collect()
    assert sorted(tuple(r) for r in kept) == [(1, "a b c d e f"), *given[-2:]]


def test_links_of_texts_without_an_id_of_their_own(spark):
    words = [[f"{name}{i}" for i in range(60)] for name in "abc"]
    given = [(None, " ".join(words[0])), (1, " ".join(words[0][1:]))]
    given += [(5, " ".join(w)) for w in words[1:]] + [(2 + i, " ".join(w[1:])) for i, w in enumerate(words[1:])]
    found = sorted((r["n_shingles"], r["doc_id"] or 0, r["component_id"]) for r in join(documents(spark, given)).collect())
    assert found == [(55, 1, 1), (55, 2, 2), (55, 3, 3), (56, 0, 1), (56, 5, 2), (56, 5, 3)]


def test_outlines_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for n, m, shared in [(1, 1, 0), (1, 1, 1), (300, 240, 240), (3000, 2500, 2400), (40_000, 300, 100), (5000, 5000, 2500)]:
        pool = np.unique(rng.integers(0, 2**64, n + m, dtype=np.uint64))
        rng.shuffle(pool)
        a, b = pool[:n], pool[n - shared : n - shared + m]
        apart = differences(outline(a), outline(b))
        assert apart == differences(outline(b), outline(a)) <= n + m - 2 * shared
        assert apart >= (n + m - 2 * shared) / 3 or n > 8 * m


def test_few_rows_pass_that_are_not_asked_for(spark):
    rows = spark.range(-5000, 5000).selectExpr("id", "xxhash64(id) as key")
    asked = rows.where("id % 100 = 0")
    found = {r["id"] for r in likely(rows, asked).collect()}
    assert set(range(-5000, 5000, 100)) <= found and len(found) < 110
    assert likely(rows, asked.limit(0)).count() == 0


def most_memory(work) -> int:
    """The most bytes that a call holds at once."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_texts_takes_little_memory():
    rng = random.Random(3)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(2000)]})
    identities(next(pieces(batch, "text"))[1])  # the table of powers stays
    assert most_memory(lambda: [identities(texts) for _, texts in pieces(batch, "text")]) < 24_000_000


def test_repeated_ngrams_are_counted_in_little_memory():
    rng = np.random.default_rng(4)
    given = [np.unique(rng.integers(0, 2**63, 50_000, np.uint64)) for _ in range(20)]
    given += [np.array([5, 2**64 - 1], np.uint64)] * 3 + [np.array([2**64 - 1], np.uint64)]
    found = []
    assert most_memory(lambda: found.append(repeated(given))) < 1.5 * 8_000_000
    assert found[0].to_pydict() == {"gram": [-1], "n": [4]}
    assert [repeated([np.arange(n, dtype=np.uint64)]).num_rows for n in range(6)] == [0] * 6
