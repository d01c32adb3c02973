"""Word counts of the language model against plain counting, and its fit to held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from paytrust.llm.language_model import score
from tests.llm.odd_rows import documents, texts


def tokens(text: str | None) -> list:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_scores_equal_plain_counts(spark):
    given = texts(9, 300)
    rows = score(documents(spark, given, extra=True), F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(given)
    counts = Counter(t for i, text in enumerate(given) if i % 3 for t in tokens(text))
    total = sum(counts.values())
    for r in rows:
        own = tokens(given[r["doc_id"]])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert abs(r["base_score"] - base) < 1e-6 and r["score"] < 0


def test_model_beats_word_counts_on_held_out_texts(spark):
    given = [" ".join(f"w{(i * 7 + k * (1 + i % 3)) % 50}" for k in range(40)) for i in range(400)]
    rows = score(documents(spark, given), F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0").collect()
    assert sum(r["score"] for r in rows) > 0.6 * sum(r["base_score"] for r in rows)


def test_every_block_counts_for_the_weights(spark):
    # One block, then one for each of up to 160 tasks.
    given = [" ".join(f"w{(i * i + k * (1 + i % 7)) % (5 + i)}" for k in range(5 + i)) for i in range(160)]
    whole, cut = (
        {r["doc_id"]: r["score"] for r in score(documents(spark, given).repartition(n, "doc_id"), F.col("doc_id") % 4 != 0).collect()} for n in (1, 160)
    )
    assert len(whole) == len(cut) == len(given)
    assert all(abs(whole[i] - cut[i]) < 1e-6 for i in whole)


def test_nothing_to_learn_from(spark):
    rows = documents(spark, ["a b", None])
    assert all(r["n_known"] == 0 for r in score(rows, F.lit(None).cast("boolean")).collect())
    assert score(rows.limit(0), F.lit(True)).count() == 0
