"""Quality rules against a plain count, and the classifier's held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from paytrust.llm import queries
from paytrust.llm.quality_model import score, train
from paytrust.llm.quality_rules import ablation, verdicts
from tests.llm.odd_rows import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str) -> dict:
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if seen[w] > 1 for k in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
        "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words),
    }


def test_rules_equal_a_plain_count(spark):
    given = texts(5, 200) + ["a b c\na b c\n\n a b c\na b c", "# * $ %\n" * 30]
    rows = verdicts(documents(spark, given, extra=True)).collect()
    assert len(rows) == len(given)
    for row in rows:
        expected = measured(given[row["doc_id"]] or "")
        assert {k: row[k] for k in expected} == expected, repr(given[row["doc_id"]])
        assert not (row["base_failed"] and row["kept"])


def test_ablation_counts_rejections(spark):
    rows = verdicts(documents(spark, texts(5, 50)))
    found = {r["rule"]: (r["failed"], r["failed_alone"]) for r in ablation(rows, "base").collect()}
    short = rows.where("n_words < 50")
    assert found["few_words"] == (short.count(), short.where("100 * n_repeat_words <= 50 * n_words").count())


def test_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = queries.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    print(len(good), sum(good), len(bad), sum(bad))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1


def test_quality_model_of_odd_rows(spark):
    rows = documents(spark, texts(), extra=True)
    none = rows.select("doc_id", F.lit(None).cast("int").alias("quality"))
    scores = [r["score"] for r in score(rows, train(rows, none)).collect()]
    assert len(scores) == len(texts()) and all(0 <= s <= 1 for s in scores)
    assert score(rows.limit(0), train(rows, none)).count() == 0
