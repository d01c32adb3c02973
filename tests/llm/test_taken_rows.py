"""Rows taken by number, without moving their texts."""

from __future__ import annotations

import pytest

from paytrust.llm import mixing, ngram_join, texts


@pytest.fixture
def long_lists(spark):
    """A session in which no list counts as short, as with many documents."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("choose", [mixing.apply, ngram_join.distinct_documents])
def test_whole_texts_are_not_shuffled(long_lists, choose):
    rows = [(i, f"word{i} and a few more words", "s") for i in range(30)]
    found = choose(long_lists.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert {r["doc_id"] for r in found.collect()} == set(range(30))


@pytest.mark.parametrize("sent", [texts.BIT_WORDS, 0])
def test_each_row_is_taken_as_often_as_asked(spark, monkeypatch, sent):
    monkeypatch.setattr(texts, "BIT_WORDS", sent)
    rows = texts.numbered(spark.range(0, 1000, 1, 3).selectExpr("id", "'x' as row"))
    counts = rows.selectExpr("row", "given.id % 4 as times").where("times > 0 or row % 2 = 0")
    found = sorted(tuple(r) for r in texts.taken(rows, counts, 3).collect())
    assert found == [(i, "x") for i in range(1000) for _ in range(i % 4)]
    assert sorted(r["id"] for r in texts.taken(rows, counts).collect()) == [i for i in range(1000) if i % 4]
