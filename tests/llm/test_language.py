"""Languages: the folded product against the kernel written out, and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paytrust.llm import queries
from paytrust.llm.language import FLAGS, identify, presence, scaled, train
from paytrust.llm.texts import pieces
from tests.llm.odd_rows import documents, texts


def flags(given: list[str]) -> np.ndarray:
    return np.concatenate([f for _, t in pieces(pa.RecordBatch.from_pydict({"text": given}), "text") for f in presence(t)])


def test_kernel_counts_shared_grams():
    given = ["the cat", "The CAT!", "a hat", "été", "", "x"]

    def grams(text: str) -> set:
        raw = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in text.lower().encode())
        return {raw[i : i + n] for n in range(1, 5) for i in range(len(raw) - n + 1)}

    rows = scaled(flags(given))
    for i, a in enumerate(map(grams, given)):
        for j, b in enumerate(map(grams, given)):
            assert abs(rows[i] @ rows[j] - len(a & b) / max(1, len(a) * len(b)) ** 0.5) < 1e-5


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    given = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, tables).where("held_out").join(given, "doc_id").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in rows)
    print(right, len(rows))
    assert right / len(rows) > 0.97 and all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    # Labels made up for the test.
    rows = documents(spark, texts() + ["12 34", "中文"], extra=True).selectExpr("*", "case when doc_id % 3 = 0 then 'aa' when doc_id % 3 = 1 then 'bb' end as lang")
    found = {r["doc_id"]: r for r in identify(rows, train(rows)).collect()}
    given = texts() + ["12 34", "中文"]
    assert len(found) == len(given)
    for i, text in enumerate(given):
        known = any(c.isalpha() for c in text or "")
        assert (found[i]["lang_pred"] in ("aa", "bb")) == known and (known or found[i]["lang_pred"] == "und") and 0 <= found[i]["score"] <= 1
    assert {r["lang_pred"] for r in identify(rows, train(rows.where("lang is null"))).collect()} == {"und"}
    assert identify(rows.limit(0), train(rows)).count() == 0 and FLAGS % 8 == 0
    one = identify(rows, train(rows.where("lang = 'aa'"))).collect()
    assert {r["lang_pred"] for r in one} == {"aa", "und"}
