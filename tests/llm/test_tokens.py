"""Token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from paytrust.llm.packing import pack
from paytrust.llm.token_counts import count_tokens, merges
from paytrust.llm.tokens import tokenizer_path
from tests.llm.odd_rows import documents, texts


def test_merges_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    parts = ["the", "ing", "aa", "é", "中", "  ", " ", "\n", "x", "in", "er", "▁", "1", "."]
    made = [" " + "".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(3000)]
    found = merges(path).count([t.encode() for t in made])
    assert [len(library.encode(t[1:])) for t in made] == found.tolist()


def test_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    rows = count_tokens(documents(spark, texts(), extra=True), limit=100).collect()
    given = texts()
    assert len(rows) == len(given)
    for row in rows:
        text = given[row["doc_id"]] or ""
        n = len(library.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 100), repr(text[:50])


@pytest.mark.parametrize("parts", [1, 3])
def test_packing_keeps_every_id(spark, parts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sign = "<|endoftext|>"
    given = texts(2, 400) + [sign, f"a  {sign}b{sign}{sign} c", f"x {sign[:7]}", f"{sign[7:]} y\n{sign}\n", f"é {sign[:-1]} {sign}>"]
    rows = pack(documents(spark, given, extra=True).repartition(parts), size=256, open_windows=4).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) > 0
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(given):
        held = sorted(by_doc[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in held), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], repr(text)
        assert [r["start"] for r in held] == np.cumsum([0] + [r["length"] for r in held])[:-1].tolist()
        assert {r["doc_tokens"] for r in held} == {len(ids)}
    for held in by_sequence.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= total // 256 + parts


def test_empty_table(spark):
    none = documents(spark, [("1", "x")][:0])
    assert pack(none).count() == 0 and count_tokens(none).count() == 0
