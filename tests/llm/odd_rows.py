"""Small tables of texts that are made up for the tests, odd rows included."""

from __future__ import annotations

import random

ODD = [
    None, "", " ", "\n\n", "a", "a b", "  two  spaces ", " no break   em 　", "tab\tand\r\nlines\n\nlines\nlines",
    "<|endoftext|> <s> </s> <unk> ▁ a▁b", "é" * 40 + " ñandú 中文字符 🎉🎉 ́", "x" * 3000, "ab" * 700 + " " * 90 + "\n" * 50,
    "\x00\x1f\x7f\x85 \x1c", "1234567890 12.5% don't we'll I'm", "Aaaaa aaaaa aaaaaa", " ".join(["again and again"] * 400),
]


def texts(seed: int = 1, n: int = 120) -> list[str | None]:
    """The odd texts, random ones over a small alphabet, and copies of some."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("abcdeht in.,\n  é▁") for _ in range(rng.randrange(1, 400))) for _ in range(n)]
    return ODD + made + made[:10]


def documents(spark, rows, extra: bool = False):
    """A documents table of (text) or (id, text) rows; `extra` adds columns whose names might clash."""
    rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    if extra:
        df = df.selectExpr("*", *[f"'x' as {c}" for c in ("n_words", "key", "part", "size", "ids", "score", "kept", "h", "n", "component_id")])
    return df
