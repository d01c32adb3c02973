"""Quality rules as a ledger: every rule is evaluated once per document.

`ledger` stores the measurements and one failure bit per rule.  Policies are
versioned sets of rules; applying one, or finding out what each of its rules
rejects alone, only reads the bits, never the texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from paytrust.llm.texts import Texts, map_texts, mix, owners, windows

#: Rules by bit; each is the condition, over the measurements, under which a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 60 * word_chars",
    "word_length": "word_chars > 25 * n_words or word_chars < 2 * n_words",
}
BASE = ("few_words", "repeated_words")
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}
MEASURED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The numbers the rules look at, for each text."""
    n, buf = len(texts), texts.buf
    starts, ends, first = texts.words()
    words = np.zeros(len(buf) + 1, np.int64)
    words[starts] = 1
    words = np.concatenate([[0], np.cumsum(words)])

    line_starts, line_ends, first_line = texts.runs(buf != 10)
    full = words[line_ends] > words[line_starts]
    # A word belongs to the line in which it starts, as no word crosses a line break.
    line_text = owners(first_line)[full]
    lines = texts.hashes(line_starts[full], line_ends[full]) ^ mix(line_text.astype(np.uint64))
    n_lines = np.bincount(line_text, minlength=n)
    distinct = np.unique(lines, return_index=True)[1]

    at, h = windows(texts.hashes(starts, ends), first, 3)
    h ^= mix(owners(first)[at].astype(np.uint64))
    _, where, times = np.unique(h, return_inverse=True, return_counts=True)
    covered = np.zeros(len(starts) + 2, bool)
    again = at[times[where] > 1]
    for i in range(3):
        covered[again + i] = True
    covered = np.concatenate([[0], np.cumsum(covered)])

    return {
        "n_words": np.diff(first),
        "word_chars": texts.per_text(((buf & 0xC0) != 0x80) & ~np.isin(buf, (9, 10, 11, 12, 13, 32))),
        "n_symbols": texts.per_text(_SYMBOL[buf]),
        "n_dup_lines": n_lines - np.bincount(line_text[distinct], minlength=n),
        "n_repeat_words": covered[first[1:]] - covered[first[:-1]],
        "n_lines": n_lines,
        "n_capitals": texts.per_text(_CAPITAL[buf]),
    }


def ledger(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and failure bits (column `failures`) of every document.

    One row per input row, repeated rows and null ids included; a null text
    counts as empty and other columns are ignored.
    """
    measured = map_texts(documents.select(id_column, text), measure, MEASURED, text)
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


def fails(policy: str) -> F.Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that it alone rejects.

    Documents are first counted by their failure bits, so the work after
    that is over at most two to the number of rules.
    """
    held = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = rows.groupBy(held.alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]]))
    one = counts.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    return one.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
    )


def verdicts(documents: DataFrame, policy: str = "v2") -> DataFrame:
    """The ledger with the verdicts of the base policy and of `policy`."""
    return ledger(documents).withColumns({"base_failed": fails("base"), "kept": ~(fails("base") | fails(policy))})
