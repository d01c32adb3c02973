"""The tree of conversations against a dictionary of all beginnings."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from paytrust.llm.conversation_tree import build, end_digests

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(turns: list[tuple], ids: set) -> dict:
    """Each node's figures, from all beginnings of all conversations."""
    rows = {c: [] for c in ids | {t[0] for t in turns}}
    for conv, turn, role, text in turns:
        rows[conv].append((-1 if turn is None else turn, role or "", text or ""))
    rows = {c: tuple(x[1:] for x in sorted(r)) for c, r in rows.items()}
    members = {}
    for conv, row in rows.items():
        for depth in range(len(row) + 1):
            members.setdefault(row[:depth], []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def down(node: tuple) -> tuple[int, int]:
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [down(c) for c in children.get(node, [])]
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    found = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rows[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(convs), len(node)] = (parent, len(convs), len(children.get(node, [])), *down(node), sha256(ends.encode()).hexdigest())
    return found


def result(spark, turns: list[tuple], ids: set, **how) -> dict:
    df = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "'x' as number", "1 as shard", "2 as depth").repartition(3)
    rows = end_digests(build(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"), **how)).collect()
    found = {(r["conv_id"], r["depth"]): tuple(r[c] for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shard_turns", [60, 10**6])
def test_tree_equals_plain_search(spark, shard_turns):
    rng = random.Random(3)
    # Turns made up for the test: few different ones, so that many beginnings are shared.
    turns = [(c, t, rng.choice(["user", None, ""]), rng.choice(["a", "bb", None])) for c in range(150) for t in range(rng.randrange(1, 6))]
    turns += [(c, t, "user", "the same") for c in range(200, 330) for t in range(3)]
    turns += [(c, t, "user", f"long {t}") for c in (400, 401, 402) for t in range(150 + c % 2)]
    turns += [(500, None, "user", "early"), (500, 0, None, None), (-7, 0, "user", "the same")]
    ids = {1000, 1001, 3}
    assert result(spark, turns, ids, shard_turns=shard_turns) == expected(turns, ids)


def test_small_and_empty_tables(spark):
    assert result(spark, [(5, 0, "user", "hello")], set()) == expected([(5, 0, "user", "hello")], set())
    assert result(spark, [], {8, 9}) == expected([], {8, 9})
    assert result(spark, [], set()) == {}
    assert result(spark, [(None, 0, "user", "nobody's")], set()) == {}
