"""The mix of sources against targets found step by step."""

from __future__ import annotations

import re

from paytrust.llm.mixing import apply, mix


def targets(sizes: dict) -> dict:
    """Share out by weight; cap, share the excess again, until none is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    capped, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > 2 * sizes[s]]
        if not above:
            return capped | share
        for s in above:
            capped[s] = 2 * sizes[s]
            left -= capped[s]


def test_mix_meets_targets(spark):
    rows = [(i, None if i % 41 == 0 else " word\n" * (i % 17), None if i % 13 == 0 else f"s{min(9, i % 23)}") for i in range(3000)]
    rows += [(None, "a b", "s1"), (7, "a b", "s1"), (7, "a b", "s1"), (9000, None, "nothing"), (9001, "x " * 5000, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' as part", "1 as target", "2 as size")
    found = mix(df).collect()
    assert len(found) == len(rows)
    sizes, taken, given = {}, {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"\S+", text or ""))
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        given[r["source"]] = r["target"]
    expected = targets(sizes)
    for source, target in expected.items():
        assert abs(given[source] - target) < 1e-6 * max(1, target)
        assert taken[source] == round(given[source]) or abs(taken[source] - target) <= 0.5
    again = mix(df.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix(df.limit(0)).count() == 0


def test_rows_without_ids_are_mixed(spark):
    rows = [(None, f"word{i} and more", "s") for i in range(20)]
    # A single source is taken one and a half times.
    assert apply(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 30


def test_repeated_rows_keep_to_the_budget(spark):
    rows = [(1, "three words here", "s")] * 20
    assert apply(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 30
