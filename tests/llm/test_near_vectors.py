"""Links between vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paytrust.llm import near_vectors
from paytrust.llm.near_vectors import link, true_links


def test_links_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 150)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [c + rng.normal(size=16) * 0.12 for c in centres for _ in range(60)] + list(rng.normal(size=(500, 16)))
    rows += [rows[0]] * 3 + [rows[5] * 7, np.zeros(16)]
    given = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    given += [(5000, None), (5001, []), (5002, [1.0, None]), (5003, [float("nan")] * 16), (5004, [1.0, 2.0]), (5005, [2.0, 4.0]), (5006, [1e300, 1e300])]
    df = spark.createDataFrame(given, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    found = {r["vec_id"]: r for r in link(df).collect()}
    assert len(found) == len(given)
    assert [found[i]["n_links"] for i in range(5000, 5007)] == [0, 0, 0, 0, 1, 1, 0] and found[5005]["component_id"] == 5004
    x = np.array(rows[:-1])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    got = np.array([found[i]["n_links"] for i in range(len(x))])
    assert (got <= near.sum(1)).all() and got.sum() >= 0.97 * near.sum()
    assert link(df.limit(0)).count() == 0


def test_recall_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 40)
    rng = np.random.default_rng(5)
    x, away = rng.normal(size=(2, 1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    # Each vector has one neighbour at a cosine of 0.951, and one just too far at 0.949.
    rows = [*x, *(0.951 * x + (1 - 0.951**2) ** 0.5 * away), *(0.949 * x - (1 - 0.949**2) ** 0.5 * away)]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    assert len(near_vectors.centroids(df.selectExpr("vec_id as id", "embedding as vector"), len(rows))) >= 100
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link(df).collect()}
    linked = {i for i in range(3000) if found[i] == (1, i % 1500)}
    assert len(linked) >= 0.97 * 3000
    # What is lost is lost whole: nothing else is linked in its place.
    assert all(found[i] == (0, i) for i in range(4500) if i not in linked)


def test_search_finds_what_comparing_all_finds():
    rng = np.random.default_rng(8)
    centres = np.repeat(rng.normal(size=(90, 24)), rng.integers(1, 60, 90), 0)
    rows = centres + rng.normal(size=centres.shape) * 0.2
    rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    kept, n = near_vectors.pruned(rows), len(rows)
    source, to = np.nonzero((kept[:, :, None] == np.arange(n)).any(1) | (kept[:, :, None] == np.arange(n)).any(1).T)
    first = np.searchsorted(source, np.arange(n + 1))
    who, node = near_vectors.search(rows, first, to, rows, np.arange(n), 0.95)
    true = rows @ rows.T >= 0.95
    found = np.zeros_like(true)
    found[who, node] = True
    assert not (found & (rows @ rows.T < 0.9499)).any()
    assert (found & true).sum() >= 0.99 * true.sum() and true.sum() > 2 * n


def test_ids_that_repeat_with_other_vectors(spark):
    df = spark.createDataFrame([(7, [1.0, 0.0]), (7, [0.0, 1.0]), (3, [0.01, 1.0]), (9, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, link(df).collect())) == [(3, 1, 3), (7, 1, 3), (7, 1, 7), (9, 1, 7)]


def test_audited_recall(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    both = link(rows).join(true_links(rows), "vec_id").agg(F.sum("n_links"), F.sum("n_true")).first()
    assert both[1] == 0 or 0.95 <= both[0] / both[1] <= 1
