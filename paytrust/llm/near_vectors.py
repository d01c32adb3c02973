"""Link near-identical embeddings through a robust-pruned flat graph.

Vectors are dealt to overlapping shards, those of their nearest centroids.
Each shard builds a graph in which a vector keeps its nearest neighbours in
different directions, and a vector's lists from all its shards are united.  A
greedy search along the graph, from medoids and from the vector itself, finds
the vectors in range and goes on from each of them until nothing new is in
range.  What is found is checked in double precision.

A vector is in a fixed number of shards of a fixed mean size, so the search for
its neighbours costs the same in a table of any size.  A link is lost when its
two vectors share no shard, or when the search misses it; `true_links` measures
how often that happens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import FloatType

from paytrust.operators.components import components
from paytrust.session import materialize

SIMILARITY = 0.95
#: Vectors for each centroid, the shards a vector is in, and the most vectors of a shard that form one graph.
SHARD, OVERLAP, BLOCK = 1024, 5, 8192
#: Centroids are fitted to so many vectors while that gives each at least eight.
SAMPLE = 16_000
#: Neighbours that pruning chooses from, the most it keeps, and how much nearer a kept one must be to a candidate to replace it.
CANDIDATES, DEGREE, SLACK = 48, 16, 1.1
#: The best vectors a search keeps going on from, where it starts, and how many searches and steps run at once.
BEAM, MEDOIDS, ROWS, STEPS = 8, 8, 512, 50_000


def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centroids(vectors: DataFrame, n: int) -> np.ndarray:
    """One centre for every SHARD vectors, from a hashed sample.

    While the sample gives each centre eight vectors, a few rounds of k-means
    on the sphere place them; beyond that the sampled vectors are the centres.
    """
    k = -(-n // SHARD)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE, k)).select("vector").toArrow()
    rows = unit(sample["vector"])
    if 8 * k > SAMPLE:
        return rows[:k]
    centre = rows[np.random.default_rng(1).permutation(len(rows))[: max(1, min(k, len(rows) // 8))]]
    for _ in range(5):
        nearest = (rows @ centre.T).argmax(1)
        total = np.zeros_like(centre)
        np.add.at(total, nearest, rows)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centre = np.where(norm > 0, total / np.maximum(norm, 1e-300), centre)
    return centre


def pruned(rows: np.ndarray) -> np.ndarray:
    """Each vector's neighbours in the graph, filled up with -1.

    The nearest candidate stays, and candidates much nearer to it than to the
    vector go; then the nearest of the rest stays, and so on.
    """
    n = len(rows)
    kept, most = np.full((n, DEGREE), -1), min(CANDIDATES, n)
    for at in range(0, n, ROWS):
        near = rows[at : at + ROWS] @ rows.T
        own = np.arange(len(near))
        near[own, own + at] = -np.inf
        candidates = np.argpartition(-near, most - 1, axis=1)[:, :most]
        distance = 2 - 2 * np.take_along_axis(near, candidates, 1)
        picked = rows[candidates]
        between = 2 - 2 * picked @ picked.transpose(0, 2, 1)
        for i in range(DEGREE):
            best = distance.argmin(1)
            alive = np.isfinite(distance[own, best])
            kept[at + own[alive], i] = candidates[own, best][alive]
            distance[SLACK**2 * between[own, best] <= distance] = np.inf
            distance[own, best] = np.inf
    return kept


def search(rows: np.ndarray, first: np.ndarray, to: np.ndarray, queries: np.ndarray, own: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) about so similar, found along the graph by all queries at once.

    The neighbours of vector i are `to[first[i]:first[i + 1]]`; `own` is each
    query's place in the graph, or -1.
    """
    n, q = len(rows), len(queries)
    middle = np.array([part.mean(0) for part in np.array_split(rows, min(n, MEDOIDS))])
    start = np.unique((middle @ rows.T).argmax(1))
    inside = np.flatnonzero(own >= 0)
    new = np.unique(np.append(np.repeat(np.arange(q) * n, len(start)) + np.tile(start, q), inside * n + own[inside]))
    seen = np.zeros(q * n, bool)
    beam, near = np.zeros((q, BEAM), np.int64), np.full((q, BEAM), -np.inf, np.float32)
    found, waiting = [], np.zeros(0, np.int64)
    while True:
        seen[new] = True
        who, node = np.divmod(new, n)
        close = np.concatenate([np.zeros(0, np.float32), *(np.einsum("ij,ij->i", queries[who[i : i + STEPS]], rows[node[i : i + STEPS]]) for i in range(0, len(new), STEPS))])
        hits = new[close >= similarity - 1e-5]
        found.append(hits)
        # A search goes on from what is now among its best, and from everything in range.
        order = np.lexsort((-close, who))
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        order, rank = order[rank < BEAM], rank[rank < BEAM]
        both, place = np.concatenate([near, np.full_like(near, -np.inf)], 1), np.concatenate([beam, np.zeros_like(beam)], 1)
        both[who[order], BEAM + rank], place[who[order], BEAM + rank] = close[order], node[order]
        best = np.argpartition(-both, BEAM - 1, axis=1)[:, :BEAM]
        near, beam = np.take_along_axis(both, best, 1), np.take_along_axis(place, best, 1)
        row, column = np.nonzero((best >= BEAM) & (near > -np.inf))
        waiting = np.append(waiting, np.union1d(row * n + beam[row, column], hits))
        if not len(waiting):
            break
        (who, node), waiting = np.divmod(waiting[:STEPS], n), waiting[STEPS:]
        size = first[node + 1] - first[node]
        at = np.arange(size.sum()) + np.repeat(first[node] - np.cumsum(size) + size, size)
        new = np.repeat(who, size) * n + to[at]
        new = np.unique(new[~seen[new]])
    return np.divmod(np.concatenate(found), n)


def lowest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest place that each of n places reaches along the pairs."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, new[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def usable(column: str) -> F.Column:
    """Whether a vector has a direction: no part null or not finite, and not all zero."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0), F.lit(False))


def graph(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The united lists of a table's vectors as places in the table, leading both ways: `first` and `to` of `search`."""
    keys, lists = group["key"].to_numpy(), group["adjacent"].combine_chunks()
    flat, source = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
    order = np.argsort(keys)
    place = order[np.minimum(np.searchsorted(keys, flat, sorter=order), len(keys) - 1)]
    here = keys[place] == flat
    source, place = source[here], place[here]
    source, to = np.divmod(np.unique(np.append(source * len(keys) + place, place * len(keys) + source)), len(keys))
    return np.searchsorted(source, np.arange(len(keys) + 1)), to


def found_links(group: pa.Table, similarity: float) -> pa.Table:
    """What one graph tells about the vectors that ask it: number of links, and the smallest key among the linked."""
    index = group.filter(pc.field("held"))
    queries = group.filter(pc.field("asks"))
    empty = pa.table({"key": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
    if not len(index) or not len(queries):
        return empty
    shard = group["shard"][0].as_py()
    every, at = np.unique(np.append(queries["key"].to_numpy(), index["key"].to_numpy()), return_inverse=True)
    asking, held = at[: len(queries)], at[len(queries) :]
    place = np.full(len(every), -1)
    place[held] = np.arange(len(held))
    first, to = graph(index)
    rows, vectors = unit(index["vector"]), unit(queries["vector"])
    quick, asked = rows.astype(np.float32), vectors.astype(np.float32)
    weight, n, label = index["copies"].to_numpy(), np.zeros(len(every)), np.arange(len(every))
    mine, theirs = (np.asarray(pc.list_flatten(t["shards"])).reshape(len(t), -1) for t in (queries, index))
    for lo in range(0, len(queries), ROWS):
        who, node = search(quick, first, to, asked[lo : lo + ROWS], place[asking[lo : lo + ROWS]], similarity)
        who += lo
        for i in range(0, len(who), STEPS):
            a, b = who[i : i + STEPS], node[i : i + STEPS]
            real = (asking[a] != held[b]) & (np.einsum("ij,ij->i", vectors[a], rows[b]) >= similarity)
            a, b = a[real], b[real]
            # Vectors that share several shards are linked in the first of them.
            common = (mine[a][:, :, None] == theirs[b][:, None, :]).any(2)
            once = np.where(common, mine[a], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max) == shard
            a, b = a[once], b[once]
            if len(a):
                n += np.bincount(asking[a], weight[b], len(every))
                label = lowest(np.append(asking[a], np.arange(len(every))), np.append(held[b], label), len(every))
    told = (n > 0) | (label != np.arange(len(every)))
    return pa.table({"key": every[told], "n": n[told].astype(np.int64), "low": every[label[told]]})


def link(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and groups of vectors (vec_id, embedding) by cosine similarity.

    One row per input row: `n_links` other vectors are linked directly, and
    `component_id` is the smallest id reachable by links.  Equal vectors are
    searched once.  Vectors without a direction link with nothing, and only
    vectors of one length with each other.  Other columns are ignored.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.elementType == FloatType() else "array<double>"
    given = vectors.select("vec_id", F.col("embedding").cast(kind).alias("vector"))
    good = given.where(usable("vector"))
    same = good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    same = materialize(same.withColumn("key", F.monotonically_increasing_id()))
    lengths = same.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, n = lengths[0] if lengths else (0, 0)
    centre = centroids(same.where(F.size("vector") == length), n) if n else np.zeros((1, 1))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.array(batch["vector"].value_lengths().to_numpy())
            shards = np.repeat(-width[:, None].astype(np.int64), OVERLAP, 1)  # rarer lengths: one shard each
            usual = np.flatnonzero(width == length)
            for at in np.array_split(usual, 1 + len(usual) // ROWS):
                if len(at):
                    near = unit(batch["vector"].take(pa.array(at))) @ centre.T
                    most = min(OVERLAP, len(centre))
                    nearest = np.argpartition(-near, most - 1, axis=1)[:, :most]
                    shards[at] = np.concatenate([nearest, np.repeat(nearest[:, :1], OVERLAP - most, 1)], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, shards.size + 1, OVERLAP, dtype=np.int32)), pa.array(shards.ravel()))
            yield batch.select(["key", "vector", "copies"]).append_column("shards", lists)

    dealt = same.mapInArrow(deal, f"key long, vector {kind}, copies long, shards array<long>")
    members = materialize(dealt.withColumn("shard", F.explode(F.array_distinct("shards"))))
    # A shard of many vectors has several graphs, and its vectors ask each of them.
    blocks = members.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))

    def build(group: pa.Table) -> pa.Table:
        kept, keys = pruned(unit(group["vector"]).astype(np.float32)), group["key"].to_numpy()
        begin = np.append(0, np.cumsum((kept >= 0).sum(1))).astype(np.int32)
        return pa.table({"key": keys, "adjacent": pa.ListArray.from_arrays(pa.array(begin), pa.array(keys[kept[kept >= 0]]))})

    lists = members.select("shard", "block", "key", "vector").groupBy("shard", "block").applyInArrow(build, "key long, adjacent array<long>")
    lists = lists.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("adjacent"))).alias("adjacent"))

    columns = ["shard", "key", "vector", "copies", "shards"]
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    index = members.join(lists, "key").withColumn("part", other)
    index = index.select(*columns, "adjacent", "block", "part", F.lit(True).alias("held"), (F.col("block") == F.col("part")).alias("asks"))
    asking = members.where("blocks > 1").withColumnRenamed("block", "part").withColumn("block", other).where("block != part")
    asking = asking.select(*columns, F.lit(None).cast("array<long>").alias("adjacent"), "block", "part", F.lit(False), F.lit(True))
    tasks = index.union(asking).groupBy("shard", "block", "part")
    found = materialize(tasks.applyInArrow(lambda group: found_links(group, similarity), "key long, n long, low long"))

    groups = components(found.select("key", "low").distinct()).withColumnRenamed("id", "key")
    counts = found.groupBy("key").agg(F.sum("n").alias("n"))
    named = same.join(counts, "key", "left").join(groups, "key", "left").withColumn("group", F.coalesce("component_id", "key"))
    # A group is named after its smallest id.
    names = named.groupBy("group").agg(F.min("id").alias("name"))
    named = materialize(named.join(names, "group").select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("name").alias("component_id")))
    good = good.join(named, "vector").select("vec_id", "n_links", "component_id")
    return good.union(given.where(~usable("vector")).select("vec_id", F.lit(0).cast("long"), "vec_id"))


def true_links(vectors: DataFrame, most: int = 500, similarity: float = SIMILARITY) -> DataFrame:
    """The number of links of a bounded, hashed sample of vectors, by comparing them with all; for auditing recall."""
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable("vector"))
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow()
    ids = sample["vec_id"].to_numpy()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit(sample["vector"]) @ unit(batch["vector"]).T >= similarity
            near &= ids[:, None] != batch["vec_id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near.sum(1))], ["vec_id", "n_true"])

    return good.mapInArrow(run, "vec_id long, n_true long").groupBy("vec_id").agg(F.sum("n_true").alias("n_true"))
