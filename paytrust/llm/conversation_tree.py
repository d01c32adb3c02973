"""The tree of shared beginnings of conversations.

Each turn is a number, the hash of its role and text, and a conversation a row
of numbers.  Rows are spread over shards by range, so that conversations with a
common beginning lie side by side; however many are alike, a shard holds a
bounded number of turns.  In a shard the rows are padded to a matrix and sorted
by `lexsort`.  A node begins in every row where a column up to its depth
differs from the row before, and `reduceat` sums up each depth's nodes.

What a row adds to its nodes depends only on the rows beside it.  So a shard
needs to know just how much its first and last row share with the neighbouring
shards, and the parts of a node that crosses a border are simply added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paytrust.llm.texts import STEP, mix
from paytrust.session import materialize, new_workspace

#: About how many turns a shard holds.
SHARD_TURNS = 500_000
#: Matrices are made for so many columns at a time, so one long conversation does not widen them for all.
COLUMNS = 64
PAD = np.iinfo(np.int64).min
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = "depth long, conv_id long, parent_conv_id long, node long, parent long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>, shard int"


@dataclass
class Tree:
    """The nodes, and who ends in nodes that cross shards.

    `nodes` has conv_id (the smallest member; with depth it names a node),
    depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes from
    here down), saved_tokens (characters that a cache of shared turns saves from
    here down) and ends, the sorted ids of the conversations that end here.
    Where `ends` is null, they are in the rows of `slices` with the same
    depth and conv_id, in the order of `shard`.
    """

    nodes: DataFrame
    slices: DataFrame


@dataclass
class Rows:
    """Conversations of a shard: ids, turns one after another, characters up to each turn, and where each row begins."""

    conv: np.ndarray
    turns: np.ndarray
    chars: np.ndarray
    begin: np.ndarray
    size: np.ndarray

    def padded(self, rows: np.ndarray, low: int) -> np.ndarray:
        """Columns `low` to `low + COLUMNS` of some rows."""
        column = np.arange(low, low + min(COLUMNS, int(self.size[rows].max(initial=low + 1)) - low))
        inside = column < self.size[rows, None]
        return np.where(inside, self.turns[np.where(inside, self.begin[rows, None] + column, 0)], PAD)

    def order(self) -> np.ndarray:
        """The rows sorted by turns, a beginning before what goes on from it, and then by id."""
        order = np.argsort(self.conv, kind="stable")
        for low in reversed(range(0, int(self.size.max(initial=0)), COLUMNS)):
            longer = self.size[order] > low
            deep = order[longer]
            order = np.append(order[~longer], deep[np.lexsort(self.padded(deep, low).T[::-1])])
        return order

    def common(self, order: np.ndarray) -> np.ndarray:
        """How many first turns each row but the first shares with the row before it."""
        found = np.zeros(len(order) - 1, np.int64)
        least = np.minimum(self.size[order[1:]], self.size[order[:-1]])
        same, low = np.flatnonzero(least > 0), 0
        while len(same):
            both = self.padded(np.append(order[same], order[same + 1]), low)
            changed = np.logical_or.accumulate(both[: len(same)] != both[len(same) :], axis=1)
            found[same] += (~changed).sum(1)
            low += COLUMNS
            same = same[~changed[:, -1] & (least[same] > low)]
        return np.minimum(found, least)

    def prefixes(self, row: int) -> np.ndarray:
        """A hash of the first 0, 1, 2 ... turns of a row."""
        turns = self.turns[self.begin[row] : self.begin[row] + self.size[row]].view(np.uint64)
        place = np.arange(1, len(turns) + 1, dtype=np.uint64) * np.uint64(STEP)
        return np.append(np.uint64(0), np.cumsum(mix(turns ^ mix(place)), dtype=np.uint64)).view(np.int64)


def parts(rows: Rows, before: int, after: int, shard: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, depth by depth.

    `before` and `after` say how many turns its first and last row share with
    the neighbouring shards, -1 standing for no neighbour.  A node that
    crosses a border is marked by a hash of its turns (`node`), and a node below
    one by that of its parent.
    """
    order = rows.order()
    conv, size, begin = rows.conv[order], rows.size[order], rows.begin[order]
    shared = np.append(before, rows.common(order))
    # The last conversation of a childless node is the one that the next does not go on from.
    leaf = np.append(shared[1:], after) < size
    chars = np.append(0, rows.chars)
    first, last = rows.prefixes(order[0]), rows.prefixes(order[-1])
    at = np.arange(len(order))
    parent, crossing = np.full(len(order), PAD), np.zeros(len(order), np.int64)
    for depth in range(int(size.max()) + 1):
        at = at[size[at] >= depth]
        start = np.flatnonzero(np.append(True, shared[at[1:]] < depth))
        n = np.diff(np.append(start, len(at)))
        least = np.minimum.reduceat(conv[at], start)
        row = at[start]
        up, up_crossing = parent[row], crossing[row]
        name, open_ = np.zeros(len(start), np.int64), np.zeros(len(start), bool)
        if before >= depth:
            name[0], open_[0] = first[depth], True
        if after >= depth:
            name[-1], open_[-1] = last[depth], True
        # Every member but a node's first saves the turns that it shares with the one before.
        saved = chars[begin[at] + shared[at]] - chars[begin[at] + max(0, depth - 1)]
        ended = size[at] == depth
        ends = np.append(0, np.cumsum(np.add.reduceat(ended, start, dtype=np.int64))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(start), depth)), pa.array(least), pa.array(up, mask=(up == PAD) | (up_crossing > 0)),
            pa.array(name, mask=~open_), pa.array(up, mask=up_crossing == 0), pa.array(n),
            pa.array(np.add.reduceat((size[at] > depth) & (shared[at] <= depth), start, dtype=np.int64)),
            pa.array(np.add.reduceat(leaf[at], start, dtype=np.int64)),
            pa.array(np.add.reduceat(np.where(shared[at] >= depth, saved, 0), start)),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(conv[at][ended])), pa.array(np.full(len(start), shard, np.int32)),
        ], ["depth", "conv_id", "parent_conv_id", "node", "parent", *SUMS, "ends", "shard"])
        parent[at], crossing[at] = np.repeat(np.where(open_, name, least), n), np.repeat(open_, n)


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as numbers, with the characters of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    number = F.greatest(F.xxhash64(role, text), F.lit(PAD + 1))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), number.alias("number"), F.char_length(text).alias("chars")).alias("one"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    if conversations is not None:
        found = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "full")
    return found.select("conv_id", *[F.coalesce(f"all.{c}", F.array().cast(f"array<{t}>")).alias(c) for c, t in (("number", "long"), ("chars", "int"))])


def borders(sharded: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each shard's first and last row share with the shards beside it; one row per shard is gathered."""
    ends = sharded.groupBy("shard").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    in_order = Window.orderBy("shard")
    other = F.lag("high").over(in_order)
    differ = F.array_position(F.zip_with(other, "low", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(other.isNull(), -1).when(differ == 0, F.size("low")).otherwise(differ - 1)
    found = ends.select("shard", shared.alias("before")).orderBy("shard").collect()
    before = [r["before"] for r in found]
    return {r["shard"]: both for r, both in zip(found, zip(before, [*before[1:], -1]), strict=True)}


def build(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> Tree:
    """The tree of all beginnings that conversations share.

    `turns` has conv_id, turn, role and text; other columns are ignored.  A
    conversation's turns are ordered by turn, null first, and equal ones by
    role and then by a hash of the text.  A null role or text is empty, and turns without
    a conv_id belong to no conversation.  `conversations` may name further ids
    that have no turns; they end in the root.  Repeated rows are turns of their
    own.  Without any conversation the tree has no node.
    """
    spark = turns.sparkSession
    rows = materialize(sequences(turns, conversations))
    total = rows.agg(F.sum(F.size("number") + 1)).first()[0] or 0
    shards = total // shard_turns + min(spark.sparkContext.defaultParallelism, 1 + total // 1000)
    # The id splits a group of equal conversations, however large, over shards.
    sharded = materialize(rows.repartitionByRange(shards, "number", "conv_id").withColumn("shard", F.spark_partition_id()))
    beside = borders(sharded)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            number, chars = (table[c].combine_chunks() for c in ("number", "chars"))
            size = number.value_lengths().to_numpy().astype(np.int64)
            flat = [x.flatten().to_numpy().astype(np.int64) for x in (number, chars)]
            shard = table["shard"][0].as_py()
            yield from parts(Rows(table["conv_id"].to_numpy(), np.append(flat[0], 0), np.cumsum(flat[1]), np.cumsum(size) - size, size), *beside[shard], shard)

    folder = new_workspace(spark, "conversation-tree")
    sharded.mapInArrow(run, PARTS).write.parquet(f"{folder}/parts")
    found = spark.read.parquet(f"{folder}/parts")
    crossing = found.where("node is not null").groupBy("depth", "node").agg(F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), *[F.sum(c).alias(c) for c in SUMS])
    crossing.write.parquet(f"{folder}/crossing")
    crossing = spark.read.parquet(f"{folder}/crossing")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends"]
    whole = found.where("node is null")
    both = whole.select("parent", *columns).unionByName(crossing.select("parent", "conv_id", "depth", *SUMS), allowMissingColumns=True)
    above = crossing.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = both.where("parent is not null").drop("parent_conv_id").join(above, ["depth", "parent"]).withColumnRenamed("above", "parent_conv_id")
    names = crossing.select("depth", "node", F.col("conv_id").alias("name"))
    slices = found.where("node is not null and size(ends) > 0").join(names, ["depth", "node"]).select("depth", F.col("name").alias("conv_id"), "shard", "ends")
    return Tree(both.where("parent is null").select(columns).unionByName(below.select(columns)), slices)


def end_digests(tree: Tree) -> DataFrame:
    """All nodes, with `ends_sha256` instead of `ends`: the SHA-256 of the sorted ids, joined by commas.

    The ids of a node that crosses shards pass through one task slice by slice
    and are never held together.
    """
    from hashlib import sha256

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, sha256()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"depth": [now[0]], "conv_id": [now[1]], "found": [digest.hexdigest()]})

        for batch in batches:
            for i in range(batch.num_rows):
                key = (batch["depth"][i].as_py(), batch["conv_id"][i].as_py())
                if key != now:
                    if now:
                        yield done()
                    now, digest = key, sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, batch["ends"][i].values.to_numpy())).encode())
        if now:
            yield done()

    by_node = tree.slices.repartition("depth", "conv_id").sortWithinPartitions("depth", "conv_id", "shard")
    found = by_node.mapInArrow(run, "depth long, conv_id long, found string")
    digest = F.sha2(F.concat_ws(",", F.col("ends").cast("array<string>")), 256)
    here = tree.nodes.where("ends is not null").withColumn("ends_sha256", digest)
    apart = tree.nodes.where("ends is null").join(found, ["depth", "conv_id"], "left").withColumn("ends_sha256", F.coalesce("found", F.sha2(F.lit(""), 256)))
    return reduce(DataFrame.unionByName, [x.drop("ends", "found") for x in (here, apart)])
