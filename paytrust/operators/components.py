"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paytrust.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach (columns id, component_id).

    `links` has two id columns; direction, repeats, nulls and self-links do
    not matter, except that an id with only a self-link is its own component.
    Each round hangs an id's larger neighbours, then its smaller ones, under
    the smallest id around it.  The number of rounds grows with the logarithm
    of the longest chain, and no step gathers an id's neighbours in one place.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where(f"{a} is not null and {b} is not null").distinct()
    links = materialize(links)
    edges, state = links.where("child != parent"), None
    while True:
        both = edges.union(edges.select("parent", "child"))
        lowest = both.groupBy("child").agg(F.min("parent").alias("low"))
        edges = (
            both.join(lowest, "child").where("parent > child")
            .select(F.col("parent").alias("child"), F.least("low", "child").alias("parent")).distinct()
        )
        lowest = edges.groupBy("child").agg(F.min("parent").alias("low"))
        moved = edges.join(lowest, "child").where("parent != low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        edges = materialize(moved.union(lowest).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if now == state:
            break
        state = now
    ids = edges.select(F.col("child").alias("id"), F.col("parent").alias("component_id"))
    roots = edges.select("parent", "parent").union(links.where("child = parent").join(edges, "child", "left_anti").select("parent", "parent"))
    return ids.union(roots.distinct())
