"""The friendship graph: building it, cleaning it and finding what is new.

The graph is an edge table ``(src, dst)`` holding both directions of every
friendship, so every neighbour lookup is an equi-join on ``src`` and no join
ever needs an ``OR`` condition.  A self-payment is a single self-loop row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: The day since when friendships without a day have existed.
FIRST_DAY = "0001-01-01"


def _both_directions(a: Column, b: Column) -> Column:
    return F.inline(F.array(
        F.struct(a.alias("src"), b.alias("dst")),
        F.struct(b.alias("src"), a.alias("dst")),
    ))


def undirected_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Both directions of each ``(a, b)`` row as distinct ``(src, dst)`` rows.

    Both directions come from one scan (``inline`` of two structs), and the
    ``distinct`` aggregates partially before its shuffle, so repeated rows
    are dropped map-side.  ``(u, u)`` gives one row.
    """
    return pairs.select(_both_directions(F.col(a), F.col(b))).distinct()


def stored_graph(friend_store: DataFrame) -> DataFrame:
    """Stored friendships as a clean, symmetric edge table.

    Repeated rows collapse and a friendship stored in one direction only
    gains the other.  The narrow store is read once for each direction: Spark
    then expects two rows for each stored one, which it does not of a
    generator, and does not take a large graph for one to broadcast.
    """
    one_way = friend_store.select(F.col("id1").alias("src"), F.col("id2").alias("dst"))
    return one_way.union(one_way.select("dst", "src")).distinct()


def build_edges(payments: DataFrame) -> DataFrame:
    """Friendships of a set of payments: both directions of every pair."""
    return undirected_edges(payments, "from_id", "to_id")


def first_edges(payments: DataFrame, since: str) -> DataFrame:
    """Friendships of a set of payments, each with the least ``since`` (a day,
    month or file) of the payments that make it."""
    return payments.select(since, _both_directions(F.col("from_id"), F.col("to_id"))).groupBy("src", "dst").agg(
        F.min(since).alias(since)
    )


def always_since(pairs: DataFrame) -> DataFrame:
    """Both directions of ``(from_id, to_id, since)`` rows with their least
    ``since``; null, for friendships that have always existed, becomes the
    first day of the calendar."""
    return first_edges(pairs.withColumn("since", F.coalesce("since", F.lit(FIRST_DAY).cast("date"))), "since")


def degrees(edges: DataFrame) -> DataFrame:
    """Number of friends per user, ``(user, deg)``; a self-loop counts."""
    return edges.groupBy(F.col("src").alias("user")).agg(F.count(F.lit(1)).alias("deg"))


def neighbours(edges: DataFrame) -> DataFrame:
    """Each user's friends as a sorted array with its length.

    One row per user; a hub's array holds every friend, since the result is
    one array per user by definition.
    """
    return edges.groupBy(F.col("src").alias("user_id")).agg(
        F.array_sort(F.collect_list("dst")).alias("friends")
    ).select("user_id", "friends", F.size("friends").alias("n_friends"))


def build_users(payments: DataFrame, since: str | None = None) -> DataFrame:
    """One row per user seen as payer or payee, named by its first username.

    The first appearance is the least ``(created_time, payment_id, side)``
    with the payer side before the payee side; its username is kept even
    when null.  With ``since`` that column counts before the time, and its
    least value is returned too.  ``min_by`` aggregates partially before the shuffle, so a
    user present in a large share of the payments does not land whole on one
    task.
    """
    first = [since] if since else []
    sides = payments.select(
        *first,
        F.col("created_time"),
        F.col("payment_id"),
        F.inline(F.array(
            F.struct(F.col("from_id").alias("user_id"), F.col("from_username").alias("name"), F.lit(0).alias("side")),
            F.struct(F.col("to_id").alias("user_id"), F.col("to_username").alias("name"), F.lit(1).alias("side")),
        )),
    )
    return sides.groupBy("user_id").agg(
        F.min_by("name", F.struct(*first, "created_time", "payment_id", "side")).alias("name"),
        *[F.min(c).alias(c) for c in first],
    )


def new_users(users: DataFrame, user_store: DataFrame) -> DataFrame:
    """Users missing from the stored users table, for appending.

    A stored user is never renamed or repeated, whatever its stored name.
    """
    return users.join(user_store.select("user_id"), "user_id", "left_anti")


def new_edges(edges: DataFrame, friend_store: DataFrame) -> DataFrame:
    """Edge rows missing from the stored friendships, for appending.

    A friendship stored in one direction only gains its missing direction.
    """
    stored = friend_store.select(F.col("id1").alias("src"), F.col("id2").alias("dst"))
    return edges.join(stored, ["src", "dst"], "left_anti")


def union_graphs(*edge_tables: DataFrame) -> DataFrame:
    """Union of edge tables, each edge once."""
    out = edge_tables[0].select("src", "dst")
    for other in edge_tables[1:]:
        out = out.unionByName(other.select("src", "dst"))
    return out.distinct()
