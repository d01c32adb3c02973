"""Payment verification: is the payer within one to three friendships of the payee?

``hops`` is the length of the shortest walk of 1, 2 or 3 edges from payer to
payee in a symmetric edge table.  Walks may revisit users, so a self-payment
has ``hops = 1`` with a self-loop, else 2 when the user has any friend.

The plan works on the distinct payer/payee pairs and never builds a 2- or
3-hop closure, which is quadratic around a hub:

1. ``hops = 1``: semi-join the pairs to the edges on both keys.
2. ``hops = 2``: for the rest, expand only the party with fewer friends and
   semi-join each ``(friend, other party)`` to the edges.  A pair costs
   ``min(deg(u), deg(v))`` rows, so a payment to a hub expands the ordinary
   user, never the hub.  Parties without friends drop out at the degree join.
3. ``hops = 3``: for the rest, expand the lower-degree party ``x`` to each
   friend ``a``, and run step 2 on the distinct ``(a, y)``: a pair costs the
   sum of ``min(deg(a), deg(y))`` over its ``a``.

Each step removes the pairs an earlier step resolved.  Every operator is an
equi-join, aggregate or projection that Spark can spill; adaptive execution
picks broadcast or sort-merge joins from measured sizes and splits skewed
join partitions.  No degree is capped, since that would change verdicts.

The edge table must hold each edge once.  Membership tests against it are
then written as inner joins (each probe matches at most one edge), which,
unlike semi-joins, may build their hash table on either side: a small
micro-batch of pairs is broadcast and the large graph is only scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrust.operators.graph import degrees
from paytrust.session import materialize

MAX_HOPS = 3


def _edges_as(edges: DataFrame, src: str, dst: str, *more: Column) -> DataFrame:
    return edges.select(F.col("src").alias(src), F.col("dst").alias(dst), *more)


def _oriented(pairs: DataFrame, deg: DataFrame, p: str, q: str) -> DataFrame:
    """Pairs with ``_s`` (the party with fewer friends, ties to ``p``) and
    ``_t`` (the other); parties without friends drop out."""
    with_deg = (
        pairs.join(deg.select(F.col("user").alias(p), F.col("deg").alias("_dp")), p)
        .join(deg.select(F.col("user").alias(q), F.col("deg").alias("_dq")), q)
    )
    first = F.col("_dp") <= F.col("_dq")
    return with_deg.select(
        *[c for c in pairs.columns],
        F.when(first, F.col(p)).otherwise(F.col(q)).alias("_s"),
        F.when(first, F.col(q)).otherwise(F.col(p)).alias("_t"),
    )


def _sharing(oriented: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` of oriented pairs whose parties share a friend:
    expand ``_s`` to its friends ``_m`` and keep those with an edge to ``_t``."""
    candidates = oriented.select(*keys, "_s", "_t").join(_edges_as(edges, "_s", "_m"), "_s")
    return candidates.join(_edges_as(edges, "_m", "_t"), ["_m", "_t"]).select(*keys).distinct()


def shared_friend_pairs(pairs: DataFrame, edges: DataFrame, deg: DataFrame, p: str, q: str) -> DataFrame:
    """Distinct ``(p, q)`` rows of ``pairs`` whose parties share a friend.

    Expands the party with fewer friends and checks the edge from each of
    its friends to the other party.
    """
    return _sharing(_oriented(pairs.select(p, q), deg, p, q), edges, [p, q])


def connection_hops(pairs: DataFrame, edges: DataFrame, max_hops: int = MAX_HOPS,
                    deg: DataFrame | None = None) -> DataFrame:
    """``(u, v, hops)`` for every distinct pair ``(u, v)`` joined within ``max_hops``.

    ``pairs`` has columns ``u`` and ``v``; ``edges`` is symmetric with
    columns ``src`` and ``dst``; ``deg`` may hold its precomputed
    ``degrees`` (a fixed graph verified batch after batch computes them
    once).  Pairs that no walk joins are left out.  The distinct pairs are
    checkpointed: every step reads them, and the copy keeps the plans that
    adaptive execution re-optimises small.  ``edges`` should be a stored or
    checkpointed table for the same reason.
    """
    if not 1 <= max_hops <= MAX_HOPS:
        raise ValueError(f"max_hops must be 1 to {MAX_HOPS}, got {max_hops}")
    edges = edges.select("src", "dst")
    pairs = materialize(pairs.select("u", "v").distinct())

    hop1 = pairs.join(_edges_as(edges, "u", "v"), ["u", "v"]).distinct()
    found = hop1.withColumn("hops", F.lit(1))
    if max_hops == 1:
        return found

    if deg is None:
        deg = degrees(edges)
    rest = _oriented(pairs.join(hop1, ["u", "v"], "left_anti"), deg, "u", "v")
    hop2 = _sharing(rest, edges, ["u", "v"])
    found = found.unionByName(hop2.withColumn("hops", F.lit(2)))
    if max_hops == 2:
        return found

    rest = rest.join(hop2, ["u", "v"], "left_anti")
    via = rest.select("u", "v", F.col("_s").alias("_x"), F.col("_t").alias("_y")).join(
        _edges_as(edges, "_x", "_a"), "_x"
    )
    reachable = shared_friend_pairs(via.select("_a", "_y").distinct(), edges, deg, "_a", "_y")
    hop3 = via.join(reachable, ["_a", "_y"]).select("u", "v").distinct()
    return found.unionByName(hop3.withColumn("hops", F.lit(3)))


def verify_payments(payments: DataFrame, edges: DataFrame, max_hops: int = MAX_HOPS,
                    deg: DataFrame | None = None) -> DataFrame:
    """Add ``hops`` (1 to ``max_hops`` or null) and ``verified`` to each payment.

    One output row per input row: the verdicts are computed once per distinct
    ``(from_id, to_id)`` pair and left-joined back.
    """
    pairs = payments.select(F.col("from_id").alias("u"), F.col("to_id").alias("v"))
    hops = connection_hops(pairs, edges, max_hops, deg).select(
        F.col("u").alias("from_id"), F.col("v").alias("to_id"), F.col("hops").cast("int").alias("hops")
    )
    return payments.join(hops, ["from_id", "to_id"], "left").withColumn(
        "verified", F.col("hops").isNotNull()
    )


def _solved(asked: DataFrame, walks: DataFrame, hops: int) -> DataFrame:
    """The ``(u, v, day)`` whose walk exists before the day."""
    return asked.join(walks, ["u", "v"]).where("since < day").select("u", "v", "day", F.lit(hops).alias("hops"))


def _until(asked: DataFrame, solved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is still asked, and its distinct pairs with the latest day asked for."""
    rest = asked.join(solved, ["u", "v", "day"], "left_anti")
    return rest, rest.groupBy("u", "v").agg(F.max("day").alias("until"))


def _first_meeting(oriented: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """For each of ``keys``, since when its parties ``_s`` and ``_t`` have shared a friend, if before ``until``."""
    a = _edges_as(edges, "_s", "_m", F.col("since").alias("_a"))
    b = _edges_as(edges, "_m", "_t", F.col("since").alias("_b"))
    met = oriented.join(a, "_s").where("_a < until").join(b, ["_m", "_t"]).where("_b < until")
    return met.groupBy(*keys).agg(F.min(F.greatest("_a", "_b")).alias("since"))


def verify_in_growing_graph(payments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``hops`` and ``verified`` by the graph as it stood before each payment's ``day``.

    ``edges`` is symmetric, with the day ``since`` when each friendship has
    existed.  A walk exists since its youngest friendship does.  So each pair of
    users needs only the earliest day on which a walk of each length exists,
    and all days are verified in one pass, with the steps of
    ``connection_hops``.  Pairs are expanded only by friendships older than
    the last day asked for.
    """
    edges = materialize(edges.select("src", "dst", "since"))
    asked = materialize(payments.select(F.col("from_id").alias("u"), F.col("to_id").alias("v"), "day").distinct())
    hop1 = materialize(_solved(asked, _edges_as(edges, "u", "v", F.col("since")), 1))

    deg = degrees(edges)
    rest, pairs = _until(asked, hop1)
    meeting = _first_meeting(_oriented(pairs, deg, "u", "v"), edges, ["u", "v"])
    hop2 = materialize(_solved(rest, meeting, 2))

    rest, pairs = _until(rest, hop2)
    first = _edges_as(edges, "_s", "_via", F.col("since").alias("_first"))
    via = _oriented(pairs, deg, "u", "v").join(first, "_s").where("_first < until")
    via = materialize(via.select("u", "v", "_first", "until", "_via", F.col("_t").alias("_end")))
    ends = via.groupBy("_via", "_end").agg(F.max("until").alias("until"))
    meeting = _first_meeting(_oriented(ends, deg, "_via", "_end"), edges, ["_via", "_end"])
    walks = via.join(meeting, ["_via", "_end"]).groupBy("u", "v").agg(F.min(F.greatest("_first", "since")).alias("since"))
    found = hop1.unionByName(hop2).unionByName(_solved(rest, walks, 3))
    found = found.select(F.col("u").alias("from_id"), F.col("v").alias("to_id"), "day", "hops")
    return payments.join(found, ["from_id", "to_id", "day"], "left").withColumn("verified", F.col("hops").isNotNull())


def _least_shared(oriented: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest friend ``_m`` that the parties ``_s`` and ``_t`` of each of ``keys`` share."""
    met = oriented.join(_edges_as(edges, "_s", "_m"), "_s").join(_edges_as(edges, "_m", "_t"), ["_m", "_t"])
    return met.groupBy(*keys).agg(F.min("_m").alias("_m"))


def shortest_chains(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``(u, v, hops, via1, via2)``: the users between each pair joined by 1 to 3 friendships.

    Of several shortest walks the one with the lowest ``via1`` counts, then
    the lowest ``via2``.  The steps are those of ``connection_hops``, with a
    minimum where that one only asks whether a friend is shared; so a chain
    costs no more rows than a verdict, and no pair's walks are listed.
    """
    edges = edges.select("src", "dst")
    deg, none = degrees(edges), F.lit(None).cast("bigint")
    pairs = materialize(pairs.select("u", "v").distinct())
    hop1 = pairs.join(_edges_as(edges, "u", "v"), ["u", "v"]).select("u", "v")
    rest = _oriented(pairs.join(hop1, ["u", "v"], "left_anti"), deg, "u", "v")
    hop2 = materialize(_least_shared(rest, edges, ["u", "v"]))

    rest = rest.join(hop2, ["u", "v"], "left_anti")
    via = materialize(rest.select("u", "v", "_s", F.col("_t").alias("_end")).join(_edges_as(edges, "_s", "_a"), "_s"))
    ends = via.select("_a", "_end").distinct()
    shared = _least_shared(_oriented(ends, deg, "_a", "_end"), edges, ["_a", "_end"])
    # The chain was followed from the party with fewer friends, so it may have to be turned round.
    forward = F.struct(F.col("_a").alias("via1"), F.col("_m").alias("via2"))
    back = F.struct(F.col("_m").alias("via1"), F.col("_a").alias("via2"))
    chain = F.min(F.when(F.col("_s") == F.col("u"), forward).otherwise(back)).alias("chain")
    hop3 = via.join(shared, ["_a", "_end"]).groupBy("u", "v").agg(chain)
    return (
        hop1.select("u", "v", F.lit(1).alias("hops"), none.alias("via1"), none.alias("via2"))
        .unionByName(hop2.select("u", "v", F.lit(2).alias("hops"), F.col("_m").alias("via1"), none.alias("via2")))
        .unionByName(hop3.select("u", "v", F.lit(3).alias("hops"), "chain.via1", "chain.via2"))
    )


def common_friend_counts(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``(u, v, common)``: the number of friends the two parties share.

    Expands only the lower-degree party of each distinct pair, so a pair
    with a hub costs the other party's degree.  Pairs with an unknown party
    or nothing in common get 0.
    """
    edges = edges.select("src", "dst")
    pairs = pairs.select("u", "v").distinct()
    shared = (
        _oriented(pairs, degrees(edges), "u", "v")
        .join(_edges_as(edges, "_s", "_m"), "_s")
        .join(_edges_as(edges, "_m", "_t"), ["_m", "_t"])
        .groupBy("u", "v").agg(F.count(F.lit(1)).alias("common"))
    )
    return pairs.join(shared, ["u", "v"], "left").select(
        "u", "v", F.coalesce(F.col("common"), F.lit(0)).cast("bigint").alias("common")
    )


def friend_flags(payments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``from_has_friends`` and ``to_has_friends`` (at least one edge)."""
    users = edges.select(F.col("src").alias("_user")).distinct()
    return (
        payments
        .join(users.select(F.col("_user").alias("from_id"), F.lit(True).alias("from_has_friends")), "from_id", "left")
        .join(users.select(F.col("_user").alias("to_id"), F.lit(True).alias("to_has_friends")), "to_id", "left")
        .withColumn("from_has_friends", F.coalesce("from_has_friends", F.lit(False)))
        .withColumn("to_has_friends", F.coalesce("to_has_friends", F.lit(False)))
    )
