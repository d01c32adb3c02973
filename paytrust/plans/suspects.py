"""Cases for analysts: why payments passed, and who is linked by those that did not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrust.functions import columns as C
from paytrust.operators import reports as R
from paytrust.operators import verify as V
from paytrust.operators.components import components
from paytrust.plans import history as HP
from paytrust.plans import live as L
from paytrust.plans import views as VP
from paytrust.session import materialize
from paytrust.sources import tables as TB


def _unverified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment, payer and payee of every unverified live payment, written out once."""
    return materialize(L.live_verdicts(spark, tables_dir).where(~F.col("verified")).select(*L.PARTIES))


def suspect_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who are linked by unverified payments, however many steps apart, as one case.

    A ring is named by its lowest user id, and comes with its numbers of users
    and of unverified payments.
    """
    payments = _unverified(spark, tables_dir)
    member = components(payments.select("from_id", "to_id")).select(F.col("id").alias("user_id"), F.col("component_id").alias("ring_id"))
    member = materialize(member)
    users = member.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_users"))
    sent = payments.groupBy(F.col("from_id").alias("user_id")).agg(F.count(F.lit(1)).alias("sent"))
    paid = sent.join(member, "user_id").groupBy("ring_id").agg(F.sum("sent").alias("ring_payments"))
    return member.join(users, "ring_id").join(paid, "ring_id").select("user_id", "ring_id", "ring_users", "ring_payments")


def suspect_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named friends of everyone in an unverified payment, and how many such payments each friend is in.

    A user without named friends has one row without a friend.
    """
    payments = _unverified(spark, tables_dir)
    users = payments.select(F.explode(F.array_distinct(F.array("from_id", "to_id"))).alias("user_id"))
    chosen = materialize(users.groupBy("user_id").agg(F.count(F.lit(1)).alias("unverified")))
    names = R.stored_names(TB.user_store(spark, tables_dir))
    # Only the friendships of chosen users are followed.
    edges = HP.stored_graph(spark, tables_dir).join(chosen.select(F.col("user_id").alias("src")), "src", "left_semi")
    friends = R.named_friends(edges, names)
    theirs = chosen.select(F.col("user_id").alias("friend_id"), F.col("unverified").alias("friend_unverified"))
    friends = friends.join(theirs, "friend_id", "left").na.fill(0, ["friend_unverified"])
    return chosen.join(names, "user_id", "left").join(friends, "user_id", "left").select(
        "user_id", C.display_name(F.col("name")).alias("display_name"), "unverified", "friend_id", "friend_name", "friend_unverified"
    )


def verdict_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain of friends that verifies each verified live payment, with their names."""
    payments = L.live_payments(spark, tables_dir)
    pairs = payments.select(F.col("from_id").alias("u"), F.col("to_id").alias("v"))
    chains = V.shortest_chains(pairs, L.stored_edges(spark, tables_dir))
    rows = payments.join(chains.withColumnsRenamed({"u": "from_id", "v": "to_id"}), ["from_id", "to_id"])
    names = R.stored_names(TB.user_store(spark, tables_dir))
    for via in ("via1", "via2"):
        rows = rows.join(names.select(F.col("user_id").alias(via), F.col("name").alias(f"{via}_stored")), via, "left")
        rows = rows.withColumn(f"{via}_name", F.when(F.col(via).isNotNull(), C.display_name(F.col(f"{via}_stored"))))
    return rows.select(
        *L.PARTIES, "hops", F.col("via1").alias("via1_id"), "via1_name", F.col("via2").alias("via2_id"), "via2_name"
    )


# DuckDB SQL over the same tables, stating what the jobs return.
SUSPECT_RINGS_SQL = f"""
WITH RECURSIVE u AS MATERIALIZED ({L.UNVERIFIED_PAYMENTS_SQL}),
link AS (SELECT from_id AS a, to_id AS b FROM u UNION SELECT to_id, from_id FROM u),
reach AS (SELECT a AS user_id, a AS other FROM link UNION SELECT user_id, b FROM reach JOIN link ON a = other),
ring AS (SELECT user_id, min(other) AS ring_id FROM reach GROUP BY user_id),
paid AS (SELECT ring_id, count(*) AS n FROM u JOIN ring ON user_id = from_id GROUP BY ring_id)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_users, n AS ring_payments FROM ring JOIN paid USING (ring_id)
"""

SUSPECT_CONNECTIONS_SQL = f"""
WITH u AS MATERIALIZED ({L.UNVERIFIED_PAYMENTS_SQL}),
c AS (SELECT user_id, count(*) AS unverified FROM (
        SELECT payment_id, from_id AS user_id FROM u UNION SELECT payment_id, to_id FROM u) GROUP BY user_id),
n AS (SELECT user_id, min(full_name) AS name FROM user_store GROUP BY user_id)
SELECT c.user_id, coalesce(n.name, 'user') AS display_name, c.unverified, f.friend_id, f.friend_name,
       CASE WHEN f.friend_id IS NOT NULL THEN coalesce(o.unverified, 0) END AS friend_unverified
FROM c LEFT JOIN n USING (user_id) LEFT JOIN ({VP.NAMED_FRIENDS_SQL}) f USING (user_id) LEFT JOIN c o ON o.user_id = f.friend_id
"""

VERDICT_EVIDENCE_SQL = f"""
WITH p AS MATERIALIZED (SELECT * FROM ({L.VERIFY_PAYMENTS_SQL}) WHERE verified),
g AS MATERIALIZED ({HP.STORED_GRAPH_SQL}),
n AS (SELECT user_id, coalesce(min(full_name), 'user') AS name FROM user_store GROUP BY user_id),
two AS (SELECT payment_id, min(x.dst) AS via1, NULL AS via2 FROM p JOIN g x ON x.src = from_id
        JOIN g y ON y.src = x.dst AND y.dst = to_id WHERE hops = 2 GROUP BY payment_id),
walk AS (SELECT payment_id, x.dst AS via1, z.src AS via2 FROM p JOIN g x ON x.src = from_id JOIN g z ON z.dst = to_id
         JOIN g y ON y.src = x.dst AND y.dst = z.src WHERE hops = 3),
three AS (SELECT DISTINCT ON (payment_id) * FROM walk ORDER BY payment_id, via1, via2),
via AS (SELECT * FROM two UNION ALL SELECT * FROM three)
SELECT payment_id, from_id, to_id, hops, via1 AS via1_id, CASE WHEN via1 IS NOT NULL THEN coalesce(a.name, 'user') END AS via1_name,
       via2 AS via2_id, CASE WHEN via2 IS NOT NULL THEN coalesce(b.name, 'user') END AS via2_name
FROM p LEFT JOIN via USING (payment_id) LEFT JOIN n a ON a.user_id = via1 LEFT JOIN n b ON b.user_id = via2
"""
