"""Verification against a graph that grows with the payments it has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrust.functions import columns as C
from paytrust.operators import graph as G
from paytrust.operators import history as H
from paytrust.operators import verify as V
from paytrust.plans import history as HP
from paytrust.plans import live as L
from paytrust.session import materialize


def nightly_graph_growth(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Verify the live payments day by day, and keep what they add to the store.

    A payment is checked against the stored friendships and those of all live
    payments of earlier days.  Payments, users and friendships that the store
    lacks are appended; friendships keep the day they began, so that a second
    run on the same store gives the same verdicts and adds nothing.
    """
    store = HP.open_store(spark, tables_dir, store_dir, "nightly")
    payments = L.live_payments(spark, tables_dir, L.DETAIL_COLUMNS).withColumn("day", C.epoch_day(F.col("created_time")))
    new = G.first_edges(payments.withColumnRenamed("day", "since"), "since")
    known = store.dated_friends().select(F.col("src").alias("from_id"), F.col("dst").alias("to_id"), "since")
    edges = G.always_since(known.unionByName(new.toDF("from_id", "to_id", "since")))
    verdicts = materialize(V.verify_in_growing_graph(payments, edges))
    store.append_ledger(materialize(H.ledger_rows(store.lacking(verdicts))))
    store.append_users(materialize(G.new_users(G.build_users(payments), store.users())))
    store.append_friends(materialize(G.new_edges(new, store.friends())))
    return verdicts.select("payment_id", "day", "from_id", "to_id", "hops", "verified")


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments of each month of 2016 the live rule would have verified, and at which distance.

    Each month is checked against the stored friendships and those of all
    payments of earlier months.
    """
    kept = HP.kept_history(spark, tables_dir).select(*L.TIMED)
    payments = materialize(kept.withColumn("day", F.trunc(C.epoch_day(F.col("created_time")), "month")))
    stored = HP.stored_graph(spark, tables_dir).toDF("from_id", "to_id").withColumn("since", F.lit(None).cast("date"))
    edges = G.always_since(stored.unionByName(payments.select("from_id", "to_id", F.col("day").alias("since"))))
    checked = V.verify_in_growing_graph(payments.where("year(day) = 2016"), edges)
    counts = checked.groupBy(F.col("day").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        *[F.count_if(F.col("hops") == n).alias(f"hops_{n}") for n in (1, 2, 3)],
        F.count_if(~F.col("verified")).alias("unverified"),
    )
    return counts.withColumn("verified_share", (F.col("payments") - F.col("unverified")) / F.col("payments"))


def _growing_sql(payments: str) -> str:
    """DuckDB SQL that checks ``payments`` (payment_id, from_id, to_id, day) by the graph before each one's day."""
    return f"""
p AS ({payments}),
b AS (SELECT src, dst, DATE '0001-01-01' AS since FROM ({HP.STORED_GRAPH_SQL})
      UNION ALL SELECT from_id, to_id, day FROM p UNION ALL SELECT to_id, from_id, day FROM p),
e AS (SELECT src, dst, min(since) AS since FROM b GROUP BY src, dst),
one AS (SELECT payment_id FROM p JOIN e ON e.src = from_id AND e.dst = to_id AND since < day),
two AS (SELECT DISTINCT payment_id FROM p JOIN e x ON x.src = from_id AND x.since < day
        JOIN e y ON y.src = x.dst AND y.dst = to_id AND y.since < day),
left_over AS (SELECT * FROM p WHERE payment_id NOT IN (SELECT * FROM one) AND payment_id NOT IN (SELECT * FROM two)),
three AS (SELECT DISTINCT payment_id FROM left_over JOIN e x ON x.src = from_id AND x.since < day
          JOIN e z ON z.dst = to_id AND z.since < day JOIN e y ON y.src = x.dst AND y.dst = z.src AND y.since < day),
checked AS (SELECT payment_id, day, from_id, to_id, CASE WHEN payment_id IN (SELECT * FROM one) THEN 1
              WHEN payment_id IN (SELECT * FROM two) THEN 2 WHEN payment_id IN (SELECT * FROM three) THEN 3 END AS hops
            FROM p)"""


# DuckDB SQL over the same tables, stating what the jobs return.
_LIVE_DAYS_SQL = f"SELECT payment_id, from_id, to_id, CAST(created_time AS DATE) AS day FROM ({L.LIVE_VERDICTS_SQL})"
NIGHTLY_GRAPH_GROWTH_SQL = f"""
WITH {_growing_sql(_LIVE_DAYS_SQL)}
SELECT payment_id, day, from_id, to_id, hops, hops IS NOT NULL AS verified FROM checked
"""

_KEPT_MONTHS_SQL = f"""
SELECT payment_id, from_id, to_id, CAST(date_trunc('month', created_time) AS DATE) AS day FROM ({HP.FLAG_HISTORY_SQL})"""
MONTHLY_BACKTEST_SQL = f"""
WITH {_growing_sql(_KEPT_MONTHS_SQL)}
SELECT day AS month, count(*) AS payments, count(*) FILTER (hops = 1) AS hops_1, count(*) FILTER (hops = 2) AS hops_2,
       count(*) FILTER (hops = 3) AS hops_3, count(*) FILTER (hops IS NULL) AS unverified, count(hops) / count(*) AS verified_share
FROM checked WHERE year(day) = 2016 GROUP BY day
"""
