"""Repair a store that an earlier load left incomplete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrust.operators import graph as G
from paytrust.operators import history as H
from paytrust.operators import reports as R
from paytrust.plans import history as HP
from paytrust.session import materialize
from paytrust.sources import payments as P
from paytrust.sources import tables as TB
from paytrust.sources.store import PaymentStore


def _repairs(table: str, change: Column, rows: DataFrame, id2: str | None = None, flag: str | None = None) -> DataFrame:
    """The rows of a repaired table that needed a repair, as rows of the report."""
    return rows.select(
        F.lit(table).alias("table_name"), change.alias("change"), F.col(rows.columns[0]).alias("id1"),
        (F.col(id2) if id2 else F.lit(None).cast("bigint")).alias("id2"),
        (F.col(flag) if flag else F.lit(None).cast("boolean")).alias("verified"),
    ).where("change is not null")


def _stored_times(repaired: DataFrame, stored: DataFrame) -> DataFrame:
    """``repaired`` with the number of times ``stored`` holds each row's keys, null for never."""
    return repaired.join(stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("times")), stored.columns, "left")


def repair(store: PaymentStore, lines: DataFrame, target: PaymentStore) -> DataFrame:
    """Write the repaired tables of ``store`` to the empty store ``target``; returns one row per repair.

    Payments of ``lines`` that the ledger lacks, though they fall into its time,
    are added.  A payment is verified if it was, or if an earlier one in the
    ledger joins its users.  Friendships are stored once in each direction
    and users once, for all that the ledger names.
    """
    ledger = store.ledger().withColumn("stored", F.lit(True))
    micros = F.unix_micros("created_time")
    low, high = ledger.agg(F.min(micros), F.max(micros)).first()
    kept = H.kept_payments(P.parse_history(lines)).where(micros.between(low, high) if low is not None else F.lit(False))
    both = ledger.unionByName(
        store.lacking(kept).select(*[c for c in TB.LEDGER_COLUMNS if c != "verified"], F.lit(False).alias("stored")),
        allowMissingColumns=True,
    )
    checked = H.flag_repeats(both.withColumnRenamed("verified", "before"))
    flag = F.col("verified") | F.coalesce("before", F.lit(False))
    checked = materialize(checked.withColumn("verified", flag))
    change = F.when(~F.col("stored"), "added").when(~F.col("before").eqNullSafe(F.col("verified")), "flag")
    ledger_repairs = _repairs("ledger", change, checked.select("payment_id", "stored", "before", "verified"), flag="verified")

    times = F.when(F.col("times").isNull(), "added").when(F.col("times") > 1, "merged")
    pairs = store.friends().select("id1", "id2")
    edges = G.undirected_edges(pairs.unionByName(checked.select(F.col("from_id").alias("id1"), F.col("to_id").alias("id2"))), "id1", "id2")
    friends = materialize(_stored_times(edges.toDF("id1", "id2"), pairs))

    names = R.stored_names(store.users())
    added = G.build_users(checked).join(names, "user_id", "left_anti")
    users = materialize(_stored_times(names.select("user_id", "name").unionByName(added), store.users().select("user_id")))

    target.append_ledger(H.ledger_rows(checked))
    target.append_friends(friends.select(F.col("id1").alias("src"), F.col("id2").alias("dst")))
    target.append_users(users.select("user_id", "name"))
    return reduce(DataFrame.unionByName, [
        ledger_repairs, _repairs("friends", times, friends, id2="id2"), _repairs("users", times, users),
    ])


def store_repair(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Repair the stored tables from all logged history lines; the repaired ones go to ``store_dir``, a new folder."""
    stored = HP.open_store(spark, tables_dir, None, "stored")
    return repair(stored, TB.spread(TB.payment_log(spark, tables_dir)), HP.open_store(spark, None, store_dir, "repaired"))


# DuckDB SQL over the same tables, stating what the job returns.
STORE_REPAIR_SQL = f"""
WITH kept AS MATERIALIZED ({HP.KEPT_OF_ALL_FILES_SQL}),
span AS (SELECT min(created_time) AS low, max(created_time) AS high FROM ledger_store),
l AS (SELECT payment_id, from_id, to_id, created_time, verified AS before, true AS stored FROM ledger_store
      UNION ALL SELECT payment_id, from_id, to_id, created_time, NULL, false FROM kept, span
      WHERE created_time BETWEEN low AND high AND payment_id NOT IN (SELECT payment_id FROM ledger_store)),
c AS (SELECT *, coalesce(before, false) OR row_number() OVER (
        PARTITION BY least(from_id, to_id), greatest(from_id, to_id) ORDER BY created_time, payment_id) > 1 AS verified FROM l),
pair AS (SELECT id1, id2 FROM friend_store UNION SELECT from_id, to_id FROM c),
edge AS (SELECT id1, id2 FROM pair UNION SELECT id2, id1 FROM pair),
known AS (SELECT id1, id2, count(*) AS n FROM friend_store GROUP BY ALL),
person AS (SELECT user_id FROM user_store UNION SELECT from_id FROM c UNION SELECT to_id FROM c),
named AS (SELECT user_id, count(*) AS n FROM user_store GROUP BY ALL)
SELECT 'ledger' AS table_name, CASE WHEN stored THEN 'flag' ELSE 'added' END AS change, payment_id AS id1, NULL AS id2, verified
FROM c WHERE NOT stored OR before IS DISTINCT FROM verified
UNION ALL SELECT 'friends', CASE WHEN n IS NULL THEN 'added' ELSE 'merged' END, id1, id2, NULL
FROM edge LEFT JOIN known USING (id1, id2) WHERE n IS NULL OR n > 1
UNION ALL SELECT 'users', CASE WHEN n IS NULL THEN 'added' ELSE 'merged' END, user_id, NULL, NULL
FROM person LEFT JOIN named USING (user_id) WHERE n IS NULL OR n > 1
"""
