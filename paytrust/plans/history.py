"""Batch jobs over the payment history: parsing, the graph, flags and loads.

A history load reads the 2016 history lines, keeps one payment per
payment_id (the earliest created_time, then the least file and line), flags
each payment whose users already paid each other, and merges payments,
users and friendships into the store, skipping what is already there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrust.operators import graph as G
from paytrust.operators import history as H
from paytrust.plans import live as L
from paytrust.session import materialize, new_workspace
from paytrust.sources import payments as P
from paytrust.sources import tables as TB
from paytrust.sources.files import history_files, read_history_files
from paytrust.sources.store import LOADS, PaymentStore


def history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history lines of the 2016 files; other folders are left out."""
    return TB.spread(P.history_lines(TB.payment_log(spark, tables_dir)))


def kept_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, non-business 2016 payments, one per payment_id.

    Jobs that read them more than once checkpoint the columns they need.
    """
    return H.kept_payments(P.parse_history(history_lines(spark, tables_dir)))


# --- parsing and quarantine ---------------------------------------------

def parse_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid, non-business 2016 history line as a flat payment."""
    return P.parse_history(history_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2016 history lines that cannot be parsed into a payment."""
    return P.rejected_lines(history_lines(spark, tables_dir))


def history_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected 2016 history lines per month folder and first failed rule,
    to watch input quality load by load."""
    rejected = P.rejected_lines(history_lines(spark, tables_dir), with_reason=True)
    return rejected.groupBy(
        F.substring_index("source_file", "/", 1).alias("folder"), F.col("reject_reason").alias("reason")
    ).agg(F.count(F.lit(1)).alias("lines"))


# --- graph and users -----------------------------------------------------

def stored_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored friendships as a clean, symmetric edge table."""
    return G.stored_graph(TB.friend_store(spark, tables_dir))


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's friends in the stored graph, sorted, with their number."""
    return G.neighbours(stored_graph(spark, tables_dir))


def build_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendships of the kept history payments, both directions."""
    return G.build_edges(kept_history(spark, tables_dir))


def build_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the kept history payments, named by their first username."""
    return G.build_users(kept_history(spark, tables_dir))


def open_store(spark: SparkSession, tables_dir: str | None, store_dir: str | None, job: str) -> PaymentStore:
    """The store that ``store_dir`` holds, or a new one for this run of ``job``.

    The store starts from the stored tables of ``tables_dir``, or empty.
    """
    return PaymentStore(spark, store_dir or new_workspace(spark, job), tables_dir)


def new_users(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the history users that the store lacks; returns the appended rows."""
    store = open_store(spark, tables_dir, store_dir, "new-users")
    rows = materialize(G.new_users(build_users(spark, tables_dir), store.users()))
    store.append_users(rows)
    return rows


def new_edges(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the history friendships that the store lacks; returns the appended rows."""
    store = open_store(spark, tables_dir, store_dir, "new-edges")
    rows = materialize(G.new_edges(build_edges(spark, tables_dir), store.friends()))
    store.append_friends(rows)
    return rows


def flag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept history payments, verified when the users paid each other before."""
    return H.flag_history(materialize(kept_history(spark, tables_dir).select(*L.TIMED)))


def ledger_insert_ignore(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the kept payments that the ledger lacks; returns the appended rows.

    verified: the stored graph links the users, or an earlier kept payment
    joins them.
    """
    kept = materialize(kept_history(spark, tables_dir).select(*L.DETAIL_COLUMNS))
    store = open_store(spark, tables_dir, store_dir, "ledger")
    flagged = H.flag_against_store(kept, G.stored_graph(store.friends()))
    rows = materialize(H.ledger_rows(store.lacking(flagged)))
    store.append_ledger(rows)
    return rows


# --- loads into a store --------------------------------------------------

def summarize_load(lines: DataFrame, valid: DataFrame, flagged: DataFrame, flag: str = "verified") -> DataFrame:
    """One row of load counts: lines read, valid rows (repeats included),
    kept ledger rows and those whose ``flag`` is true."""
    counts = [
        lines.agg(F.count(F.lit(1)).alias("lines_read")),
        valid.agg(F.count(F.lit(1)).alias("valid_rows")),
        flagged.agg(F.count(F.lit(1)).alias("ledger_rows"), F.count_if(F.col(flag)).alias("verified_rows")),
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in LOADS.fieldNames()])


def load_history(store: PaymentStore, lines: DataFrame) -> DataFrame:
    """Merge history ``lines`` into ``store``; returns the load's counts.

    Of the kept payments the counts call those verified whose users an earlier
    payment of the same history joins, whatever the store held before.  The kept payments are checkpointed once into the shared folder, so the
    three appends and the counts read them instead of re-parsing.  The ledger
    is appended first, while the stored friendships are still those before
    the load; users and friendships follow.  Every append skips keys already
    stored, so a second load of the same lines appends nothing.
    """
    valid = materialize(P.parse_history(lines).select("source_file", "line_no", *L.DETAIL_COLUMNS))
    kept = materialize(H.kept_payments(valid).select(*L.DETAIL_COLUMNS))
    flagged = materialize(H.flag_against_store(kept, G.stored_graph(store.friends())))
    store.append_ledger(H.ledger_rows(store.lacking(flagged)))
    store.append_users(G.new_users(G.build_users(kept), store.users()))
    store.append_friends(G.new_edges(G.build_edges(kept), store.friends()))
    return summarize_load(lines, valid, flagged, "repeat")


def load_daily_files(store: PaymentStore, pattern: str, most: int | None = None) -> DataFrame:
    """Load the raw daily files that ``pattern`` names and ``store`` has not
    loaded yet, in the order of their names; returns the store's log of files.

    The result is that of loading one file after another: a payment belongs
    to the first file that holds it, and is verified when the stored graph, an
    earlier file or an earlier payment of its file joins its users.  All new
    files (or the first ``most``) are parsed and merged together, as rows carry
    the file that brought them.  A load stopped at any point is completed by
    the next one.
    """
    spark = store.spark
    new = history_files(spark, pattern).join(store.files(), "source_file", "left_anti").orderBy("source_file")
    files = (new if most is None else new.limit(most)).collect()
    if not files:
        return store.file_log()
    lines = read_history_files(spark, [f["path"] for f in files])
    valid = materialize(P.parse_history(lines).select("source_file", "line_no", *L.DETAIL_COLUMNS))
    kept = materialize(H.first_per_key(valid, ["source_file", "payment_id"], ["created_time", "line_no"]))
    order = ["source_file", "created_time", "payment_id"]
    flagged = H.flag_against_store(kept, G.stored_graph(store.friends()), order)
    store.append_ledger(materialize(store.lacking(H.first_per_key(flagged, ["payment_id"], ["source_file"]))))
    store.append_users(materialize(G.new_users(G.build_users(kept, "source_file"), store.users())))
    store.append_friends(materialize(G.new_edges(G.first_edges(kept, "source_file"), store.friends())))
    read = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines_read"))
    good = valid.groupBy("source_file").agg(F.count(F.lit(1)).alias("valid_rows"))
    log = spark.createDataFrame([(f["source_file"],) for f in files], "source_file string")
    store.append_files(log.join(read, "source_file", "left").join(good, "source_file", "left").na.fill(0))
    return store.file_log()


def backfill_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Backfill the 2016 history into a store that starts empty; returns its
    ledger.  The counts of the load are kept in the store's ``loads`` table."""
    store = open_store(spark, None, store_dir, "backfill")
    store.append_load(load_history(store, history_lines(spark, tables_dir)))
    return store.ledger()


def incremental_history_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the 2016 history into the stored tables; returns the ledger.  A
    second run with the same ``store_dir`` appends nothing."""
    store = open_store(spark, tables_dir, store_dir, "incremental")
    load_history(store, history_lines(spark, tables_dir))
    return store.ledger()


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one history backfill."""
    lines = history_lines(spark, tables_dir)
    valid = materialize(P.parse_history(lines).select("source_file", "line_no", *L.TIMED))
    kept = materialize(H.kept_payments(valid).select(*L.TIMED))
    return summarize_load(lines, valid, H.flag_history(kept))


# --- history, then live --------------------------------------------------

def grown_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored graph plus the friendships of the 2016 history, checkpointed
    once because every verification stage reads it."""
    return materialize(G.union_graphs(stored_graph(spark, tables_dir), build_edges(spark, tables_dir)))


def history_then_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live payments verified against the graph grown by the 2016 history."""
    verdicts = L.live_verdicts(spark, tables_dir, edges=grown_graph(spark, tables_dir))
    return verdicts.select(*L.VERDICT_COLUMNS)


def full_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after loading the 2016 history and then the live payments.

    Live payments are verified against the grown graph and appended with
    their message as sent; stored and history rows win on payment_id.
    """
    store = open_store(spark, tables_dir, None, "full")
    load_history(store, history_lines(spark, tables_dir))
    edges = materialize(G.stored_graph(store.friends()))
    live = L.live_verdicts(spark, tables_dir, edges=edges, columns=L.DETAIL_COLUMNS)
    store.append_ledger(materialize(H.ledger_rows(store.lacking(live))))
    return store.ledger()


# DuckDB SQL over the same tables, stating what the graph jobs return.
STORED_GRAPH_SQL = """
SELECT id1 AS src, id2 AS dst FROM friend_store
UNION
SELECT id2 AS src, id1 AS dst FROM friend_store
"""

NEIGHBOURS_SQL = f"""
WITH g AS ({STORED_GRAPH_SQL})
SELECT src AS user_id, list(dst ORDER BY dst) AS friends, CAST(count(*) AS INTEGER) AS n_friends
FROM g GROUP BY src
"""

_HISTORY_FIELDS_SQL = L.record_fields_sql(
    "SELECT source_file, line_no, value AS t FROM payment_log WHERE source_file LIKE '2016%'",
    "source_file, line_no",
)

PARSE_HISTORY_SQL = f"""
SELECT source_file, line_no, payment_id,
       from_id, json_extract_string(t, '$.actor.username') AS from_username,
       json_extract_string(t, '$.actor.picture') AS from_picture,
       to_id, json_extract_string(t, '$.transactions[0].target.username') AS to_username,
       json_extract_string(t, '$.transactions[0].target.picture') AS to_picture,
       ct AT TIME ZONE 'UTC' AS created_time,
       substring(regexp_replace(json_extract_string(t, '$.message'), '[^\\x00-\\x7F]', '', 'g'), 1, 250) AS message,
       CAST(5 + (((payment_id % 71) + 71) % 71) * 37 % 71 AS INTEGER) AS amount
FROM ({_HISTORY_FIELDS_SQL})
WHERE {L.VALID_RECORD_SQL} AND NOT business
"""

REJECTED_LINES_SQL = f"""
SELECT source_file, line_no, value FROM payment_log
WHERE source_file LIKE '2016%' AND (source_file, line_no) NOT IN (
  SELECT (source_file, line_no) FROM ({_HISTORY_FIELDS_SQL}) WHERE {L.VALID_RECORD_SQL})
"""

_KEPT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY created_time, source_file, line_no) AS rn
  FROM ({PARSE_HISTORY_SQL})) WHERE rn = 1
"""

# The same over the files of all folders.
KEPT_OF_ALL_FILES_SQL = _KEPT_SQL.replace(" WHERE source_file LIKE '2016%'", "")

_FLAGGED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY least(from_id, to_id), greatest(from_id, to_id)
                             ORDER BY created_time, payment_id) > 1 AS repeat
FROM ({_KEPT_SQL})
"""

FLAG_HISTORY_SQL = f"SELECT payment_id, from_id, to_id, created_time, repeat AS verified FROM ({_FLAGGED_SQL})"

BUILD_EDGES_SQL = f"""
WITH k AS ({_KEPT_SQL})
SELECT from_id AS src, to_id AS dst FROM k UNION SELECT to_id AS src, from_id AS dst FROM k
"""

BUILD_USERS_SQL = f"""
WITH k AS ({_KEPT_SQL}),
s AS (SELECT from_id AS user_id, from_username AS name, created_time, payment_id, 0 AS side FROM k
      UNION ALL SELECT to_id, to_username, created_time, payment_id, 1 FROM k)
SELECT user_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_time, payment_id, side) AS rn FROM s)
WHERE rn = 1
"""

NEW_USERS_SQL = f"""
SELECT * FROM ({BUILD_USERS_SQL}) b WHERE NOT EXISTS (SELECT 1 FROM user_store u WHERE u.user_id = b.user_id)
"""

NEW_EDGES_SQL = f"""
SELECT * FROM ({BUILD_EDGES_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM friend_store f WHERE f.id1 = e.src AND f.id2 = e.dst)
"""

_LEDGER_COLUMNS_SQL = "payment_id, from_id, from_username, to_id, to_username, created_time, message, amount, verified"

BACKFILL_HISTORY_SQL = f"SELECT {_LEDGER_COLUMNS_SQL} FROM (SELECT *, repeat AS verified FROM ({_FLAGGED_SQL}))"

LEDGER_INSERT_IGNORE_SQL = f"""
WITH g AS ({STORED_GRAPH_SQL})
SELECT {_LEDGER_COLUMNS_SQL} FROM (
  SELECT f.*, f.repeat OR EXISTS (SELECT 1 FROM g WHERE g.src = f.from_id AND g.dst = f.to_id) AS verified
  FROM ({_FLAGGED_SQL}) f) x
WHERE NOT EXISTS (SELECT 1 FROM ledger_store s WHERE s.payment_id = x.payment_id)
"""

INCREMENTAL_HISTORY_LOAD_SQL = f"""
SELECT {_LEDGER_COLUMNS_SQL} FROM ledger_store
UNION ALL
SELECT * FROM ({LEDGER_INSERT_IGNORE_SQL})
"""

LOAD_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM payment_log WHERE source_file LIKE '2016%') AS lines_read,
       (SELECT count(*) FROM ({PARSE_HISTORY_SQL})) AS valid_rows,
       (SELECT count(*) FROM ({_FLAGGED_SQL})) AS ledger_rows,
       (SELECT count(*) FROM ({_FLAGGED_SQL}) WHERE repeat) AS verified_rows
"""

_GROWN_VERDICTS_SQL = L.live_verdicts_sql(
    f"SELECT * FROM ({STORED_GRAPH_SQL}) UNION SELECT * FROM ({BUILD_EDGES_SQL})"
)

HISTORY_THEN_LIVE_SQL = f"SELECT payment_id, from_id, to_id, hops, verified FROM ({_GROWN_VERDICTS_SQL})"

FULL_LEDGER_SQL = f"""
WITH i AS ({INCREMENTAL_HISTORY_LOAD_SQL})
SELECT * FROM i
UNION ALL
SELECT {_LEDGER_COLUMNS_SQL} FROM ({_GROWN_VERDICTS_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.payment_id = v.payment_id)
"""
