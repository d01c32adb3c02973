"""Jobs behind the user and analyst views, and the logged page requests.

The statement and connection views are computed for every user at once;
the page jobs answer every logged request of a page in one job, restricting
the work to the users those requests name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrust.functions import columns as C
from paytrust.operators import metrics as M
from paytrust.operators import reports as R
from paytrust.operators import verify as V
from paytrust.plans import history as HP
from paytrust.plans import live as L
from paytrust.sources import tables as TB

PAGE_TRANSACTIONS = "transactions"
PAGE_CONNECTIONS = "connections"
PAGE_STATISTICS = "statistics"
PAGE_FRAUD = "potential_fraud"


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stored_names(TB.user_store(spark, tables_dir))


def _named_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.named_friends(HP.stored_graph(spark, tables_dir), _names(spark, tables_dir))


# --- statements ----------------------------------------------------------

def user_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger indexed by user: one row per user and payment."""
    return R.user_payments(TB.ledger_store(spark, tables_dir))


def recent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's twenty latest stored payments with a status label."""
    return R.statements(TB.ledger_store(spark, tables_dir))


def payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's stored payments, newest first, without a limit."""
    return R.statements(TB.ledger_store(spark, tables_dir), limit=None)


def full_recent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements over the ledger after the history and live loads."""
    return R.statements(HP.full_ledger(spark, tables_dir))


# --- friends -------------------------------------------------------------

def named_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's friends that have a stored user row, with their names."""
    return _named_friends(spark, tables_dir)


def first_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most seven named friends per user, lowest ids first."""
    return R.first_friends(_named_friends(spark, tables_dir))


def connections_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven named friends per user, each with up to seven of their names."""
    return R.connections_page(_named_friends(spark, tables_dir))


def connections_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named friend of every user with all of that friend's names."""
    return R.connections_full(_named_friends(spark, tables_dir))


# --- logged page requests ------------------------------------------------

def user_display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user each statement or connections request names, and the name shown."""
    requests = R.requested_users(TB.lookup_requests(spark, tables_dir), [PAGE_TRANSACTIONS, PAGE_CONNECTIONS])
    return R.with_display_names(requests, _names(spark, tables_dir)).select(
        "request_id", "user_id", "display_name"
    )


def transactions_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged statement request: display name and twenty latest payments."""
    requests = R.with_display_names(
        R.requested_users(TB.lookup_requests(spark, tables_dir), [PAGE_TRANSACTIONS]).where(
            F.col("user_id").isNotNull()
        ),
        _names(spark, tables_dir),
    )
    users = requests.select("user_id").distinct()
    statements = R.statements(TB.ledger_store(spark, tables_dir), users=users)
    return requests.join(statements, "user_id").select(
        "request_id", "user_id", "display_name", "rank", "payment_id", "created_time",
        "from_username", "to_username", "message", "amount", "status",
    )


def connections_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged connections request: seven named friends with their names."""
    requests = R.with_display_names(
        R.requested_users(TB.lookup_requests(spark, tables_dir), [PAGE_CONNECTIONS]).where(
            F.col("user_id").isNotNull()
        ),
        _names(spark, tables_dir),
    )
    users = requests.select("user_id").distinct()
    named = _named_friends(spark, tables_dir)
    first = R.first_friends(named.join(users, "user_id", "left_semi"))
    friends = first.select(F.col("friend_id").alias("user_id")).distinct()
    their_first = R.first_friends(named.join(friends, "user_id", "left_semi"))
    pages = R.connections(first, "rank", lists_from=their_first)
    return requests.join(pages, "user_id").select(
        "request_id", "user_id", "display_name", "rank", "friend_id", "friend_name", "fof_names"
    )


def _requests_at(spark: SparkSession, tables_dir: str, page: str) -> DataFrame:
    return (
        TB.lookup_requests(spark, tables_dir)
        .where(F.col("page") == page)
        .select("request_id", F.col("requested_at").alias("as_of"))
        .dropDuplicates(["request_id"])
    )


def statistics_pages(spark: SparkSession, tables_dir: str, seconds: int = M.SERIES_SECONDS) -> DataFrame:
    """Every logged throughput request: 21 one-second counts up to its time.

    Only payments of a requested second are verified.
    """
    requests = _requests_at(spark, tables_dir, PAGE_STATISTICS)
    shown = M.within_seconds(L.live_payments(spark, tables_dir, L.TIMED), requests, seconds)
    counts = M.per_second_counts(V.verify_payments(shown, L.stored_edges(spark, tables_dir)))
    series = M.throughput_series(counts, requests, seconds)
    return series.select("request_id", "bucket", "epoch_ms", "total", "verified")


def fraud_pages(spark: SparkSession, tables_dir: str, minutes: int = M.WINDOW_MINUTES,
                k: int = M.TOP_K) -> DataFrame:
    """Every logged suspect request: top senders and receivers of unverified
    payments over the six minutes up to the request.

    Only payments of a requested minute are verified.  Payments have whole
    seconds, so requests of the same second share one list: the lists grow
    with the seconds asked for, not with the number of requests.
    """
    requests = _requests_at(spark, tables_dir, PAGE_FRAUD).withColumn("asked_at", C.epoch_second(F.col("as_of")))
    moments = requests.select("asked_at", F.col("asked_at").alias("as_of")).distinct()
    recent = M.within_minutes(L.live_payments(spark, tables_dir, L.TIMED), moments, minutes)
    unverified = V.verify_payments(recent, L.stored_edges(spark, tables_dir)).where(~F.col("verified"))
    counts = M.party_counts_until(unverified, moments, ["asked_at"], minutes)
    top = requests.join(M.top_parties(counts, ["asked_at", "role"], k), "asked_at")
    return top.select("request_id", "role", F.col("rank").cast("int").alias("rank"), "user_id", "n")


# DuckDB SQL over the same tables, stating what the view jobs return.
_NAMES_SQL = "SELECT user_id, min(full_name) AS name FROM user_store GROUP BY user_id"

NAMED_FRIENDS_SQL = f"""
WITH g AS ({HP.STORED_GRAPH_SQL}), n AS ({_NAMES_SQL})
SELECT g.src AS user_id, g.dst AS friend_id, n.name AS friend_name
FROM g JOIN n ON n.user_id = g.dst
"""

FIRST_FRIENDS_SQL = f"""
WITH nf AS ({NAMED_FRIENDS_SQL}),
r AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY friend_id) AS rank, friend_id, friend_name
      FROM nf)
SELECT user_id, CAST(rank AS INTEGER) AS rank, friend_id, friend_name FROM r WHERE rank <= 7
"""

CONNECTIONS_PAGE_SQL = f"""
WITH ff AS ({FIRST_FRIENDS_SQL}),
lists AS (SELECT user_id AS friend_id, string_agg(friend_name, ', ' ORDER BY rank) AS fof FROM ff GROUP BY user_id)
SELECT ff.user_id, ff.rank, ff.friend_id, ff.friend_name, coalesce(l.fof, '') AS fof_names
FROM ff LEFT JOIN lists l ON l.friend_id = ff.friend_id
"""

CONNECTIONS_FULL_SQL = f"""
WITH nf AS ({NAMED_FRIENDS_SQL}),
ranked AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friend_id) AS INTEGER) AS rank,
                  friend_id, friend_name FROM nf),
lists AS (SELECT user_id AS friend_id, string_agg(friend_name, ', ' ORDER BY friend_id) AS fof FROM nf GROUP BY user_id)
SELECT r.user_id, r.rank, r.friend_id, r.friend_name, coalesce(l.fof, '') AS fof_names
FROM ranked r LEFT JOIN lists l ON l.friend_id = r.friend_id
"""

_REQUESTED_USERS_SQL = """
SELECT request_id,
       CASE WHEN regexp_full_match(trim(user_ref, ' ' || chr(9)), '[0-9]{{1,19}}')
            THEN TRY_CAST(trim(user_ref, ' ' || chr(9)) AS BIGINT) END AS user_id
FROM (SELECT DISTINCT ON (request_id) request_id, user_ref FROM lookup_requests WHERE page IN ({pages}))
"""

USER_DISPLAY_NAME_SQL = f"""
WITH p AS ({_REQUESTED_USERS_SQL.format(pages="'transactions', 'connections'")}), n AS ({_NAMES_SQL})
SELECT p.request_id, p.user_id, coalesce(n.name, 'user') AS display_name
FROM p LEFT JOIN n ON n.user_id = p.user_id
"""

USER_PAYMENTS_SQL = """
SELECT from_id AS user_id, payment_id,
       CASE WHEN from_id = to_id THEN 'self' ELSE 'sent' END AS role, created_time
FROM ledger_store
UNION ALL
SELECT to_id AS user_id, payment_id, 'received' AS role, created_time FROM ledger_store WHERE to_id <> from_id
"""

def _statement_rows_sql(ledger_sql: str) -> str:
    return f"""
WITH l AS ({ledger_sql}),
u AS (SELECT from_id AS user_id, * FROM l UNION ALL SELECT to_id AS user_id, * FROM l WHERE to_id <> from_id)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_time DESC, payment_id DESC) AS INTEGER) AS rank,
       payment_id, created_time, from_username, to_username, message, amount,
       CASE WHEN verified THEN 'Verified' ELSE 'Not verified' END AS status
FROM u
"""


_STATEMENT_ROWS_SQL = _statement_rows_sql("SELECT * FROM ledger_store")

PAYMENT_HISTORY_SQL = _STATEMENT_ROWS_SQL

RECENT_PAYMENTS_SQL = f"SELECT * FROM ({_STATEMENT_ROWS_SQL}) WHERE rank <= 20"

TRANSACTIONS_PAGES_SQL = f"""
WITH p AS ({_REQUESTED_USERS_SQL.format(pages="'transactions'")}), n AS ({_NAMES_SQL}),
s AS ({RECENT_PAYMENTS_SQL})
SELECT p.request_id, p.user_id, coalesce(n.name, 'user') AS display_name, s.rank, s.payment_id, s.created_time,
       s.from_username, s.to_username, s.message, s.amount, s.status
FROM p JOIN s ON s.user_id = p.user_id LEFT JOIN n ON n.user_id = p.user_id
"""

CONNECTIONS_PAGES_SQL = f"""
WITH p AS ({_REQUESTED_USERS_SQL.format(pages="'connections'")}), n AS ({_NAMES_SQL}),
c AS ({CONNECTIONS_PAGE_SQL})
SELECT p.request_id, p.user_id, coalesce(n.name, 'user') AS display_name, c.rank, c.friend_id, c.friend_name,
       c.fof_names
FROM p JOIN c ON c.user_id = p.user_id LEFT JOIN n ON n.user_id = p.user_id
"""

ORACLE_SQL = {
    "stored_graph": HP.STORED_GRAPH_SQL,
    "neighbours": HP.NEIGHBOURS_SQL,
    "named_friends": NAMED_FRIENDS_SQL,
    "first_friends": FIRST_FRIENDS_SQL,
    "connections_page": CONNECTIONS_PAGE_SQL,
    "connections_full": CONNECTIONS_FULL_SQL,
    "user_display_name": USER_DISPLAY_NAME_SQL,
    "user_payments": USER_PAYMENTS_SQL,
    "recent_payments": RECENT_PAYMENTS_SQL,
    "payment_history": PAYMENT_HISTORY_SQL,
    "transactions_pages": TRANSACTIONS_PAGES_SQL,
    "connections_pages": CONNECTIONS_PAGES_SQL,
}

FULL_RECENT_PAYMENTS_SQL = f"SELECT * FROM ({_statement_rows_sql(HP.FULL_LEDGER_SQL)}) WHERE rank <= 20"

_REQUESTS_AT_SQL = """
SELECT request_id, requested_at AS as_of
FROM (SELECT DISTINCT ON (request_id) request_id, requested_at FROM lookup_requests WHERE page = '{page}')
"""

STATISTICS_PAGES_SQL = f"""
WITH v AS ({L.LIVE_VERDICTS_SQL}),
c AS (SELECT date_trunc('second', created_time) AS bucket, count(*) AS total,
             count(*) FILTER (WHERE verified) AS verified FROM v GROUP BY 1),
r AS ({_REQUESTS_AT_SQL.format(page='statistics')}),
b AS (SELECT r.request_id, date_trunc('second', r.as_of) - to_seconds(20 - i) AS bucket FROM r, range(0, 21) s(i))
SELECT b.request_id, b.bucket, epoch_ms(b.bucket) AS epoch_ms, coalesce(c.total, 0) AS total,
       coalesce(c.verified, 0) AS verified
FROM b LEFT JOIN c ON c.bucket = b.bucket
"""

FRAUD_PAGES_SQL = f"""
WITH v AS (SELECT * FROM ({L.LIVE_VERDICTS_SQL}) WHERE NOT verified),
r AS ({_REQUESTS_AT_SQL.format(page='potential_fraud')}),
w AS (SELECT r.request_id, v.from_id, v.to_id FROM r JOIN v
      ON v.created_time >= date_trunc('minute', r.as_of) - INTERVAL 5 MINUTE AND v.created_time <= r.as_of),
c AS (SELECT request_id, 'sender' AS role, from_id AS user_id, count(*) AS n FROM w GROUP BY 1, 3
      UNION ALL SELECT request_id, 'receiver' AS role, to_id AS user_id, count(*) AS n FROM w GROUP BY 1, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id, role ORDER BY n DESC, user_id) AS rank FROM c)
SELECT request_id, role, CAST(rank AS INTEGER) AS rank, user_id, n FROM k WHERE rank <= 20
"""
