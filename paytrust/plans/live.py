"""Batch jobs over the live topic: parsing, verification and live metrics.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the tables as
``<name>.parquet``.  Jobs that verify write their payments' ids and the graph
to the checkpoint folder when called; the rest runs when the result is read.

Live payments are the valid, non-business records of the topic, one per
payment_id (its first delivery); the graph is the stored friendships read
as undirected and is not changed by live payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrust.functions import columns as C
from paytrust.operators import graph as G
from paytrust.operators import history as H
from paytrust.operators import metrics as M
from paytrust.operators import verify as V
from paytrust.session import materialize
from paytrust.sources import payments as P
from paytrust.sources import tables as TB

PARTIES = ["payment_id", "from_id", "to_id"]
TIMED = [*PARTIES, "created_time"]
VERDICT_COLUMNS = [*PARTIES, "hops", "verified"]
DETAIL_COLUMNS = ["payment_id", "from_id", "from_username", "to_id", "to_username", "created_time", "message", "amount"]


# --- building blocks -----------------------------------------------------

def live_payments(spark: SparkSession, tables_dir: str, columns: Sequence[str] = PARTIES) -> DataFrame:
    """``columns`` of each live payment, taken from its first delivery.

    Checkpointed, because verification reads the payments twice (for the
    distinct pairs and to attach the verdicts) and parsing is costly; so name
    only the columns that are used.
    """
    return materialize(H.first_deliveries(P.parse_live(TB.live_feed(spark, tables_dir))).select(*columns))


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored friendships as a clean, symmetric edge table, checkpointed
    once because every verification stage reads it."""
    return materialize(G.stored_graph(TB.friend_store(spark, tables_dir)))


def live_verdicts(spark: SparkSession, tables_dir: str, max_hops: int = V.MAX_HOPS,
                  edges: DataFrame | None = None, columns: Sequence[str] = PARTIES) -> DataFrame:
    """``columns`` of the live payments with ``hops`` and ``verified`` against
    ``edges`` (default: the stored graph)."""
    if edges is None:
        edges = stored_edges(spark, tables_dir)
    return V.verify_payments(live_payments(spark, tables_dir, columns), edges, max_hops)


# --- parsing and quarantine ---------------------------------------------

def parse_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid live record as a flat payment, message as sent."""
    return P.parse_live(TB.live_feed(spark, tables_dir))


def parse_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer and payee ids of every record that carries them."""
    return P.parse_parties(TB.live_feed(spark, tables_dir))


def rejected_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live records that cannot be parsed into a payment."""
    return P.rejected_feed_records(TB.live_feed(spark, tables_dir))


# --- verification --------------------------------------------------------

def verify_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every live payment: a walk of 1 to 3 friendships joins its users."""
    return live_verdicts(spark, tables_dir).select(*VERDICT_COLUMNS)


def direct_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each live payment go between users who are already friends?"""
    return live_verdicts(spark, tables_dir, max_hops=1).select("payment_id", F.col("verified").alias("direct"))


def mutual_friend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts with walks of at most two friendships."""
    return live_verdicts(spark, tables_dir, max_hops=2).select("payment_id", "hops", "verified")


def three_hop_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live payments that only a walk of three friendships verifies."""
    return live_verdicts(spark, tables_dir).where(F.col("hops") == 3).select("payment_id", "from_id", "to_id")


def both_have_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early reject: whether payer and payee have any friend at all."""
    return V.friend_flags(live_payments(spark, tables_dir), stored_edges(spark, tables_dir)).select(
        "payment_id", "from_has_friends", "to_has_friends"
    )


def neighbour_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of common friends of each distinct live (payer, payee) pair."""
    pairs = live_payments(spark, tables_dir).select(F.col("from_id").alias("u"), F.col("to_id").alias("v"))
    return V.common_friend_counts(pairs, stored_edges(spark, tables_dir)).select(
        F.col("u").alias("from_id"), F.col("v").alias("to_id"), "common"
    )


def unverified_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review queue: live payments the verifier could not verify."""
    verdicts = live_verdicts(spark, tables_dir, columns=DETAIL_COLUMNS)
    return verdicts.where(~F.col("verified")).select(*DETAIL_COLUMNS)


def route_by_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid live record, bytes unchanged, with topic 'True' or 'False'.

    Redeliveries are forwarded too, with their payment's verdict.
    """
    records = materialize(P.parse_live_with_value(TB.live_feed(spark, tables_dir)).select(
        "feed_partition", "feed_offset", "ingest_time", *PARTIES, "value"
    ))
    payments = H.first_deliveries(records.drop("value"))
    verdicts = V.verify_payments(payments, stored_edges(spark, tables_dir)).select("payment_id", "verified")
    return records.join(verdicts, "payment_id").select(
        "feed_partition", "feed_offset", C.verdict_topic(F.col("verified")).alias("topic"), "value"
    )


def verdict_mix_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live payments per UTC day of payment time by how they were decided:
    a direct friendship, a mutual friend, a three-friendship walk, or none."""
    verdicts = live_verdicts(spark, tables_dir, columns=TIMED)
    return verdicts.groupBy(C.epoch_day(F.col("created_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("hops") == 1).alias("direct"),
        F.count_if(F.col("hops") == 2).alias("mutual"),
        F.count_if(F.col("hops") == 3).alias("three_hop"),
        F.count_if(~F.col("verified")).alias("unverified"),
    )


# --- metrics -------------------------------------------------------------

def per_second_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All and verified live payments per second of payment time."""
    return M.per_second_counts(live_verdicts(spark, tables_dir, columns=TIMED))


def throughput_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All and verified live payments per second of first arrival on the topic."""
    verdicts = live_verdicts(spark, tables_dir, columns=[*PARTIES, "ingest_time"])
    return M.per_second_counts(verdicts, time_col="ingest_time")


def throughput_chart(verdicts: DataFrame, seconds: int = M.SERIES_SECONDS, as_of: DataFrame | None = None) -> DataFrame:
    """``seconds`` one-second points of all and verified payments, ending at
    ``as_of`` (default: the latest of ``verdicts``); rank 1 is the oldest."""
    if as_of is None:
        as_of = M.latest_time(verdicts)
    series = M.throughput_series(M.per_second_counts(verdicts), as_of, seconds)
    return series.select("rank", "bucket", "epoch_ms", "total", "verified")


def unverified_by_role(verdicts: DataFrame, minutes: int = M.WINDOW_MINUTES, as_of: DataFrame | None = None) -> DataFrame:
    """``(role, user_id, n)``: unverified payments per party over the last
    ``minutes`` minute buckets up to ``as_of`` (default: the latest of
    ``verdicts``)."""
    as_of = (M.latest_time(verdicts) if as_of is None else as_of).withColumn("_window", F.lit(1))
    unverified = verdicts.where(~F.col("verified"))
    return M.party_counts_until(unverified, as_of, ["_window"], minutes).drop("_window")


def top_suspects(verdicts: DataFrame, minutes: int = M.WINDOW_MINUTES, k: int = M.TOP_K) -> DataFrame:
    """``(role, rank, user_id, n)``: the top ``k`` senders and receivers of
    unverified payments over the last ``minutes`` minute buckets."""
    top = M.top_parties(unverified_by_role(verdicts, minutes), ["role"], k)
    return top.select("role", F.col("rank").cast("int").alias("rank"), "user_id", "n")


def throughput_series(spark: SparkSession, tables_dir: str, seconds: int = M.SERIES_SECONDS) -> DataFrame:
    """The throughput chart: 21 one-second points up to the latest live payment.

    Only the payments of those seconds are verified.
    """
    payments = live_payments(spark, tables_dir, TIMED)
    as_of = M.latest_time(payments)
    shown = M.within_seconds(payments, as_of, seconds)
    return throughput_chart(V.verify_payments(shown, stored_edges(spark, tables_dir)), seconds, as_of)


def _unverified_by_role(spark: SparkSession, tables_dir: str, minutes: int) -> DataFrame:
    payments = live_payments(spark, tables_dir, TIMED)
    as_of = M.latest_time(payments)
    recent = M.within_minutes(payments, as_of, minutes)
    return unverified_by_role(V.verify_payments(recent, stored_edges(spark, tables_dir)), minutes, as_of)


def unverified_by_sender(spark: SparkSession, tables_dir: str, minutes: int = M.WINDOW_MINUTES) -> DataFrame:
    """Unverified live payments per payer over the last six minute buckets."""
    counts = _unverified_by_role(spark, tables_dir, minutes)
    return counts.where(F.col("role") == M.ROLE_SENDER).select("user_id", "n")


def unverified_by_receiver(spark: SparkSession, tables_dir: str, minutes: int = M.WINDOW_MINUTES) -> DataFrame:
    """Unverified live payments per payee over the last six minute buckets."""
    counts = _unverified_by_role(spark, tables_dir, minutes)
    return counts.where(F.col("role") == M.ROLE_RECEIVER).select("user_id", "n")


def top_unverified_senders(spark: SparkSession, tables_dir: str, k: int = M.TOP_K) -> DataFrame:
    """The payers with the most unverified payments in the window."""
    top = M.top_parties(unverified_by_sender(spark, tables_dir), [], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "user_id", "n")


def top_unverified_receivers(spark: SparkSession, tables_dir: str, k: int = M.TOP_K) -> DataFrame:
    """The payees with the most unverified payments in the window."""
    top = M.top_parties(unverified_by_receiver(spark, tables_dir), [], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "user_id", "n")


# DuckDB SQL over the same tables, stating what the live jobs return.
_ID_SQL = """CASE
      WHEN json_type(t, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '{path}') AS BIGINT)
      WHEN json_type(t, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '{path}'), '[0-9]+')
      THEN TRY_CAST(json_extract_string(t, '{path}') AS BIGINT) END"""

_TRUE_SQL = "(json_type(t, '{path}') = 'BOOLEAN' AND json_extract_string(t, '{path}') = 'true')"

def record_fields_sql(source: str, keys: str) -> str:
    """DuckDB SQL extracting the payment fields and validity flags of the
    records ``t`` of ``source``, keeping the columns ``keys``."""
    return f"""
WITH r AS ({source}),
o AS (SELECT * FROM r WHERE json_valid(t) AND json_type(t) = 'OBJECT')
SELECT {keys}, t,
       {_ID_SQL.format(path='$.payment_id')} AS payment_id,
       {_ID_SQL.format(path='$.actor.id')} AS from_id,
       {_ID_SQL.format(path='$.transactions[0].target.id')} AS to_id,
       CASE WHEN json_type(t, '$.created_time') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(t, '$.created_time'),
                                       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
            THEN try_strptime(json_extract_string(t, '$.created_time'), '%Y-%m-%dT%H:%M:%SZ') END AS ct,
       json_exists(t, '$.message') AND json_exists(t, '$.actor.username') AND json_exists(t, '$.actor.picture')
         AND json_exists(t, '$.actor.is_business') AND json_exists(t, '$.transactions[0].target.username')
         AND json_exists(t, '$.transactions[0].target.picture')
         AND json_exists(t, '$.transactions[0].target.is_business') AS keys_ok,
       json_exists(t, '$.actor.is_business') AND json_exists(t, '$.transactions[0].target.is_business') AS flags_ok,
       {_TRUE_SQL.format(path='$.actor.is_business')}
         OR {_TRUE_SQL.format(path='$.transactions[0].target.is_business')} AS business
FROM o
"""


_FEED_FIELDS_SQL = record_fields_sql(
    "SELECT feed_partition, feed_offset, ingest_time, try(decode(value)) AS t FROM live_feed",
    "feed_partition, feed_offset, ingest_time",
)

VALID_RECORD_SQL = "payment_id IS NOT NULL AND from_id IS NOT NULL AND to_id IS NOT NULL AND ct IS NOT NULL AND keys_ok"

PARSE_LIVE_SQL = f"""
SELECT feed_partition, feed_offset, ingest_time, payment_id,
       from_id, json_extract_string(t, '$.actor.username') AS from_username,
       json_extract_string(t, '$.actor.picture') AS from_picture,
       to_id, json_extract_string(t, '$.transactions[0].target.username') AS to_username,
       json_extract_string(t, '$.transactions[0].target.picture') AS to_picture,
       ct AT TIME ZONE 'UTC' AS created_time,
       json_extract_string(t, '$.message') AS message,
       CAST(5 + (((payment_id % 71) + 71) % 71) * 37 % 71 AS INTEGER) AS amount
FROM ({_FEED_FIELDS_SQL})
WHERE {VALID_RECORD_SQL} AND NOT business
"""

PARSE_PARTIES_SQL = f"""
SELECT feed_partition, feed_offset, from_id, to_id FROM ({_FEED_FIELDS_SQL})
WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND flags_ok AND NOT business
"""

REJECTED_FEED_RECORDS_SQL = f"""
SELECT feed_partition, feed_offset, value FROM live_feed
WHERE (feed_partition, feed_offset) NOT IN (
  SELECT (feed_partition, feed_offset) FROM ({_FEED_FIELDS_SQL}) WHERE {VALID_RECORD_SQL})
"""

LIVE_PAYMENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
  FROM ({PARSE_LIVE_SQL})) WHERE rn = 1
"""

def live_verdicts_sql(graph_sql: str) -> str:
    """DuckDB SQL of the live payments with hops and verdicts against the
    symmetric edge table ``graph_sql`` (columns src, dst)."""
    return f"""
WITH p AS ({LIVE_PAYMENTS_SQL}),
g AS ({graph_sql}),
q AS (SELECT DISTINCT from_id AS u, to_id AS v FROM p),
h AS (
  SELECT u, v, CASE
    WHEN EXISTS (SELECT 1 FROM g WHERE g.src = q.u AND g.dst = q.v) THEN 1
    WHEN EXISTS (SELECT 1 FROM g x JOIN g y ON y.src = x.dst WHERE x.src = q.u AND y.dst = q.v) THEN 2
    WHEN EXISTS (SELECT 1 FROM g x JOIN g y ON y.src = x.dst JOIN g z ON z.src = y.dst
                 WHERE x.src = q.u AND z.dst = q.v) THEN 3 END AS hops
  FROM q)
SELECT p.*, CAST(h.hops AS INTEGER) AS hops, h.hops IS NOT NULL AS verified
FROM p JOIN h ON h.u = p.from_id AND h.v = p.to_id
"""


STORED_EDGES_SQL = "SELECT id1 AS src, id2 AS dst FROM friend_store UNION SELECT id2, id1 FROM friend_store"

LIVE_VERDICTS_SQL = live_verdicts_sql(STORED_EDGES_SQL)

VERIFY_PAYMENTS_SQL = f"SELECT payment_id, from_id, to_id, hops, verified FROM ({LIVE_VERDICTS_SQL})"

PER_SECOND_COUNTS_SQL = f"""
SELECT date_trunc('second', created_time) AS bucket, count(*) AS total, count(*) FILTER (WHERE verified) AS verified
FROM ({LIVE_VERDICTS_SQL}) GROUP BY 1
"""

UNVERIFIED_PAYMENTS_SQL = f"""
SELECT payment_id, from_id, from_username, to_id, to_username, created_time, message, amount
FROM ({LIVE_VERDICTS_SQL}) WHERE NOT verified
"""

_GRAPH_SQL = STORED_EDGES_SQL

DIRECT_CONNECTION_SQL = f"""
WITH p AS ({LIVE_PAYMENTS_SQL}), g AS ({_GRAPH_SQL})
SELECT payment_id, EXISTS (SELECT 1 FROM g WHERE g.src = p.from_id AND g.dst = p.to_id) AS direct FROM p
"""

MUTUAL_FRIEND_SQL = f"""
SELECT payment_id, CASE WHEN hops <= 2 THEN hops END AS hops, coalesce(hops <= 2, false) AS verified
FROM ({LIVE_VERDICTS_SQL})
"""

THREE_HOP_CONNECTION_SQL = f"SELECT payment_id, from_id, to_id FROM ({LIVE_VERDICTS_SQL}) WHERE hops = 3"

BOTH_HAVE_FRIENDS_SQL = f"""
WITH p AS ({LIVE_PAYMENTS_SQL}), g AS ({_GRAPH_SQL})
SELECT payment_id, EXISTS (SELECT 1 FROM g WHERE g.src = p.from_id) AS from_has_friends,
       EXISTS (SELECT 1 FROM g WHERE g.src = p.to_id) AS to_has_friends
FROM p
"""

NEIGHBOUR_OVERLAP_SQL = f"""
WITH p AS ({LIVE_PAYMENTS_SQL}), g AS ({_GRAPH_SQL}),
q AS (SELECT DISTINCT from_id, to_id FROM p)
SELECT from_id, to_id,
       (SELECT count(*) FROM g x JOIN g y ON x.dst = y.dst WHERE x.src = q.from_id AND y.src = q.to_id) AS common
FROM q
"""

THROUGHPUT_INGEST_TIME_SQL = f"""
SELECT date_trunc('second', ingest_time) AS bucket, count(*) AS total, count(*) FILTER (WHERE verified) AS verified
FROM ({LIVE_VERDICTS_SQL}) GROUP BY 1
"""

THROUGHPUT_SERIES_SQL = f"""
WITH v AS ({LIVE_VERDICTS_SQL}),
c AS (SELECT date_trunc('second', created_time) AS bucket, count(*) AS total,
             count(*) FILTER (WHERE verified) AS verified FROM v GROUP BY 1),
b AS (SELECT CAST(i + 1 AS INTEGER) AS rank,
             date_trunc('second', (SELECT max(created_time) FROM v)) - to_seconds(20 - i) AS bucket
      FROM range(0, 21) r(i))
SELECT b.rank, b.bucket, epoch_ms(b.bucket) AS epoch_ms, coalesce(c.total, 0) AS total,
       coalesce(c.verified, 0) AS verified
FROM b LEFT JOIN c ON c.bucket = b.bucket
"""

_WINDOW_SQL = f"""
WITH v AS ({LIVE_VERDICTS_SQL}), a AS (SELECT max(created_time) AS as_of FROM v)
SELECT v.* FROM v, a
WHERE NOT v.verified AND v.created_time >= date_trunc('minute', a.as_of) - INTERVAL 5 MINUTE
  AND v.created_time <= a.as_of
"""

UNVERIFIED_BY_SENDER_SQL = f"SELECT from_id AS user_id, count(*) AS n FROM ({_WINDOW_SQL}) GROUP BY 1"

UNVERIFIED_BY_RECEIVER_SQL = f"SELECT to_id AS user_id, count(*) AS n FROM ({_WINDOW_SQL}) GROUP BY 1"

TOP_UNVERIFIED_SENDERS_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
               FROM ({UNVERIFIED_BY_SENDER_SQL})) WHERE rank <= 20
"""

TOP_UNVERIFIED_RECEIVERS_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
               FROM ({UNVERIFIED_BY_RECEIVER_SQL})) WHERE rank <= 20
"""

ROUTE_BY_VERDICT_SQL = f"""
WITH v AS ({LIVE_VERDICTS_SQL}), d AS ({PARSE_LIVE_SQL})
SELECT d.feed_partition, d.feed_offset, CASE WHEN v.verified THEN 'True' ELSE 'False' END AS topic, f.value
FROM d JOIN v ON v.payment_id = d.payment_id
JOIN live_feed f ON f.feed_partition = d.feed_partition AND f.feed_offset = d.feed_offset
"""

VERDICT_MIX_PER_DAY_SQL = f"""
SELECT CAST(timezone('UTC', created_time) AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE hops = 1) AS direct, count(*) FILTER (WHERE hops = 2) AS mutual,
       count(*) FILTER (WHERE hops = 3) AS three_hop, count(*) FILTER (WHERE NOT verified) AS unverified
FROM ({LIVE_VERDICTS_SQL}) GROUP BY 1
"""
