"""Streaming jobs over the live topic table, each run to completion.

Every job reads ``live_feed`` as a stream through one ``LiveFlow``, with the
stored friendships as the fixed graph, then returns the compacted result.
The flow lives in a fresh folder under the shared folder, or in the
``store_dir`` of earlier runs, where only new records are processed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytrust.operators import graph as G
from paytrust.operators import metrics as M
from paytrust.plans import live as LP
from paytrust.session import new_workspace
from paytrust.sources import tables as TB
from paytrust.streaming.flow import LiveFlow, feed_files

VERDICT_COLUMNS = ["payment_id", "from_id", "to_id", "hops", "verified"]


def feed_pattern(tables_dir: str) -> str:
    """A glob naming exactly the live topic table: a file stream source
    needs a folder or a pattern, and the table may be a single file."""
    path = TB.table_path(tables_dir, "live_feed")
    return f"{path[:-1]}[{path[-1]}]"


def follow_live_flow(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                     outputs: Collection[str] = LiveFlow.EVERYTHING,
                     interval: str | None = None) -> tuple[LiveFlow, StreamingQuery]:
    """Start the live flow and keep it running: new records are taken in until
    the returned query is stopped, and the flow's tables are current after each batch."""
    flow = live_flow(spark, tables_dir, store_dir, outputs)
    return flow, flow.start(feed_files(spark, feed_pattern(tables_dir)), interval)


def run_live_flow(spark: SparkSession, tables_dir: str, outputs: Collection[str],
                  store_dir: str | None = None) -> LiveFlow:
    """Run the live topic through a flow until all that has arrived is done.

    A new flow writes only the tables ``outputs``.  With ``store_dir`` the
    flow in that folder goes on where it stopped; it keeps all tables, so
    that every job can use it.
    """
    flow = live_flow(spark, tables_dir, store_dir, outputs)
    flow.run(feed_files(spark, feed_pattern(tables_dir)))
    return flow


def live_flow(spark: SparkSession, tables_dir: str, store_dir: str | None, outputs: Collection[str]) -> LiveFlow:
    """The flow in ``store_dir``, or a new one, over the stored friendships and ledger."""
    return LiveFlow(
        spark,
        store_dir or new_workspace(spark, "live"),
        G.stored_graph(TB.friend_store(spark, tables_dir)),
        TB.ledger_store(spark, tables_dir),
        outputs=LiveFlow.EVERYTHING if store_dir else outputs,
    )


def live_flow_audit(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """What has become of every record of the live topic, by minute of arrival.

    A record is rejected, of a business, a repeated delivery, of a payment
    that is already stored, or else verified or unverified.  The flow keeps
    running while it catches up, and is stopped when it has.
    """
    flow, query = follow_live_flow(spark, tables_dir, store_dir, ["audit"])
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return flow.audit()


def stream_verify(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Verdict of every live payment, computed as records arrive."""
    return run_live_flow(spark, tables_dir, ["verdicts"], store_dir).verdicts().select(*VERDICT_COLUMNS)


def stream_dedup(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """First delivery and number of deliveries of every live payment."""
    return run_live_flow(spark, tables_dir, ["deliveries"], store_dir).deliveries()


def stream_routed_topics(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each valid live record, bytes unchanged, with the topic 'True' or
    'False' that the live flow sends it to."""
    return run_live_flow(spark, tables_dir, ["routed"], store_dir).routed()


def live_ledger_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ledger rows the live flow appends: new payments with their verdicts."""
    return run_live_flow(spark, tables_dir, ["ledger"], store_dir).ledger()


def ledger_append_verified(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Live ledger rows of verified payments."""
    return live_ledger_stream(spark, tables_dir, store_dir).where(F.col("verified"))


def ledger_append_unverified(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Live ledger rows of unverified payments, for review."""
    return live_ledger_stream(spark, tables_dir, store_dir).where(~F.col("verified"))


def metrics_sink(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per-minute counts of unverified payers and payees (the per-second
    table is written alongside)."""
    return run_live_flow(spark, tables_dir, ["per_second", "per_minute"], store_dir).minute_counts()


def stream_throughput(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """One-second tumbling windows of all and verified live payments."""
    counts = run_live_flow(spark, tables_dir, ["per_second"], store_dir).second_counts()
    return counts.select(
        F.col("bucket").alias("window_start"),
        (F.col("bucket") + F.expr("INTERVAL 1 SECOND")).alias("window_end"),
        "total", "verified",
    )


def _role_minutes(spark: SparkSession, tables_dir: str, role: str, store_dir: str | None) -> DataFrame:
    counts = run_live_flow(spark, tables_dir, ["per_minute"], store_dir).minute_counts()
    return counts.where(F.col("role") == role).select("minute", "user_id", "n")


def stream_sender_minutes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """One-minute tumbling counts of unverified live payments per payer."""
    return _role_minutes(spark, tables_dir, M.ROLE_SENDER, store_dir)


def stream_receiver_minutes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """One-minute tumbling counts of unverified live payments per payee."""
    return _role_minutes(spark, tables_dir, M.ROLE_RECEIVER, store_dir)


def sliding_suspects(minute_counts: DataFrame, minutes: int = M.WINDOW_MINUTES, k: int = M.TOP_K) -> DataFrame:
    """Top ``k`` parties per role in each ``minutes``-long window sliding by one minute.

    Each per-minute count is added to the ``minutes`` windows holding it.
    """
    starts = F.sequence(
        F.col("minute") - F.expr(f"INTERVAL {minutes - 1} MINUTES"), F.col("minute"), F.expr("INTERVAL 1 MINUTE")
    )
    windows = (
        minute_counts.select(F.explode(starts).alias("window_start"), "role", "user_id", "n")
        .groupBy("window_start", "role", "user_id")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    top = M.top_parties(windows, ["window_start", "role"], k)
    return top.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        "role", F.col("rank").cast("int").alias("rank"), "user_id", "n",
    )


def stream_suspects(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sliding six-minute windows with their top senders and receivers."""
    return sliding_suspects(run_live_flow(spark, tables_dir, ["per_minute"], store_dir).minute_counts())


def throughput_now(flow: LiveFlow, seconds: int = M.SERIES_SECONDS) -> DataFrame:
    """All and verified payments in each of the last ``seconds`` seconds of arrival."""
    counts = flow.second_counts("arrivals_per_second")
    series = M.throughput_series(counts, M.latest_time(counts.where("total > 0"), "bucket"), seconds)
    return series.select("rank", "bucket", "epoch_ms", "total", "verified")


def suspects_now(flow: LiveFlow, minutes: int = M.WINDOW_MINUTES, k: int = M.TOP_K) -> DataFrame:
    """Top senders and receivers of unverified payments over the last ``minutes`` minutes of arrival."""
    latest = M.latest_time(flow.second_counts("arrivals_per_second").where("total > 0"), "bucket")
    counts = M.minute_buckets(latest, minutes).join(flow.minute_counts("arrivals_per_minute"), "minute")
    counts = counts.groupBy("role", "user_id").agg(F.sum("n").cast("bigint").alias("n")).where("n > 0")
    top = M.top_parties(counts, ["role"], k)
    return top.select("role", F.col("rank").cast("int").alias("rank"), "user_id", "n")


def live_throughput_monitor(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The last 21 seconds of arrival, up to the latest one.

    For a view that refreshes while records arrive, keep a flow running with
    ``follow_live_flow`` and read ``throughput_now`` of it.
    """
    return throughput_now(run_live_flow(spark, tables_dir, ["arrivals_per_second"], store_dir))


def live_suspects_monitor(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Top senders and receivers of unverified payments over the last six
    minutes of arrival, up to the latest one; ``suspects_now`` refreshes it."""
    return suspects_now(run_live_flow(spark, tables_dir, ["arrivals_per_second", "arrivals_per_minute"], store_dir))


# DuckDB SQL over the same tables, stating the final results of the streaming
# jobs, which equal those of the batch jobs over the whole topic.
STREAM_VERIFY_SQL = LP.VERIFY_PAYMENTS_SQL

STREAM_THROUGHPUT_SQL = f"""
SELECT bucket AS window_start, bucket + INTERVAL 1 SECOND AS window_end, total, verified
FROM ({LP.PER_SECOND_COUNTS_SQL})
"""

METRICS_SINK_SQL = f"""
WITH v AS ({LP.LIVE_VERDICTS_SQL})
SELECT date_trunc('minute', created_time) AS minute, 'sender' AS role, from_id AS user_id, count(*) AS n
FROM v WHERE NOT verified GROUP BY 1, 3
UNION ALL
SELECT date_trunc('minute', created_time) AS minute, 'receiver' AS role, to_id AS user_id, count(*) AS n
FROM v WHERE NOT verified GROUP BY 1, 3
"""

STREAM_SENDER_MINUTES_SQL = f"SELECT minute, user_id, n FROM ({METRICS_SINK_SQL}) WHERE role = 'sender'"

STREAM_RECEIVER_MINUTES_SQL = f"SELECT minute, user_id, n FROM ({METRICS_SINK_SQL}) WHERE role = 'receiver'"

STREAM_SUSPECTS_SQL = f"""
WITH m AS ({METRICS_SINK_SQL}),
w AS (SELECT minute - to_minutes(i) AS window_start, role, user_id, n FROM m, range(0, 6) r(i)),
s AS (SELECT window_start, role, user_id, CAST(sum(n) AS BIGINT) AS n FROM w GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY window_start, role ORDER BY n DESC, user_id) AS rank FROM s)
SELECT window_start, window_start + INTERVAL 6 MINUTE AS window_end, role, CAST(rank AS INTEGER) AS rank, user_id, n
FROM k WHERE rank <= 20
"""

STREAM_DEDUP_SQL = f"""
SELECT payment_id, feed_partition, feed_offset, ingest_time, deliveries FROM (
  SELECT payment_id, feed_partition, feed_offset, ingest_time,
         count(*) OVER (PARTITION BY payment_id) AS deliveries,
         row_number() OVER (PARTITION BY payment_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
  FROM ({LP.PARSE_LIVE_SQL})) WHERE rn = 1
"""

LIVE_LEDGER_STREAM_SQL = f"""
SELECT payment_id, from_id, from_username, to_id, to_username, created_time, message, amount, verified
FROM ({LP.LIVE_VERDICTS_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM ledger_store s WHERE s.payment_id = v.payment_id)
"""

LEDGER_APPEND_VERIFIED_SQL = f"SELECT * FROM ({LIVE_LEDGER_STREAM_SQL}) WHERE verified"

LEDGER_APPEND_UNVERIFIED_SQL = f"SELECT * FROM ({LIVE_LEDGER_STREAM_SQL}) WHERE NOT verified"

LIVE_FLOW_AUDIT_SQL = f"""
WITH valid AS ({LP.PARSE_LIVE_SQL}),
first AS (SELECT feed_partition, feed_offset FROM ({STREAM_DEDUP_SQL})),
decided AS (SELECT payment_id, verified FROM ({LP.VERIFY_PAYMENTS_SQL})),
fate AS (
  SELECT f.ingest_time, CASE
    WHEN r.feed_offset IS NOT NULL THEN 'rejected'
    WHEN v.payment_id IS NULL THEN 'business'
    WHEN d.feed_offset IS NULL THEN 'redelivered'
    WHEN v.payment_id IN (SELECT payment_id FROM ledger_store) THEN 'already stored'
    WHEN c.verified THEN 'verified' ELSE 'unverified' END AS outcome
  FROM live_feed f
  LEFT JOIN ({LP.REJECTED_FEED_RECORDS_SQL}) r USING (feed_partition, feed_offset)
  LEFT JOIN valid v USING (feed_partition, feed_offset)
  LEFT JOIN first d USING (feed_partition, feed_offset)
  LEFT JOIN decided c ON c.payment_id = v.payment_id)
SELECT date_trunc('minute', ingest_time) AS minute, outcome, count(*) AS n FROM fate GROUP BY 1, 2
"""
