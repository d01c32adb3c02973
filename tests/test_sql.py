"""View jobs compared with the DuckDB SQL that states what they return."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from paytrust.plans import growth as GP
from paytrust.plans import history as HP
from paytrust.plans import live as LP
from paytrust.plans import repair as RP
from paytrust.plans import suspects as XP
from paytrust.plans import views as VP
from paytrust.streaming import jobs as SJ
from tests.test_against_model import bag, norm

TABLES = ["friend_store", "user_store", "ledger_store", "lookup_requests", "live_feed", "payment_log"]
JOBS = {
    "stored_graph": HP.stored_graph,
    "neighbours": HP.neighbours,
    "named_friends": VP.named_friends,
    "first_friends": VP.first_friends,
    "connections_page": VP.connections_page,
    "connections_full": VP.connections_full,
    "user_display_name": VP.user_display_name,
    "user_payments": VP.user_payments,
    "recent_payments": VP.recent_payments,
    "payment_history": VP.payment_history,
    "transactions_pages": VP.transactions_pages,
    "connections_pages": VP.connections_pages,
}


def duck(tables: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    return Counter(tuple(norm(v) for v in row) for row in cur.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    expected = duck(tables, VP.ORACLE_SQL[name])
    assert bag(JOBS[name](spark, tables)) == expected


LIVE_JOBS = {
    "parse_live": (LP.parse_live, LP.PARSE_LIVE_SQL),
    "verify_payments": (LP.verify_payments, LP.VERIFY_PAYMENTS_SQL),
    "per_second_counts": (LP.per_second_counts, LP.PER_SECOND_COUNTS_SQL),
    "unverified_payments": (LP.unverified_payments, LP.UNVERIFIED_PAYMENTS_SQL),
    "direct_connection": (LP.direct_connection, LP.DIRECT_CONNECTION_SQL),
    "mutual_friend": (LP.mutual_friend, LP.MUTUAL_FRIEND_SQL),
    "three_hop_connection": (LP.three_hop_connection, LP.THREE_HOP_CONNECTION_SQL),
    "both_have_friends": (LP.both_have_friends, LP.BOTH_HAVE_FRIENDS_SQL),
    "neighbour_overlap": (LP.neighbour_overlap, LP.NEIGHBOUR_OVERLAP_SQL),
    "throughput_ingest_time": (LP.throughput_ingest_time, LP.THROUGHPUT_INGEST_TIME_SQL),
    "throughput_series": (LP.throughput_series, LP.THROUGHPUT_SERIES_SQL),
    "unverified_by_sender": (LP.unverified_by_sender, LP.UNVERIFIED_BY_SENDER_SQL),
    "unverified_by_receiver": (LP.unverified_by_receiver, LP.UNVERIFIED_BY_RECEIVER_SQL),
    "top_unverified_senders": (LP.top_unverified_senders, LP.TOP_UNVERIFIED_SENDERS_SQL),
    "top_unverified_receivers": (LP.top_unverified_receivers, LP.TOP_UNVERIFIED_RECEIVERS_SQL),
    "route_by_verdict": (LP.route_by_verdict, LP.ROUTE_BY_VERDICT_SQL),
    "parse_parties": (LP.parse_parties, LP.PARSE_PARTIES_SQL),
    "rejected_feed_records": (LP.rejected_feed_records, LP.REJECTED_FEED_RECORDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LIVE_JOBS))
def test_live_job_equals_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    job, sql = LIVE_JOBS[name]
    assert bag(job(spark, tables)) == duck(tables, sql)


STREAM_JOBS = {
    "stream_verify": (SJ.stream_verify, SJ.STREAM_VERIFY_SQL),
    "stream_throughput": (SJ.stream_throughput, SJ.STREAM_THROUGHPUT_SQL),
    "metrics_sink": (SJ.metrics_sink, SJ.METRICS_SINK_SQL),
    "stream_sender_minutes": (SJ.stream_sender_minutes, SJ.STREAM_SENDER_MINUTES_SQL),
    "stream_receiver_minutes": (SJ.stream_receiver_minutes, SJ.STREAM_RECEIVER_MINUTES_SQL),
    "stream_suspects": (SJ.stream_suspects, SJ.STREAM_SUSPECTS_SQL),
    "stream_dedup": (SJ.stream_dedup, SJ.STREAM_DEDUP_SQL),
    "stream_routed_topics": (SJ.stream_routed_topics, LP.ROUTE_BY_VERDICT_SQL),
    "live_ledger_stream": (SJ.live_ledger_stream, SJ.LIVE_LEDGER_STREAM_SQL),
    "ledger_append_verified": (SJ.ledger_append_verified, SJ.LEDGER_APPEND_VERIFIED_SQL),
    "ledger_append_unverified": (SJ.ledger_append_unverified, SJ.LEDGER_APPEND_UNVERIFIED_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_job_equals_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    job, sql = STREAM_JOBS[name]
    assert bag(job(spark, tables)) == duck(tables, sql)


HISTORY_JOBS = {
    "parse_history": (HP.parse_history, HP.PARSE_HISTORY_SQL),
    "rejected_lines": (HP.rejected_lines, HP.REJECTED_LINES_SQL),
    "flag_history": (HP.flag_history, HP.FLAG_HISTORY_SQL),
    "build_edges": (HP.build_edges, HP.BUILD_EDGES_SQL),
    "build_users": (HP.build_users, HP.BUILD_USERS_SQL),
    "new_users": (HP.new_users, HP.NEW_USERS_SQL),
    "new_edges": (HP.new_edges, HP.NEW_EDGES_SQL),
    "backfill_history": (HP.backfill_history, HP.BACKFILL_HISTORY_SQL),
    "ledger_insert_ignore": (HP.ledger_insert_ignore, HP.LEDGER_INSERT_IGNORE_SQL),
    "incremental_history_load": (HP.incremental_history_load, HP.INCREMENTAL_HISTORY_LOAD_SQL),
    "load_summary": (HP.load_summary, HP.LOAD_SUMMARY_SQL),
    "history_then_live": (HP.history_then_live, HP.HISTORY_THEN_LIVE_SQL),
    "full_ledger": (HP.full_ledger, HP.FULL_LEDGER_SQL),
    "full_recent_payments": (VP.full_recent_payments, VP.FULL_RECENT_PAYMENTS_SQL),
    "statistics_pages": (VP.statistics_pages, VP.STATISTICS_PAGES_SQL),
    "fraud_pages": (VP.fraud_pages, VP.FRAUD_PAGES_SQL),
    "verdict_mix_per_day": (LP.verdict_mix_per_day, LP.VERDICT_MIX_PER_DAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(HISTORY_JOBS))
def test_history_job_equals_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    job, sql = HISTORY_JOBS[name]
    assert bag(job(spark, tables)) == duck(tables, sql)


CASE_JOBS = {
    "nightly_graph_growth": (GP.nightly_graph_growth, GP.NIGHTLY_GRAPH_GROWTH_SQL),
    "monthly_backtest": (GP.monthly_backtest, GP.MONTHLY_BACKTEST_SQL),
    "store_repair": (RP.store_repair, RP.STORE_REPAIR_SQL),
    "verdict_evidence": (XP.verdict_evidence, XP.VERDICT_EVIDENCE_SQL),
    "suspect_rings": (XP.suspect_rings, XP.SUSPECT_RINGS_SQL),
    "suspect_connections": (XP.suspect_connections, XP.SUSPECT_CONNECTIONS_SQL),
    "live_flow_audit": (SJ.live_flow_audit, SJ.LIVE_FLOW_AUDIT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASE_JOBS))
def test_case_job_equals_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    job, sql = CASE_JOBS[name]
    assert bag(job(spark, tables)) == duck(tables, sql)
