"""Run one job over a folder of tables and write its result as Parquet.

    python -m paytrust verify_payments --tables /data/tables --out /data/out/verdicts

``--master`` picks the Spark master (default: the session's own setting).
"""

from __future__ import annotations

import argparse
from inspect import signature

from paytrust.plans import growth, history, live, repair, suspects, views
from paytrust.session import builder
from paytrust.streaming import jobs as streams

JOBS = {
    "verify_payments": live.verify_payments,
    "direct_connection": live.direct_connection,
    "mutual_friend": live.mutual_friend,
    "unverified_payments": live.unverified_payments,
    "route_by_verdict": live.route_by_verdict,
    "per_second_counts": live.per_second_counts,
    "throughput_series": live.throughput_series,
    "top_unverified_senders": live.top_unverified_senders,
    "top_unverified_receivers": live.top_unverified_receivers,
    "verdict_mix_per_day": live.verdict_mix_per_day,
    "rejected_feed_records": live.rejected_feed_records,
    "parse_history": history.parse_history,
    "rejected_lines": history.rejected_lines,
    "history_quarantine_summary": history.history_quarantine_summary,
    "flag_history": history.flag_history,
    "build_users": history.build_users,
    "build_edges": history.build_edges,
    "backfill_history": history.backfill_history,
    "incremental_history_load": history.incremental_history_load,
    "history_then_live": history.history_then_live,
    "full_ledger": history.full_ledger,
    "nightly_graph_growth": growth.nightly_graph_growth,
    "monthly_backtest": growth.monthly_backtest,
    "store_repair": repair.store_repair,
    "suspect_rings": suspects.suspect_rings,
    "suspect_connections": suspects.suspect_connections,
    "verdict_evidence": suspects.verdict_evidence,
    "recent_payments": views.recent_payments,
    "payment_history": views.payment_history,
    "connections_page": views.connections_page,
    "transactions_pages": views.transactions_pages,
    "connections_pages": views.connections_pages,
    "statistics_pages": views.statistics_pages,
    "fraud_pages": views.fraud_pages,
    "stream_verify": streams.stream_verify,
    "stream_routed_topics": streams.stream_routed_topics,
    "live_ledger_stream": streams.live_ledger_stream,
    "metrics_sink": streams.metrics_sink,
    "live_flow_audit": streams.live_flow_audit,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="paytrust", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", required=True, help="new folder to write the result to")
    parser.add_argument("--store", default=None, help="folder that loads and streams keep between runs")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.store and "store_dir" not in signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} keeps nothing between runs, so it takes no --store")
    kept = {"store_dir": args.store} if args.store else {}
    spark = builder(args.master).getOrCreate()
    JOBS[args.job](spark, args.tables, **kept).write.parquet(args.out)


if __name__ == "__main__":
    main()
