"""Physical plan checks: no Python per row, no cartesian products, one JSON
parse per record, filters pushed to the scan, top-k limits before shuffles."""

from __future__ import annotations

import os
import re

import pytest
from paytrust.operators import verify as V
from paytrust.plans import history as HP
from paytrust.plans import live as LP
from paytrust.plans import views as VP
from paytrust.sources import payments as P
from paytrust.sources import tables as TB
from paytrust.sources.files import read_history_files

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [
    LP.verify_payments, LP.route_by_verdict, LP.throughput_series, LP.top_unverified_senders,
    HP.flag_history, HP.build_users, HP.ledger_insert_ignore, HP.history_then_live,
    VP.recent_payments, VP.connections_page, VP.transactions_pages, VP.fraud_pages, VP.statistics_pages,
])
def test_no_python_rows_or_cartesian_products(spark, tables, job):
    plan = plan_of(job(spark, tables))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_each_record_parsed_once(spark, tables):
    parsed = P.parse_history(P.history_lines(TB.payment_log(spark, tables)))
    plan = plan_of(parsed)
    assert plan.count("parseJson") == 1
    assert "StringStartsWith(source_file,2016)" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(VP.user_display_name(spark, tables))
    assert "ReadSchema: struct<request_id:bigint,page:string,user_ref:string>" in plan


@pytest.fixture
def verified(monkeypatch):
    """The payments that jobs hand to the verifier."""
    seen, verify = [], V.verify_payments

    def spy(payments, *args, **kwargs):
        seen.append(payments)
        return verify(payments, *args, **kwargs)

    monkeypatch.setattr(V, "verify_payments", spy)
    return seen


@pytest.fixture
def written(monkeypatch):
    """The columns of each table that history jobs write out between stages."""
    seen, write = [], HP.materialize
    monkeypatch.setattr(HP, "materialize", lambda df: seen.append(df.columns) or write(df))
    return seen


def test_only_used_columns_are_written(spark, tables, verified, written):
    LP.verify_payments(spark, tables)
    assert verified[0].columns == ["payment_id", "from_id", "to_id"]
    HP.build_edges(spark, tables)
    HP.build_users(spark, tables)
    assert written == []
    HP.flag_history(spark, tables)
    assert written == [["payment_id", "from_id", "to_id", "created_time"]]


@pytest.mark.parametrize("job", [LP.throughput_series, LP.unverified_by_sender, LP.top_unverified_receivers])
def test_only_payments_of_the_window_are_verified(spark, tables, verified, job):
    job(spark, tables)
    assert 0 < verified[0].count() < LP.live_payments(spark, tables).count()


@pytest.fixture
def threshold(spark):
    """Sets up to which size tables are broadcast, for one test."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def test_forwarded_records_are_not_broadcast(spark, tables, threshold):
    threshold(os.path.getsize(f"{tables}/live_feed.parquet") // 2)
    assert re.search(r"\w+Join", plan_of(LP.route_by_verdict(spark, tables))).group() == "SortMergeJoin"


def test_a_graph_counts_both_directions_of_the_stored_friendships(spark, tables, threshold):
    threshold(os.path.getsize(f"{tables}/friend_store.parquet") * 3 // 2)
    edges = LP.stored_edges(spark, tables)
    assert "BroadcastHashJoin" not in plan_of(edges.join(edges, ["src", "dst"]))


def test_numbered_lines_are_not_shuffled(spark, scratch, threshold):
    threshold(-1)
    path = f"{scratch}/day.json"
    with open(path, "w") as out:
        out.write("a\n\nb\n")
    lines = read_history_files(spark, path)
    assert "SortMergeJoin" not in plan_of(lines)
    assert sorted((r["line_no"], r["value"]) for r in lines.collect()) == [(1, "a"), (2, ""), (3, "b")]
