"""The live flow on a stream: equal to the batch jobs, restartable, replayable."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paytrust.operators import graph as G
from paytrust.operators import metrics as M
from paytrust.plans import live as LP
from paytrust.sources import tables as TB
from paytrust.streaming import jobs as SJ
from paytrust.streaming.flow import LiveFlow, feed_files
from tests.test_against_model import bag
from tests.test_sql import duck


def split_feed(tables: str, out_dir: str, parts: int) -> list[str]:
    """Write the live topic table as ``parts`` files in arrival order."""
    t = pq.read_table(TB.table_path(tables, "live_feed")).sort_by(
        [("ingest_time", "ascending"), ("feed_partition", "ascending"), ("feed_offset", "ascending")]
    )
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def new_flow(spark, tables, root):
    return LiveFlow(spark, root, G.stored_graph(TB.friend_store(spark, tables)), TB.ledger_store(spark, tables))


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def expected(spark, tables):
    verdicts = LP.verify_payments(spark, tables)
    return {
        "verdicts": bag(verdicts),
        "routed": bag(LP.route_by_verdict(spark, tables)),
        "per_second": bag(LP.per_second_counts(spark, tables)),
    }


def check_flow(flow, spark, tables, expected):
    assert bag(flow.verdicts().select(*SJ.VERDICT_COLUMNS)) == expected["verdicts"]
    assert bag(flow.routed()) == expected["routed"]
    assert bag(flow.second_counts()) == expected["per_second"]
    stored = {r["payment_id"] for r in TB.ledger_store(spark, tables).select("payment_id").collect()}
    ledger = flow.ledger().collect()
    assert len(ledger) == len({r["payment_id"] for r in ledger})
    assert not stored & {r["payment_id"] for r in ledger}


def test_stream_in_batches_equals_batch(spark, tables, expected, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    split_feed(tables, feed_dir, 5)
    flow = new_flow(spark, tables, os.path.join(scratch, "flow"))
    flow.run(feed_files(spark, feed_dir, max_files_per_trigger=1))
    assert flow.table("verdicts").select("batch_id").distinct().count() == 5
    check_flow(flow, spark, tables, expected)
    deliveries = flow.deliveries()
    assert deliveries.count() == deliveries.select("payment_id").distinct().count()


def test_restart_from_checkpoint(spark, tables, expected, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_feed(tables, staged, 4)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    root = os.path.join(scratch, "flow")
    for path in paths[:2]:
        os.link(path, os.path.join(feed_dir, os.path.basename(path)))
    new_flow(spark, tables, root).run(feed_files(spark, feed_dir, max_files_per_trigger=1))
    for path in paths[2:]:
        os.link(path, os.path.join(feed_dir, os.path.basename(path)))
    flow = new_flow(spark, tables, root)
    flow.run(feed_files(spark, feed_dir, max_files_per_trigger=1))
    check_flow(flow, spark, tables, expected)


def test_first_delivery_in_a_later_batch(spark, tables, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    early, late = split_feed(tables, scratch, 2)
    flow = new_flow(spark, tables, os.path.join(scratch, "flow"))
    for path in (late, early):
        os.link(path, os.path.join(feed_dir, os.path.basename(path)))
        flow.run(feed_files(spark, feed_dir))
    counts = M.per_second_counts(flow.arrivals(), time_col="ingest_time")
    assert bag(counts) == bag(LP.throughput_ingest_time(spark, tables))


def test_flow_keeps_running_and_ignores_offsets_read_again(spark, tables, expected, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    early, late = split_feed(tables, scratch, 2)
    flow = new_flow(spark, tables, os.path.join(scratch, "flow"))
    # The later half comes first, so first deliveries change; then both halves are read again.
    os.link(late, os.path.join(feed_dir, "0.parquet"))
    query = flow.start(feed_files(spark, feed_dir, max_files_per_trigger=1))
    try:
        query.processAllAvailable()
        half = flow.audit().agg(F.sum("n")).first()[0]
        os.link(early, os.path.join(feed_dir, "1.parquet"))
        query.processAllAvailable()
        whole = bag(flow.audit())
        for i, path in enumerate((late, early)):
            os.link(path, os.path.join(feed_dir, f"again-{i}.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert half == pq.read_metadata(late).num_rows
    assert bag(flow.audit()) == whole == duck(tables, SJ.LIVE_FLOW_AUDIT_SQL)
    assert bag(flow.routed()) == expected["routed"]
    assert flow.deliveries().agg(F.sum("deliveries")).first()[0] == LP.parse_live(spark, tables).count()
    assert bag(flow.second_counts("arrivals_per_second").where("total != 0")) == bag(LP.throughput_ingest_time(spark, tables))
    assert SJ.throughput_now(flow).count() == 21 and SJ.suspects_now(flow).where("n <= 0").count() == 0


def test_second_run_in_the_same_folder(spark, tables, expected, scratch):
    first = bag(SJ.stream_verify(spark, tables, scratch))
    graph = sorted(os.listdir(os.path.join(scratch, "graph")))
    assert bag(SJ.stream_verify(spark, tables, scratch)) == first == expected["verdicts"]
    assert bag(SJ.stream_routed_topics(spark, tables, scratch)) == expected["routed"]
    assert sorted(os.listdir(os.path.join(scratch, "graph"))) == graph


def test_replayed_batch_changes_nothing(spark, tables, expected, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    split_feed(tables, feed_dir, 3)
    root = os.path.join(scratch, "flow")
    new_flow(spark, tables, root).run(feed_files(spark, feed_dir, max_files_per_trigger=1))
    # Forget that the last batch finished, as after a crash before its commit.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    flow = new_flow(spark, tables, root)
    flow.run(feed_files(spark, feed_dir, max_files_per_trigger=1))
    check_flow(flow, spark, tables, expected)


def test_stream_jobs_equal_batch_jobs(spark, tables):
    assert bag(SJ.stream_verify(spark, tables)) == bag(LP.verify_payments(spark, tables))
    throughput = SJ.stream_throughput(spark, tables)
    assert throughput.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 SECOND")).count() == 0
    assert bag(throughput, ["window_start", "total", "verified"]) == bag(LP.per_second_counts(spark, tables))
    ledger = SJ.live_ledger_stream(spark, tables)
    unverified = bag(LP.unverified_payments(spark, tables))
    stored = TB.ledger_store(spark, tables).select("payment_id")
    expected_unverified = bag(
        LP.unverified_payments(spark, tables).join(stored, "payment_id", "left_anti")
    )
    assert bag(ledger.where(~F.col("verified")).drop("verified")) == expected_unverified
    assert sum(expected_unverified.values()) <= sum(unverified.values())


def test_stream_on_odd_tables(spark, data_root):
    from collections import Counter, defaultdict

    from tests import model
    from tests.test_against_model import norm

    tables = f"{data_root}/odd"
    assert bag(SJ.stream_verify(spark, tables)) == bag(LP.verify_payments(spark, tables))
    parsed, _, _ = model.live(tables)
    by_id = defaultdict(list)
    for r in parsed:
        by_id[r["payment_id"]].append(r)
    expected = Counter()
    for pid, items in by_id.items():
        first = min(items, key=lambda r: (r["ingest_time"], r["feed_partition"], r["feed_offset"]))
        expected[(pid, first["feed_partition"], first["feed_offset"], norm(first["ingest_time"]), len(items))] += 1
    assert bag(SJ.stream_dedup(spark, tables)) == expected
