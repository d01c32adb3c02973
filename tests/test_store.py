"""History loads into the store: contents, reruns and split loads."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paytrust.plans import history as HP
from paytrust.plans.repair import repair
from paytrust.sources import payments as P
from paytrust.sources import tables as TB
from paytrust.sources.store import PaymentStore
from tests import model
from tests.test_against_model import LEDGER, bag, mbag


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


def counts(store):
    return store.ledger().count(), store.users().count(), store.friends().count()


def test_backfill_matches_model(spark, tables, scratch):
    store = PaymentStore(spark, os.path.join(scratch, "store"))
    HP.load_history(store, HP.history_lines(spark, tables))
    kept = model.kept_history(tables)
    assert bag(store.ledger(), LEDGER) == mbag(model.flag_repeats(kept), LEDGER)
    users = model.build_users(kept)
    assert bag(store.users()) == Counter(users.items())
    assert bag(store.friends()) == Counter(model.undirected((p["from_id"], p["to_id"]) for p in kept))
    day = spark.read.parquet(os.path.join(scratch, "store", "ledger")).select("day", "created_time")
    assert day.where(F.col("day") != F.to_date("created_time")).count() == 0


def test_incremental_load_and_rerun(spark, tables, scratch):
    store = PaymentStore(spark, os.path.join(scratch, "store"), seed_dir=tables)
    HP.load_history(store, HP.history_lines(spark, tables))
    kept = model.kept_history(tables)
    stored = model.rows(tables, "ledger_store")
    stored_ids = {r["payment_id"] for r in stored}
    added = [r for r in model.flag_repeats(kept, model.stored_graph(tables)) if r["payment_id"] not in stored_ids]
    assert bag(store.ledger(), LEDGER) == mbag(stored, LEDGER) + mbag(added, LEDGER)
    before = counts(store)
    HP.load_history(store, HP.history_lines(spark, tables))
    assert counts(store) == before


def test_two_loads_in_time_order_equal_one(spark, tables, scratch):
    lines = HP.history_lines(spark, tables)
    times = P.with_parsed_fields(lines, F.col("value")).select("source_file", "line_no", "created_time")
    cut = times.agg(F.percentile_approx("created_time", 0.5)).first()[0]
    tagged = lines.join(times, ["source_file", "line_no"]).withColumn(
        "early", F.coalesce(F.col("created_time") < F.lit(cut), F.lit(True))
    )
    both = PaymentStore(spark, os.path.join(scratch, "both"), seed_dir=tables)
    HP.load_history(both, lines)
    split = PaymentStore(spark, os.path.join(scratch, "split"), seed_dir=tables)
    HP.load_history(split, tagged.where("early").select(*TB.PAYMENT_LOG.fieldNames()))
    HP.load_history(split, tagged.where("not early").select(*TB.PAYMENT_LOG.fieldNames()))
    assert bag(split.ledger()) == bag(both.ledger())
    assert bag(split.users()) == bag(both.users())
    assert bag(split.friends()) == bag(both.friends())


def test_a_repaired_store_needs_no_repair(spark, tables, scratch):
    lines = TB.payment_log(spark, tables)
    stored, once, twice = (PaymentStore(spark, os.path.join(scratch, n), t) for n, t in (("a", tables), ("b", None), ("c", None)))
    changes = {(r["table_name"], r["change"]) for r in repair(stored, lines, once).collect()}
    assert {("ledger", "added"), ("ledger", "flag"), ("friends", "added"), ("users", "merged")} <= changes
    assert repair(once, lines, twice).count() == 0
    for table in ("ledger", "users", "friends"):
        assert bag(getattr(once, table)()) == bag(getattr(twice, table)())


def test_query_jobs_use_fresh_stores(spark, tables):
    kept = model.kept_history(tables)
    assert bag(HP.backfill_history(spark, tables), LEDGER) == mbag(model.flag_repeats(kept), LEDGER)
    incremental = HP.incremental_history_load(spark, tables)
    assert incremental.count() == incremental.select("payment_id").distinct().count()


@pytest.mark.parametrize("job, table", [(HP.new_users, "users"), (HP.new_edges, "friends"), (HP.ledger_insert_ignore, "ledger")])
def test_appending_jobs_append_once(spark, tables, scratch, job, table):
    root = os.path.join(scratch, "store")
    stored = getattr(PaymentStore(spark, root, tables), table)
    before = stored().count()
    added = job(spark, tables, root).count()
    assert added > 0 and stored().count() == before + added
    assert job(spark, tables, root).count() == 0
    assert stored().count() == before + added


def test_loads_into_a_lasting_store(spark, tables, scratch):
    root = os.path.join(scratch, "store")
    first = bag(HP.backfill_history(spark, tables, root))
    assert bag(HP.backfill_history(spark, tables, root)) == first
    loads = bag(spark.read.parquet(os.path.join(root, "loads")))
    lines, valid, kept, verified = HP.load_summary(spark, tables).first()
    assert loads == Counter([(lines, valid, kept, verified)])
