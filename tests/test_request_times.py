"""Statistics and suspect pages requested while payments arrive."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paytrust.operators import verify as V
from paytrust.plans import views as VP
from tests import model
from tests.test_against_model import bag
from tests.test_sql import TABLES, duck


@pytest.fixture
def tables(data_root, scratch):
    """The tables with page requests made up for this test: some before, at and after the latest payments."""
    source = f"{data_root}/sf0.01"
    for name in TABLES:
        if name != "lookup_requests":
            os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    times = sorted(p["created_time"] for p in model.live_payments(source))
    asked = [t + timedelta(seconds=s) for t in (times[-1], times[len(times) // 2]) for s in (-30, 0, 0.25, 0.75, 200)]
    pages = [(t, page) for t in asked for page in ("statistics", "potential_fraud")]
    pq.write_table(pa.table({
        "request_id": pa.array(range(len(pages)), pa.int64()),
        "requested_at": pa.array([t for t, _ in pages], pa.timestamp("us", "UTC")),
        "page": [page for _, page in pages],
        "user_ref": pa.nulls(len(pages), pa.string()),
        "session_id": pa.nulls(len(pages), pa.string()),
    }), f"{scratch}/lookup_requests.parquet")
    return scratch


@pytest.mark.parametrize("job, sql", [
    (VP.statistics_pages, VP.STATISTICS_PAGES_SQL), (VP.fraud_pages, VP.FRAUD_PAGES_SQL),
])
def test_pages_verify_only_the_payments_they_count(spark, tables, monkeypatch, job, sql):
    seen, verify = [], V.verify_payments
    monkeypatch.setattr(V, "verify_payments", lambda payments, edges: seen.append(payments) or verify(payments, edges))
    rows = bag(job(spark, tables))
    assert rows == duck(tables, sql)
    assert 0 < seen[0].count() < len(model.live_payments(tables))
