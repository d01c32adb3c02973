"""Small hand-built cases: parser rules, each hop count, windows and hubs.

All users, payments and messages here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrust.operators import graph as G
from paytrust.operators import history as H
from paytrust.operators import metrics as M
from paytrust.operators import verify as V
from paytrust.sources import payments as P
from paytrust.sources import tables as TB
from tests import model

UTC = timezone.utc


def party(uid, business=False, **extra):
    p = {"id": str(uid), "username": f"user{uid}", "picture": f"p{uid}", "is_business": business}
    p.update(extra)
    return p


def record(pid, src, dst, when, message="lunch", src_business=False, dst_business=False):
    return {
        "payment_id": pid, "created_time": when, "message": message,
        "actor": party(src, src_business),
        "transactions": [{"target": party(dst, dst_business)}],
    }


def lines_df(spark, texts, folder="2016_01"):
    rows = [(f"{folder}/payments_{i:03d}.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TB.PAYMENT_LOG)


# Made-up history: 1-2-3-4-5, 6-7, a self-loop at 8, 0-4, a business payee 9
# and a repeated payment id.
HISTORY = [
    record(101, 1, 2, "2017-01-01T00:00:00Z"),
    record(102, 2, 3, "2017-01-01T00:00:01Z"),
    record(103, 3, 4, "2017-01-01T00:00:02Z"),
    record(104, 4, 5, "2017-01-01T00:00:03Z"),
    record(105, 2, 1, "2017-01-01T00:00:04Z"),
    record(106, 6, 7, "2017-01-01T00:00:05Z"),
    record(107, 8, 8, "2017-01-01T00:00:06Z"),
    record(108, 0, 4, "2017-01-01T00:00:07Z"),
    record(109, 1, 9, "2017-01-01T00:00:08Z", dst_business=True),
    record(106, 6, 7, "2017-01-01T00:00:09Z"),
]

# Made-up live payments with the expected number of hops.
LIVE = [
    (201, 1, 5, "2017-01-02T12:00:59Z", None),
    (202, 1, 6, "2017-01-02T12:01:00Z", None),
    (203, 1, 99, "2017-01-02T12:03:00Z", None),
    (204, 99, 99, "2017-01-02T12:06:09Z", None),
    (205, 6, 5, "2017-01-02T12:06:10Z", None),
    (206, 1, 2, "2017-01-02T12:06:10Z", 1),
    (207, 1, 3, "2017-01-02T12:06:20Z", 2),
    (208, 1, 4, "2017-01-02T12:06:30Z", 3),
    (209, 1, 1, "2017-01-02T12:06:30Z", 2),
    (210, 1, 5, "2017-01-02T12:06:30Z", None),
    (211, 8, 8, "2017-01-02T12:06:31Z", 1),
]


@pytest.fixture(scope="module")
def history(spark):
    parsed = P.parse_history(lines_df(spark, [json.dumps(r) for r in HISTORY]))
    return H.kept_payments(parsed)


@pytest.fixture(scope="module")
def edges(history):
    return G.build_edges(history)


@pytest.fixture(scope="module")
def live(spark):
    rows = [(pid, s, d, datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)) for pid, s, d, t, _ in LIVE]
    return spark.createDataFrame(rows, "payment_id bigint, from_id bigint, to_id bigint, created_time timestamp")


def test_history_graph_and_flags(spark, history, edges):
    assert history.count() == 8
    assert G.build_users(history).count() == 9
    assert edges.count() == 13
    flags = {r["payment_id"]: r["verified"] for r in H.flag_history(history).collect()}
    assert flags == {101: False, 102: False, 103: False, 104: False, 105: True, 106: False, 107: False, 108: False}


def test_hops_of_every_kind(live, edges):
    got = {r["payment_id"]: r["hops"] for r in V.verify_payments(live, edges).collect()}
    assert got == {pid: h for pid, _, _, _, h in LIVE}
    two = {r["payment_id"]: r["hops"] for r in V.verify_payments(live, edges, max_hops=2).collect()}
    assert two[208] is None and two[207] == 2 and two[206] == 1


def test_windows_at_a_fixed_time(spark, live, edges):
    verdicts = V.verify_payments(live, edges)
    as_of = spark.createDataFrame([(datetime(2017, 1, 2, 12, 6, 30, tzinfo=UTC),)], "as_of timestamp")
    series = M.throughput_series(M.per_second_counts(verdicts), as_of).orderBy("rank").collect()
    assert len(series) == 21
    busy = {r["bucket"].second: (r["total"], r["verified"]) for r in series if r["total"]}
    assert busy == {10: (2, 1), 20: (1, 1), 30: (3, 2)}
    counts = M.party_counts_until(verdicts.where(~F.col("verified")), as_of.withColumn("k", F.lit(1)), ["k"])
    top = M.top_parties(counts, ["role"])
    got = {(r["role"], r["user_id"], r["n"]) for r in top.collect()}
    assert {(u, n) for role, u, n in got if role == "sender"} == {(1, 3), (6, 1), (99, 1)}
    assert {(u, n) for role, u, n in got if role == "receiver"} == {(5, 2), (99, 2), (6, 1)}


def test_parser_rules(spark):
    base = record(101, 1, 2, "2017-01-01T00:00:00Z")

    def changed(fn):
        r = json.loads(json.dumps(base))
        fn(r)
        return json.dumps(r)

    cases = {
        "business": (changed(lambda r: r["actor"].update(is_business=True)), "business"),
        "null business": (changed(lambda r: r["actor"].update(is_business=None)), "ok"),
        "string true business": (changed(lambda r: r["actor"].update(is_business="true")), "ok"),
        "no transactions": (changed(lambda r: r.pop("transactions")), "bad"),
        "empty transactions": (changed(lambda r: r.update(transactions=[])), "bad"),
        "second payee": (changed(lambda r: r["transactions"].append({"target": party(3)})), "ok"),
        "no picture": (changed(lambda r: r["actor"].pop("picture")), "bad"),
        "null username": (changed(lambda r: r["actor"].update(username=None)), "ok"),
        "no message": (changed(lambda r: r.pop("message")), "bad"),
        "null message": (changed(lambda r: r.update(message=None)), "ok"),
        "number id": (changed(lambda r: r["actor"].update(id=1)), "ok"),
        "word id": (changed(lambda r: r["actor"].update(id="abc")), "bad"),
        "signed string id": (changed(lambda r: r["actor"].update(id="-1")), "bad"),
        "negative number id": (changed(lambda r: r["actor"].update(id=-1)), "ok"),
        "fraction id": (changed(lambda r: r.update(payment_id=1.5)), "bad"),
        "huge id": (changed(lambda r: r.update(payment_id=2 ** 64)), "bad"),
        "null id": (changed(lambda r: r["actor"].update(id=None)), "bad"),
        "bad time": (changed(lambda r: r.update(created_time="nope")), "bad"),
        "impossible date": (changed(lambda r: r.update(created_time="2016-02-30T00:00:00Z")), "bad"),
        "blank": ("   ", "bad"),
        "junk": ("<html>502</html>", "bad"),
        "array": ("[]", "bad"),
        "null": ("null", "bad"),
        "truncated": (json.dumps(base)[:40], "bad"),
        "padded": ("  " + json.dumps(base) + "\r", "ok"),
        "text after": (json.dumps(base) + " junk", "bad"),
        "two objects": (json.dumps(base) * 2, "bad"),
        "two objects and a comma": (json.dumps(base) + "," + json.dumps(base), "bad"),
        "brace after": (json.dumps(base) + "}", "bad"),
        "bracket after": (json.dumps(base) + "]", "bad"),
        "repeated key": ('{"message": 1, ' + json.dumps(base)[1:], "ok"),
    }
    texts = [t for t, _ in cases.values()]
    df = lines_df(spark, texts)
    parsed = {r["line_no"] for r in P.parse_history(df).collect()}
    rejected = {r["line_no"] for r in P.rejected_lines(df).collect()}
    for i, (name, (_, status)) in enumerate(cases.items()):
        line = i + 1
        assert (line in parsed) == (status == "ok"), name
        assert (line in rejected) == (status == "bad"), name
        assert model.parse_record(texts[i])[0] == status, name


def test_message_cleaning(spark):
    texts = [
        json.dumps(record(1, 1, 2, "2016-01-01T00:00:00Z", message="café 🍕 ok")),
        json.dumps(record(2, 1, 2, "2016-01-01T00:00:00Z", message="é" * 10 + "a" * 300)),
    ]
    got = {r["payment_id"]: r["message"] for r in P.parse_history(lines_df(spark, texts)).collect()}
    assert got == {1: "caf  ok", 2: "a" * 250}
    feed = spark.createDataFrame(
        [(0, i, datetime(2017, 1, 28, tzinfo=UTC), "transactions", "f", bytearray(t.encode()))
         for i, t in enumerate(texts)] + [(0, 9, datetime(2017, 1, 28, tzinfo=UTC), "transactions", "f",
                                           bytearray(b"\xff{}"))],
        TB.LIVE_FEED,
    )
    live = {r["payment_id"]: r["message"] for r in P.parse_live(feed).collect()}
    assert live == {1: "café 🍕 ok", 2: "é" * 10 + "a" * 300}
    assert [r["feed_offset"] for r in P.rejected_feed_records(feed).collect()] == [9]


def test_star_graph_hub(spark):
    leaves = 3000
    hub = 1
    edges = G.undirected_edges(
        spark.range(2, leaves + 2).select(F.lit(hub).cast("bigint").alias("a"), F.col("id").alias("b")), "a", "b"
    )
    payments = spark.range(2, leaves + 2).select(
        F.col("id").alias("payment_id"), F.col("id").alias("from_id"),
        F.when(F.col("id") % 2 == 0, F.col("id") + 1).otherwise(F.lit(hub)).cast("bigint").alias("to_id"),
    )
    got = V.verify_payments(payments, edges).groupBy("hops").count().collect()
    expected_two = sum(1 for i in range(2, leaves + 2) if i % 2 == 0)
    assert {r["hops"]: r["count"] for r in got} == {1: leaves - expected_two, 2: expected_two}


edge_lists = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=30)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, extra=edge_lists, hub=st.integers(0, 12))
def test_cascade_equals_walks(spark, edges, extra, hub):
    star = [(hub, n) for n in range(13) if n % 3 == 0]
    graph = model.undirected(edges + star)
    pairs = [(u, v) for u in range(14) for v in range(14) if (u + 2 * v) % 5 == 0]
    schema = T.StructType([T.StructField("u", T.LongType()), T.StructField("v", T.LongType())])
    edge_df = spark.createDataFrame(sorted(graph), "src bigint, dst bigint") if graph else \
        spark.createDataFrame([], "src bigint, dst bigint")
    got = {(r["u"], r["v"]): r["hops"] for r in V.connection_hops(spark.createDataFrame(pairs, schema), edge_df).collect()}
    adj = model.adjacency(graph)
    expected = {(u, v): model.hops(adj, u, v) for u, v in pairs}
    assert got == {k: h for k, h in expected.items() if h is not None}
    for (u, v), h in expected.items():
        assert model.hops(adj, v, u) == h
    grown = model.adjacency(graph | model.undirected(extra))
    for (u, v), h in expected.items():
        g = model.hops(grown, u, v)
        assert h is None or (g is not None and g <= h)
