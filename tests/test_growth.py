"""Verification in a growing graph: hand-built cases, and a store that is used again."""

from __future__ import annotations

import datetime as dt

from paytrust.operators import graph as G
from paytrust.operators import verify as V
from paytrust.operators.components import components
from paytrust.plans import growth
from paytrust.sources.store import PaymentStore
from tests.test_against_model import bag


def test_a_walk_exists_since_its_youngest_friendship(spark):
    # Made-up users 1 to 5 in a chain; the friendship of 2 and 3 begins on the 5th, that of 3 and 4 on the 8th.
    friends = [(1, 2, None), (2, 3, dt.date(2020, 1, 5)), (3, 4, dt.date(2020, 1, 8)), (4, 5, None)]
    edges = G.always_since(spark.createDataFrame(friends, "from_id long, to_id long, since date"))
    asked = [(1, 2, 1), (1, 3, 5), (1, 3, 6), (3, 1, 6), (1, 4, 8), (1, 4, 9), (1, 5, 20), (1, 1, 1), (6, 1, 9), (2, 3, 5)]
    payments = spark.createDataFrame([(a, b, dt.date(2020, 1, d)) for a, b, d in asked], "from_id long, to_id long, day date")
    found = {(r["from_id"], r["to_id"], r["day"].day): r["hops"] for r in V.verify_in_growing_graph(payments, edges).collect()}
    assert found == dict(zip(asked, [1, None, 2, 2, None, 3, None, 2, None, None], strict=True))


def test_second_night_adds_nothing(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    first = bag(growth.nightly_graph_growth(spark, tables, scratch))
    store = PaymentStore(spark, scratch, tables)
    before = [t.count() for t in (store.ledger(), store.users(), store.friends())]
    assert bag(growth.nightly_graph_growth(spark, tables, scratch)) == first
    assert [t.count() for t in (store.ledger(), store.users(), store.friends())] == before


def test_components_of_chains_and_loners(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61), (None, 7), (70, 50)]
    found = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 70: 50, 60: 60, 61: 60}
