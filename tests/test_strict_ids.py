"""A final line break is part of an id, not its end."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from paytrust.functions.columns import parse_user_ref
from paytrust.sources.payments import with_parsed_fields


def test_user_ref_rejects_line_breaks(spark):
    given = {"12": 12, " 12\t": 12, "12\n": None, "12\r": None, "12 \n": None}
    rows = spark.createDataFrame([(k,) for k in given], "ref string").select("ref", parse_user_ref(F.col("ref")).alias("id"))
    assert {r["ref"]: r["id"] for r in rows.collect()} == given


def test_party_id_rejects_line_breaks(spark):
    # Made up for the test.
    lines = [json.dumps({"payment_id": 1, "actor": {"id": i}, "transactions": [{"target": {"id": "7"}}]}) for i in ("5", "5\n")]
    rows = with_parsed_fields(spark.createDataFrame([(x,) for x in lines], "value string"), F.col("value"))
    assert sorted((r["from_id"] for r in rows.collect()), key=str) == [5, None]
