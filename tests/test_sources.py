"""Raw file and JDBC sources."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from paytrust.sources import files
from paytrust.sources import payments as P
from paytrust.sources import tables as TB
from tests.test_against_model import bag


def test_history_files_have_exact_line_numbers(spark, scratch):
    # Made-up payment lines, with a blank line and a carriage return.
    folder = os.path.join(scratch, "2016_01")
    os.makedirs(folder)
    expected = {}
    for day in (1, 2):
        name = f"payments_2016_01_{day:02d}_p000.json"
        lines = []
        for i in range(1, 3001):
            lines.append(json.dumps({"payment_id": day * 100000 + i, "note": "x" * (i % 50)}))
        lines[9] = ""
        lines[19] = lines[19] + "\r"
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines):
            expected[(f"2016_01/{name}", i + 1)] = line.rstrip("\r")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = files.read_history_files(spark, os.path.join(scratch, "2016_*", "*.json"))
        rows = {(r["source_file"], r["line_no"]): r["value"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == expected
    assert P.rejected_lines(got).count() == len(expected)


def test_jdbc_round_trip(spark, data_root):
    # An in-memory embedded database that lives only inside this JVM.
    url = "jdbc:derby:memory:paytrust_users;create=true"
    users = TB.user_store(spark, f"{data_root}/sf0.01").where(F.col("full_name").isNotNull())
    files.write_jdbc_table(users, url, "users", mode="overwrite")
    bounds = users.agg(F.min("user_id"), F.max("user_id")).first()
    back = files.read_jdbc_table(spark, url, "users", "user_id", bounds[0], bounds[1] + 1, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert bag(back.select(F.col("USER_ID").cast("bigint"), F.col("FULL_NAME"))) == bag(users)


def test_nothing_may_follow_a_record(spark):
    # Made-up records, two of them with text after the object.
    party = {"id": "1", "username": "a", "picture": None, "is_business": False}
    good = json.dumps({"payment_id": 5, "created_time": "2016-01-02T03:04:05Z", "message": "m", "actor": party, "transactions": [{"target": party}]})
    lines = [good, f'{good},"end of text"', f'{good},"end of text"] and anything', f"{good}, {good}", f" {good} "]
    rows = spark.createDataFrame([("2016_01/x.json", i, v) for i, v in enumerate(lines)], TB.PAYMENT_LOG)
    assert sorted(r["line_no"] for r in P.parse_history(rows).collect()) == [0, 4]
