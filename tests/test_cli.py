"""The command-line entry point writes a job's result as Parquet."""

from __future__ import annotations

import os

from paytrust.__main__ import main
from paytrust.plans import live
from tests.test_against_model import bag


def test_cli_writes_job_result(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "verdicts")
    main(["verify_payments", "--tables", tables, "--out", out])
    assert bag(spark.read.parquet(out)) == bag(live.verify_payments(spark, tables))
