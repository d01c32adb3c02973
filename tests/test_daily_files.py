"""Loading daily files together, in parts and again, against one load per file."""

from __future__ import annotations

import os
from collections import Counter

from paytrust.plans import history as HP
from paytrust.sources import tables as TB
from paytrust.sources.files import read_history_files
from paytrust.sources.store import PaymentStore
from tests.test_against_model import bag


def write_files(spark, tables, folder):
    """The history lines of ``tables``, dealt over three files."""
    rows = sorted(HP.history_lines(spark, tables).collect(), key=lambda r: (r["source_file"], r["line_no"]))
    names = [f"2016_0{m}/payments_2016_0{m}_01_p000.json" for m in range(1, 4)]
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w", newline="") as out:
            out.writelines(f"{r['value']}\n" for r in rows[i::3])
    return names


def test_files_load_as_if_one_by_one(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    names = write_files(spark, tables, os.path.join(scratch, "raw"))
    pattern = os.path.join(scratch, "raw", "2016_*", "*.json")

    single = PaymentStore(spark, os.path.join(scratch, "single"), tables)
    expected = Counter()
    before = [t.count() for t in (single.ledger(), single.users(), single.friends())]
    for name in names:
        lines = read_history_files(spark, os.path.join(scratch, "raw", name))
        counts = HP.load_history(single, lines).first()
        now = [t.count() for t in (single.ledger(), single.users(), single.friends())]
        expected[(name, counts["lines_read"], counts["valid_rows"], *[n - b for n, b in zip(now, before, strict=True)])] += 1
        before = now

    store = PaymentStore(spark, os.path.join(scratch, "store"), tables)
    assert HP.load_daily_files(store, pattern, most=1).count() == 1
    columns = ["source_file", "lines_read", "valid_rows", "new_payments", "new_users", "new_friendships"]
    log = bag(HP.load_daily_files(store, pattern))
    assert bag(store.file_log().select(columns)) == expected
    assert bag(HP.load_daily_files(store, pattern)) == log
    for mine, other in ((store.ledger(), single.ledger()), (store.users(), single.users()), (store.friends(), single.friends())):
        assert bag(mine) == bag(other)

    # A load that was stopped before it logged its files is completed by the next one.
    whole = PaymentStore(spark, os.path.join(scratch, "whole"), tables)
    logged, whole.append_files = whole.append_files, lambda rows: None
    HP.load_daily_files(whole, pattern, most=2)
    whole.append_files = logged
    assert bag(HP.load_daily_files(whole, pattern)) == log
    assert bag(whole.ledger()) == bag(store.ledger()) and TB.LEDGER_COLUMNS == whole.ledger().columns
