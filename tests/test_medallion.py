"""Layers that are refreshed drop by drop, over landing files made up for the tests."""

import os

from hirewise.plans import medallion
from hirewise.sources.tables import read_table
from tests.landing_helpers import make_landing, make_store

HIRE = b"%d,A,2021-0%d-15,%s,%s\n"
FILES = [
    (1, 1, "hired_employees.csv", HIRE % (50, 1, b"1", b"1") + HIRE % (51, 1, b"7", b"1") + HIRE % (52, 4, b"1", b"9")),
    (2, 2, "departments.csv", b"7,Ops\n8,Sales\n"),
    (3, 3, "jobs.csv", b"9,Chef\n"),
    (4, 3, "hired_employees.csv", HIRE % (53, 1, b"8", b"1") + b"\nx,bad\n"),
    (5, 4, "hired_employees.csv", HIRE % (54, 1, b"1", b"4")),
]


def report(df):
    return {(r["department"], r["job"], q): r[f"Q{q}"] for r in df.collect() for q in range(1, 5) if r[f"Q{q}"]}


def stamps(lake):
    found = {}
    for layer in ("bronze", "silver"):
        for folder, _, names in os.walk(os.path.join(lake, layer)):
            found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names}
    return found


def test_refreshes_add_only_new_rows_and_explain_every_count(spark, scratch):
    root, st, lake = (os.path.join(scratch, n) for n in ("landing", "store", "lake"))
    manifest = make_landing(spark, root, FILES)
    make_store(spark, st, departments=[(1, "Sales")], jobs=[(1, "Cook")], hires=[(1, "S", "2021-02-01", 1, 1), (2, "T", None, 7, 1)])
    gold, expected, files = {("Sales", "Cook", 1): 1}, set(), {}
    for drop in (1, 2, 3, 4):
        after = report(medallion.build(spark, root, manifest.where(f"drop_id <= {drop}"), st, lake))
        expected |= {(drop, *k, gold.get(k, 0), after.get(k, 0)) for k in gold.keys() | after.keys() if gold.get(k) != after.get(k)}
        grown = stamps(lake)
        assert files.items() <= grown.items()
        gold, files = after, grown
    medallion.build(spark, root, manifest, st, lake)
    assert stamps(lake) == files
    got = medallion.report_changes(spark, manifest, st, lake)
    assert {tuple(r) for r in got.collect()} == expected and (2, "Ops", "Cook", 1, 0, 1) in expected
    silver = medallion.silver_hires(spark, st, lake)
    assert sorted(r["id"] for r in silver.collect()) == sorted(r["id"] for r in read_table(spark, st, "hired_employees").collect())
