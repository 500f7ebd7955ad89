"""A drop taken back out of the store, over landing files made up for the tests."""

import os

import pytest

from hirewise.plans.folder import folder_load
from hirewise.plans.withdraw import withdraw_drop
from hirewise.sources.tables import TABLES
from tests.landing_helpers import make_landing, make_store, rows

HIRE = b"%d,%s,2021-01-15,1,1\n"
FILES = [
    (1, 1, "jobs.csv", b"1,Cook\n"),
    (2, 2, "jobs.csv", b"2,Chef\n3,Baker\n4,Smith\n"),
    (3, 2, "hired_employees.csv", HIRE % (50, b"A") + HIRE % (51, b"B")),
    (4, 3, "jobs.csv", b"5,Clerk\n3,Potter\n6,Guard\n"),  # stops at the id that drop 2 holds
    (5, 3, "notes.txt", b"nothing\n"),
    (6, 4, "jobs.csv", b"6,Nurse\n4,Smith\n"),
    (7, 4, "hired_employees.csv", HIRE % (51, b"B") + HIRE % (52, b"C")),
]


@pytest.mark.parametrize("runs", [1, 2])
def test_store_is_as_if_the_drop_had_never_come(spark, scratch, runs):
    root = os.path.join(scratch, "landing")
    manifest = make_landing(spark, root, FILES)
    given = {"jobs": [(1, "Own")], "hires": [(7, "S", None, 1, 1)]}
    st, log = make_store(spark, os.path.join(scratch, "store"), **given), os.path.join(scratch, "log")
    for run in range(runs):
        folder_load(spark, root, manifest.where(f"drop_id <= {4 * (run + 1) // runs}"), st, log)
    before = {t: rows(spark, st, t) for t in TABLES}
    new, new_log = os.path.join(scratch, "new"), os.path.join(scratch, "new_log")
    changes = {tuple(r) for r in withdraw_drop(spark, root, manifest, st, log, 2, new, new_log).collect()}

    clean = make_store(spark, os.path.join(scratch, "clean"), **given)
    folder_load(spark, root, manifest.where("drop_id != 2"), clean, os.path.join(scratch, "clean_log"))
    expected = set()
    for t in TABLES:
        assert rows(spark, new, t) == rows(spark, clean, t)
        assert rows(spark, st, t) == before[t]
        old, now = ({r[0]: r for r in found} for found in (before[t], rows(spark, clean, t)))
        for i in old.keys() | now.keys():
            if old.get(i) != now.get(i):
                expected.add((t, i, "removed" if i not in now else "added" if i not in old else "replaced"))
    assert changes == expected
    assert {("jobs", 2, "removed"), ("jobs", 3, "replaced"), ("hired_employees", 52, "added")} <= changes

    status = {r["file_id"]: r["status"] for r in folder_load(spark, root, manifest, new, new_log).collect()}
    assert status[2] == status[3] == "withdrawn" and status[4] == "loaded"
    assert rows(spark, new, "jobs") == rows(spark, clean, "jobs")


def test_a_drop_that_never_came_is_an_error(spark, scratch):
    manifest = make_landing(spark, os.path.join(scratch, "landing"), FILES)
    st = make_store(spark, os.path.join(scratch, "store"))
    folder_load(spark, os.path.join(scratch, "landing"), manifest.where("drop_id = 1"), st, os.path.join(scratch, "log"))
    with pytest.raises(ValueError, match="has not been loaded"):
        withdraw_drop(spark, os.path.join(scratch, "landing"), manifest, st, os.path.join(scratch, "log"), 2, "unused", "unused")
