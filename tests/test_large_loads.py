"""What loads leave out so that they stay quick on large stores and folders; all rows are made up for the tests."""

import os

import pytest

from hirewise.plans import folder
from hirewise.plans.folder import folder_load, quoted_records
from hirewise.plans.load_log import clashing_ids, runs_in
from hirewise.sources.landing import list_landing_files, scan_files
from hirewise.streaming.landing import run_landing_stream
from tests.landing_helpers import make_landing, make_store, rows


@pytest.mark.parametrize("rules", ["folder", "upload"])
def test_small_arrivals_are_loaded_together(spark, scratch, rules):
    root = os.path.join(scratch, "landing")
    files = make_landing(spark, root, [(i, i, "jobs.csv", b"%d,J%d\n" % (i, i)) for i in range(1, 4)] + [(4, 4, "jobs.csv", b"")])
    for name, load_bytes, loads in (("together", 256 << 20, 1), ("alone", 1, 4)):
        st, log = make_store(spark, os.path.join(scratch, name)), os.path.join(scratch, f"{name}-log")
        status = run_landing_stream(spark, root, files, st, log, rules, max_files_per_trigger=1, load_bytes=load_bytes)
        assert status.count() == 4
        assert rows(spark, st, "jobs") == [(1, "J1"), (2, "J2"), (3, "J3")]
        assert len(runs_in(spark, log)) == loads


def test_lines_are_not_moved_to_meet_tables_of_files(spark):
    lines = spark.createDataFrame(
        [(1, 0, 1, '1,"a', True), (1, 9, 2, 'b"', True), (2, 0, 1, "2,c", True), (3, 0, 1, "3,d", False)],
        "file_id bigint, split bigint, line_no bigint, text string, valid_utf8 boolean",
    ).checkpoint()
    records = quoted_records(lines)
    assert sorted(map(tuple, records.collect())) == [(1, 1, ["1", "a\nb"]), (2, 1, ["2", "c"])]
    assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()


def test_listing_asks_little_for_each_file(spark, scratch, monkeypatch):
    def calls(folder: str, n: int) -> int:
        root = os.path.join(scratch, folder)
        make_landing(spark, root, [(i, i, f"{i} +%.csv", b"") for i in range(n)] + [(n, n, "_hidden", b"-")])
        client, asked = spark.sparkContext._gateway._gateway_client, []
        send = client.send_command
        monkeypatch.setattr(client, "send_command", lambda *a, **k: asked.append(1) or send(*a, **k))
        found = list_landing_files(spark, root)
        monkeypatch.undo()
        assert sorted(r["file_name"] for r in found.collect()) == sorted(f"{i} +%.csv" for i in range(n))
        return len(asked)

    assert calls("many", 60) - calls("few", 10) <= 3 * 50


def test_files_that_are_judged_again_are_not_read_again(spark, scratch, monkeypatch):
    read = []
    scan = folder.scan_files
    monkeypatch.setattr(folder, "scan_files", lambda s, root, files, sep: read.append(sorted(r["file_id"] for r in files.collect())) or scan(s, root, files, sep))
    root, log = os.path.join(scratch, "landing"), os.path.join(scratch, "log")
    files = make_landing(spark, root, [
        (1, 1, "jobs.csv", b"1,A\n"), (2, 2, "jobs.csv", b'2,"B\nb"\n1,C\n'), (3, 3, "jobs.csv", b"3,\xff\n"), (4, 4, "jobs.csv", b""), (5, 5, "jobs.csv", b"5,E\n"),
    ])
    st = make_store(spark, os.path.join(scratch, "store"))
    folder_load(spark, root, files.where("file_id < 5"), st, log, stage_only=True)
    folder_load(spark, root, files.where("file_id = 1"), st, os.path.join(scratch, "other-log"))
    folder_load(spark, root, files.where("file_id < 5"), st, log)
    status = folder_load(spark, root, files, st, log)
    assert sorted((r["file_id"], r["status"], r["line_no"], r["rows_added"]) for r in status.collect()) == [
        (1, "rejected", 1, 0), (2, "partial", 3, 1), (3, "rejected", None, 0), (4, "loaded", None, 0), (5, "loaded", None, 1)
    ]
    assert rows(spark, st, "jobs") == [(1, "A"), (2, "B\nb"), (5, "E")]
    assert [tuple(r) for r in clashing_ids(spark, log).collect()] == [("jobs", 1)]
    assert read == [[1, 2, 3, 4], [1], [5]]


def test_few_folders_are_read_alone(spark, scratch):
    files = make_landing(spark, scratch, [(1, 1, "jobs.csv", b"1,A\n"), (2, 2, "jobs.csv", b"2,B\n")])
    one = files.where("drop_id = 1")
    assert len(scan_files(spark, scratch, one).inputFiles()) == 1
    # A folder named like a pattern, and one that is missing, leave the whole landing folder to be read.
    for name in ("drop*", "missing"):
        assert len(scan_files(spark, scratch, one.selectExpr("file_id", f"'{name}' as drop_name")).inputFiles()) == 2
