"""Deliveries without a manifest, of any length, and what they leave in the store. All rows are made up."""

import datetime as dt
import os

import pytest

from hirewise.operators.compaction import compact_store
from hirewise.plans.bulk import bulk_upload, quarantined_lines
from hirewise.plans.folder import folder_load, load_plain_folder, load_status_summary, quoted_csv_source
from hirewise.plans.history import dimension_history
from hirewise.plans.reports import hires_by_quarter_drift, hiring_trend
from hirewise.sources.tables import TABLES, table_path
from tests.landing_helpers import feed, make_landing, make_store, rows

HIRES = TABLES["hired_employees"].schema


@pytest.mark.parametrize("scheme, end", [("", ""), ("file:", "/"), ("file://", "")])
def test_plain_folder_is_loaded_by_name_and_says_what_was_wrong(spark, scratch, scheme, end):
    root = os.path.join(scratch, "in +%41")
    delivered = {
        "b/jobs.csv": b"1,late\n", "a/jobs.csv": b"1,early\n2,B\n", "a/departments.csv": b"", "a/x.csv": b"1,A\n",
        "c/jobs.csv": b"3,C\nx,D\n", "d/jobs.csv": b"4\n", "e/jobs.csv": b"5,\xff\n", "hired_employees.csv": b"1,A,2021-01-01,1,\n",
    }
    for path, data in delivered.items():
        os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
        with open(os.path.join(root, path), "wb") as f:
            f.write(data)
    store, log = make_store(spark, os.path.join(scratch, "store")), os.path.join(scratch, "log")
    for _ in range(2):
        got = {(r.folder, r.file_name): (r.status, r.line_no, r.rows_added, r.reason) for r in load_plain_folder(spark, scheme + root + end, store, log).collect()}
        assert {k: v[:3] for k, v in got.items()} == {
            ("", "hired_employees.csv"): ("loaded", None, 1),
            ("a", "jobs.csv"): ("loaded", None, 2),
            ("a", "departments.csv"): ("loaded", None, 0),
            ("a", "x.csv"): ("skipped", None, 0),
            ("b", "jobs.csv"): ("rejected", 1, 0),
            ("c", "jobs.csv"): ("partial", 2, 1),
            ("d", "jobs.csv"): ("rejected", 1, 0),
            ("e", "jobs.csv"): ("rejected", None, 0),
        }
        assert all((v[0] == "loaded") == (v[3] is None) for v in got.values())
        assert got["b", "jobs.csv"][3] == "line 1: id 1 is taken already"
        assert got["c", "jobs.csv"][3] == "line 2: id 'x' is not an integer"
        assert got["d", "jobs.csv"][3] == "line 1 has 1 fields, not at least 2 fields"
        assert rows(spark, store, "jobs") == [(1, "early"), (2, "B"), (3, "C")]


def test_plain_folder_missing_or_empty(spark, scratch):
    store = make_store(spark, os.path.join(scratch, "store"))
    with pytest.raises(FileNotFoundError):
        load_plain_folder(spark, os.path.join(scratch, "missing"), store, os.path.join(scratch, "log"))
    os.makedirs(os.path.join(scratch, "empty"))
    assert load_plain_folder(spark, os.path.join(scratch, "empty"), store, os.path.join(scratch, "log")).count() == 0


def test_status_summary_per_drop(spark, scratch):
    root = os.path.join(scratch, "landing")
    files = make_landing(spark, root, [(1, 1, "jobs.csv", b"1,A\n2,B\n"), (2, 1, "x.csv", b"1\n"), (3, 1, "departments.csv", b""), (4, 2, "jobs.csv", b"2,B\n")])
    status = folder_load(spark, root, files, make_store(spark, os.path.join(scratch, "store")), os.path.join(scratch, "log"))
    start = dt.datetime(2021, 1, 1)
    assert sorted(tuple(r) for r in load_status_summary(files, status).collect()) == [
        (1, "loaded", start, 2, 2), (1, "skipped", start, 1, 0), (2, "rejected", start + dt.timedelta(minutes=3), 1, 0),
    ]


def test_bulk_upload_takes_good_lines_and_keeps_the_others(spark, scratch):
    files, lines = feed(spark, [
        (1, "jobs.csv", [b"id,job", b"1,A", b"2,B\r", b"2,C", b""]),
        (2, "hired_employees.csv", [b"9,n,t,1,1", b"9,m,t,1,x"] + [b"7,p,,1,1"] * 1500),
        (3, "other.csv", [b"1,A"]),
        (4, "departments.csv", []),
        (5, "jobs.csv", [b"2,D", b"3,\xff"]),
    ])
    store, log = make_store(spark, os.path.join(scratch, "store"), jobs=[(1, "S")], hires=[(100, "S", "", 1, 1)]), os.path.join(scratch, "log")
    for _ in range(2):
        assert sorted(tuple(r) for r in bulk_upload(spark, files, lines, store, log).collect()) == [
            (1, 5, 1, 2, 2), (2, 1502, 1501, 0, 1), (4, 0, 0, 0, 0), (5, 2, 0, 1, 1),
        ]
        assert rows(spark, store, "jobs") == [(1, "S"), (2, "B")]
        hires = rows(spark, store, "hired_employees")
        assert [h[0] for h in hires] == list(range(100, 1602)) and hires[1][1] == "n"
    bad = sorted((r.file_id, r.line_no, r.reason, bytes(r.content)) for r in quarantined_lines(spark, log).collect())
    assert bad == [(1, 1, "bad_id", b"id,job"), (1, 5, "blank", b""), (2, 2, "bad_reference", b"9,m,t,1,x"), (5, 2, "bad_utf8", b"3,\xff")]


def test_compacted_store_holds_the_same_rows_in_fewer_files(spark, scratch):
    hires = [(i, None if i % 2 else "", " x ", None, i) for i in range(50)]
    store, new = make_store(spark, os.path.join(scratch, "store")), os.path.join(scratch, "new")
    for part in (hires[:20], hires[20:]):
        spark.createDataFrame(part, HIRES).repartition(5).write.mode("append").parquet(table_path(store, "hired_employees"))
    compact_store(spark, store, new)
    assert rows(spark, new, "hired_employees") == rows(spark, store, "hired_employees")
    assert len([f for f in os.listdir(table_path(new, "hired_employees")) if f.endswith(".parquet")]) == 1
    assert rows(spark, new, "jobs") == []
    spark.createDataFrame([(99, "n", "", 1, 1)], HIRES).write.mode("append").parquet(table_path(new, "hired_employees"))
    assert len(rows(spark, new, "hired_employees")) == 51


def test_names_over_time(spark):
    files, lines = feed(spark, [(1, "jobs.csv", [b"1,A", b"1,B", b"2,X"]), (2, "jobs.csv", [b"1,B", b"2,"]), (3, "jobs.csv", [b"1,A", b"x,Y"])])
    jobs = spark.createDataFrame([(1, "A"), (3, None)], "id bigint, job string")
    none = spark.createDataFrame([], "id bigint, department string")
    at = [dt.datetime(2021, 1, 1, 0, m) for m in range(3)]
    got = sorted((tuple(r)[1:] for r in dimension_history(none, jobs, files, lines).collect()), key=repr)
    assert got == sorted([
        (1, "A", None, at[0]), (1, "B", at[0], at[2]), (1, "A", at[2], None),
        (2, "X", at[0], at[1]), (2, "", at[1], None), (3, None, None, None),
    ], key=repr)


def test_trend_fills_months_and_looks_a_year_back(spark):
    times = ["2020-12-31T23:00:00-02:00", "2022-01-05", "2022-01-06", "2021-02-30"]
    hires = spark.createDataFrame([(i, "n", t, 1, 1) for i, t in enumerate(times)] + [(9, "n", "2021-03-01", 2, 1), (10, "n", "2019-01-01", 5, 1)], HIRES)
    departments = spark.createDataFrame([(1, "Ops"), (2, "Ops"), (3, "none")], "id bigint, department string")
    got = {(r.id, r.month.isoformat()): (r.hires, r.total_hires, r.hires_year_before) for r in hiring_trend(hires, departments).collect()}
    assert len(got) == 26
    assert got[1, "2021-01-01"] == (1, 1, None) and got[1, "2022-01-01"] == (2, 3, 1)
    assert got[2, "2021-02-01"] == (0, 0, None) and got[2, "2022-01-01"] == (0, 1, 0)
    assert hiring_trend(hires.limit(0), departments).count() == 0


def test_drift_counts_hires_that_only_the_lenient_reading_takes(spark):
    times = ["2021-01-05", "2021-02-30", "2021-05-01\t10:00", "2459300", "2459215.5", " 2021-01-05", "2021-07-01T10:00 z"]
    hires = spark.createDataFrame([(i, "n", t, 1, 1) for i, t in enumerate(times)], HIRES)
    names = spark.createDataFrame([(1, "Ops")], "id bigint, department string"), spark.createDataFrame([(1, "Dev")], "id bigint, job string")
    assert sorted(tuple(r)[2:] for r in hires_by_quarter_drift(hires, *names).collect()) == [(1, 1, 3, 2), (2, 0, 1, 1), (3, 0, 1, 1)]


def test_a_lone_carriage_return_ends_a_quoted_record(spark, scratch):
    files = make_landing(spark, scratch, [(1, 1, "jobs.csv", b'1,A\r2,"B\r\nC"\n\n3,D')])
    got = sorted((r.line_no, r.fields) for r in quoted_csv_source(spark, scratch, files).collect())
    assert got == [(1, ["1", "A"]), (2, ["2", "B\nC"]), (5, ["3", "D"])]
