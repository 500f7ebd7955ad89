import os

from hirewise.plans.folder import folder_load, quoted_csv_source
from tests.landing_helpers import make_landing, make_store, rows

# Made-up landing files for the load rules.
T = b"2021-01-15"
FILES = [
    (1, 1, "jobs.csv", b"1,A\n2,B\n"),
    (2, 2, "jobs.csv", b"1,A\n2,B\n"),
    (3, 3, "jobs.csv", b"id,job\n1,A\n"),
    (4, 4, "jobs.csv", b"5,A\n6\n7,C\n"),
    (5, 5, "jobs.csv", b"8,A\n\n9,B\n"),
    (6, 6, "jobs.csv", b"10,A\n10,B\n11,C\n"),
    (7, 7, "jobs.csv", b"12,A\nx,B\n"),
    (8, 8, "jobs.csv", b"13,A,extra\n14,\n"),
    (9, 9, "jobs.csv", b""),
    (10, 1, "departments.csv", b'1,"Sales, EMEA"\r\n2,"Say ""hi"""\r\n'),
    (11, 1, "hired_employees.csv", b"50,A," + T + b",1,1\n40,B," + T + b",1,1\n"),
    (12, 2, "hired_employees.csv", b"50,A," + T + b",1,1\n40,B," + T + b",1,1\n"),
    (13, 3, "hired_employees.csv", b"60,A," + T + b",,1\n"),
    (14, 4, "hired_employees.csv", b"61,A," + T + b",1,1,extra\n"),
    (15, 5, "other.csv", b"1,A\n"),
    (16, 6, "departments.csv", b"\xef\xbb\xbf3,Ops\n4,Bad\xff\n"),
    (17, 7, "hired_employees.csv", b'62,"Doe, Jane",' + T + b',1,1\n63,"Multi\nLine",' + T + b",2,2\n"),
]


def _setup(spark, scratch):
    root = os.path.join(scratch, "landing")
    manifest = make_landing(spark, root, FILES)
    st = make_store(spark, os.path.join(scratch, "store"), hires=[(100, "S", "2021-01-01", 1, 1)])
    return root, manifest, st


def test_folder_rules(spark, scratch):
    root, manifest, st = _setup(spark, scratch)
    status = {r.file_id: (r.status, r.line_no, r.rows_added) for r in folder_load(spark, root, manifest, st, os.path.join(scratch, "log")).collect()}
    assert status[1] == ("loaded", None, 2)
    assert status[2] == ("rejected", 1, 0)
    assert status[3] == ("rejected", 1, 0)
    assert status[4] == ("partial", 2, 1)
    assert status[5] == ("loaded", None, 2)
    assert status[6] == ("partial", 2, 1)
    assert status[7] == ("partial", 2, 1)
    assert status[8] == ("loaded", None, 2)
    assert status[9] == ("loaded", None, 0)
    assert status[12] == ("rejected", 1, 0)
    assert status[13] == ("loaded", None, 1)
    assert status[14] == ("rejected", 1, 0)
    assert status[15] == ("skipped", None, 0)
    assert status[16] == ("rejected", None, 0)
    assert status[17] == ("loaded", None, 2)
    assert rows(spark, st, "departments") == [(1, "Sales, EMEA"), (2, 'Say "hi"')]
    hires = {h[0]: h for h in rows(spark, st, "hired_employees")}
    assert sorted(hires) == [40, 50, 60, 62, 63, 100]
    assert hires[60][3] is None
    assert hires[62][1] == "Doe, Jane" and hires[63][1] == "Multi\nLine"


def test_quoted_source_records(spark, scratch):
    root, manifest, _ = _setup(spark, scratch)
    got = {(r.file_id, r.line_no): r.fields for r in quoted_csv_source(spark, root, manifest).collect()}
    assert got[(17, 2)] == ["63", "Multi\nLine", "2021-01-15", "2", "2"]
    assert (5, 2) not in got and got[(5, 3)] == ["9", "B"]
    assert (16, 1) not in got
    assert got[(8, 2)] == ["14", ""]


def test_load_fails_when_it_would_repeat_a_key(spark, scratch):
    import pytest

    from hirewise.plans.load_log import KeyViolation, commit
    from hirewise.sources.tables import table_path

    st = make_store(spark, os.path.join(scratch, "store"), jobs=[(1, "A")])
    stage = os.path.join(scratch, "stage")
    spark.createDataFrame([(2, "B")], "id bigint, job string").write.parquet(os.path.join(stage, "jobs"))
    spark.createDataFrame([(9, "loaded", None, 1)], "file_id bigint, status string, line_no bigint, rows_added bigint").write.parquet(os.path.join(stage, "status"))
    # A second writer slips the same id in between staging and commit.
    spark.createDataFrame([(2, "C"), (2, "D")], "id bigint, job string").write.mode("append").parquet(table_path(st, "jobs"))
    with pytest.raises(KeyViolation):
        commit(spark, stage, st, os.path.join(scratch, "log"))
    assert not os.path.exists(os.path.join(scratch, "log", "status.parquet"))
    assert rows(spark, st, "jobs") == [(1, "A"), (2, "C"), (2, "D")]
