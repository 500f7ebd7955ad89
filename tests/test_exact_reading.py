"""Files, fields and times are read exactly, whatever their names, lengths and ages. All rows are made up."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from hirewise.functions.csv_records import parse_record
from hirewise.functions.integers import strict_bigint
from hirewise.functions.legacy_dates import legacy_year
from hirewise.plans.folder import folder_load, quoted_csv_source
from hirewise.plans.medallion import build
from hirewise.plans.reports import counted_hires
from hirewise.streaming.landing import run_landing_stream
from hirewise.streaming.report import run_incremental_quarterly_report
from tests.landing_helpers import make_landing, make_store, rows


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_any_way_to_write_the_root_loads_the_same(spark, scratch, scheme):
    root = os.path.join(scratch, "a+b c%41")
    files = make_landing(spark, root, [(1, 1, "jobs.csv", b"1,A\n2,B\n")])
    store = make_store(spark, os.path.join(scratch, "store"))
    status = folder_load(spark, scheme + root, files, store, os.path.join(scratch, "log")).collect()
    assert [(r["status"], r["rows_added"]) for r in status] == [("loaded", 2)]
    assert rows(spark, store, "jobs") == [(1, "A"), (2, "B")]


def test_an_open_quote_takes_the_rest_of_its_file_only(spark, scratch):
    rest = "x" * 90 + "\n"
    files = make_landing(
        spark, scratch, [(1, 1, "jobs.csv", ('1,"open ' + rest * 2000).encode()), (2, 1, "departments.csv", b"7,Ops\n")]
    )
    got = {r["file_id"]: r["fields"] for r in quoted_csv_source(spark, scratch, files).collect()}
    assert got[2] == ["7", "Ops"]
    assert got[1] == ["1", "open " + (rest * 2000)[:-1]]


@pytest.mark.parametrize(
    "record, fields",
    [
        ('1,"a, ""b""",c', ["1", 'a, "b"', "c"]),
        ('"",x', ["", "x"]),
        ('"ab"cd"e,2', ['abcd"e', "2"]),
        ('a"b,"c\nd"', ['a"b', "c\nd"]),
        ('"",\r,', ["", "\r", ""]),
        (',"', ["", ""]),
    ],
)
def test_fields_of_a_quoted_record(spark, record, fields):
    assert spark.createDataFrame([(record,)], "t string").select(parse_record(F.col("t"))).first()[0] == fields


def test_a_line_break_is_no_part_of_an_integer(spark):
    values = ["12", " +12 ", "12\n", "12\r"]
    table = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in table.select(strict_bigint("t")).collect()] == [12, 12, None, None]


def test_original_reading_of_spaces_and_zones(spark):
    texts = [" 2021-01-15", "2021-01-15 ", "2021-01-15Z", "2021-01-15T10:00Z", "2021-01-15 10:00 +01:00 "]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(legacy_year(F.col("t"))).collect()] == [None, 2021, None, 2021, 2021]


def test_year_filter_keeps_offsets_at_both_ends_and_reaches_the_scan(spark, scratch):
    times = ["2020-12-31T13:00:00-12:00", "2021-01-01T13:00:00+14:00", "2021-12-31T11:00:00-12:00", "2022-01-01T13:00:00+14:00"]
    store = make_store(spark, scratch, hires=[(i, "n", t, 1, 1) for i, t in enumerate(times)])
    hires = spark.read.parquet(os.path.join(store, "hired_employees.parquet"))
    counted = counted_hires(hires, 2021)
    assert sorted(r["id"] for r in counted.collect()) == [0, 2, 3]
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(datetime,2020-12-30)" in plan


def test_report_stream_counts_old_files_and_resumes(spark, scratch):
    store = make_store(
        spark, os.path.join(scratch, "store"), [(1, "Ops")], [(1, "Dev")], [(1, "a", "2021-01-05", 1, 1)]
    )
    folder = os.path.join(store, "hired_employees.parquet")
    month_ago = time.time() - 30 * 86400
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (month_ago, month_ago))
    hires = spark.read.parquet(folder)
    add = lambda i, day: spark.createDataFrame([(i, "b", day, 1, 1)], hires.schema).write.mode("append").parquet(folder)
    add(2, "2021-02-05")
    report = os.path.join(scratch, "report")
    assert [tuple(r) for r in run_incremental_quarterly_report(spark, store, report).collect()] == [("Ops", "Dev", 2, 0, 0, 0)]
    add(3, "2021-04-05")
    assert [tuple(r) for r in run_incremental_quarterly_report(spark, store, report).collect()] == [("Ops", "Dev", 2, 1, 0, 0)]


def test_stream_takes_drops_in_order_of_their_first_file(spark, scratch):
    root = os.path.join(scratch, "landing")
    delivered = [(1, "departments.csv", b"1,Ops\n"), (3, "notes.txt", b"-\n"), (2, "jobs.csv", b"1,late\n"), (1, "jobs.csv", b"1,early\n")]
    files = make_landing(spark, root, [(i, *f) for i, f in enumerate(delivered)])
    start = dt.datetime(2021, 1, 1).timestamp()
    for i, (drop, name, _) in enumerate(delivered):
        os.utime(os.path.join(root, f"inbox/2021-01-01/drop-{drop:04x}", name), (start + i, start + i))
    stores = [make_store(spark, os.path.join(scratch, n)) for n in ("streamed", "loaded")]
    # The second pair of files arrives together, after the first drop has begun.
    run_landing_stream(spark, root, files, stores[0], os.path.join(scratch, "log1"), max_files_per_trigger=2)
    folder_load(spark, root, files, stores[1], os.path.join(scratch, "log2"))
    assert rows(spark, stores[0], "jobs") == rows(spark, stores[1], "jobs") == [(1, "early")]


def test_bronze_holds_every_routed_line_and_a_store_may_lack_hires(spark, scratch):
    root = os.path.join(scratch, "landing")
    files = make_landing(
        spark, root,
        [(1, 1, "jobs.csv", b"1,A\n\nbad\n"), (2, 1, "departments.csv", b"1,\xff\n2,B\n"), (3, 1, "notes.txt", b"-\n")],
    )
    store, lake = make_store(spark, os.path.join(scratch, "store")), os.path.join(scratch, "lake")
    assert build(spark, root, files, store, lake).count() == 0
    bronze = spark.read.parquet(os.path.join(lake, "bronze", "lines.parquet")).collect()
    assert sorted((r["file_id"], r["line_no"], bytes(r["raw"])) for r in bronze) == [
        (1, 1, b"1,A"), (1, 2, b""), (1, 3, b"bad"), (2, 1, b"1,\xff"), (2, 2, b"2,B"),
    ]
