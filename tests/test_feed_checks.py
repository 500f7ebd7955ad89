"""Checks of the landing feed and views of single hires, on rows made up for the tests."""

import datetime as dt

from hirewise.plans import feed_checks, reports
from hirewise.sources.landing import plain_csv_lines, read_folder_lines
from hirewise.sources.tables import TABLES
from tests.landing_helpers import feed, make_landing, make_store

HIRES = TABLES["hired_employees"].schema


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_hires_sent_again_under_any_id(spark):
    stored = spark.createDataFrame(
        [(5, "Ann", "2021-01-01", 1, 2), (3, "Ann", "2021-01-01", 1, 2), (7, None, "2021-01-01", 1, 2), (8, "", "", 1, 2)], HIRES
    )
    files, lines = feed(spark, [
        (1, "hired_employees.csv", [
            b"90,Ann,2021-01-01,1,2\r",  # in the store twice
            b"91,Ann,2021-01-01,1,3",
            b"92,,2021-01-01,1,2",  # an empty name is not a missing one
            b"x,,,1,2",  # the line's own id does not matter
            b"93,Ann,2021-01-01,1",
        ]),
        (2, "hires.csv", [b"90,Ann,2021-01-01,1,2"]),
    ])
    assert found(feed_checks.upload_duplicate_hires(stored, files, lines)) == [(1, 1, 3, 2), (1, 4, 8, 1)]


def test_incoming_ids_that_are_stored(spark, scratch):
    store = make_store(spark, scratch, hires=[(i, "S", "", 1, 1) for i in (3, 4, 2**40)])
    files, lines = feed(spark, [
        (1, "hired_employees.csv", [b"\xef\xbb\xbf3,a", b"3", b" 4 ,b", b"5,c", b"4.0,d", b"id,name", b""]),
        (2, "hired_employees.csv", [b"1099511627776,\xff,,,"]),
        (3, "jobs.csv", [b"3,Cook"]),
    ])
    assert found(feed_checks.incoming_ids_already_stored(spark, store, files, lines)) == [
        (1, 1, 3), (1, 2, 3), (1, 3, 4), (2, 1, 2**40),
    ]
    none, no_lines = feed(spark, [(3, "jobs.csv", [b"3,Cook"])])
    assert found(feed_checks.incoming_ids_already_stored(spark, store, none, no_lines)) == []


def test_new_names_of_stored_dimensions_are_ignored(spark):
    departments = spark.createDataFrame([(1, "Sales"), (2, None)], TABLES["departments"].schema)
    jobs = spark.createDataFrame([(1, "Cook")], TABLES["jobs"].schema)
    files, lines = feed(spark, [
        (1, "departments.csv", [b"1,Sales", b"1,sales", b"2,Legal", b"3,New"]),
        (2, "jobs.csv", [b"1,Cook", b"1,", b"x,Chef"]),
    ])
    assert found(feed_checks.ignored_dimension_updates(departments, jobs, files, lines)) == [
        ("departments", 1, 2, 1, "Sales", "sales"), ("departments", 1, 3, 2, None, "Legal"), ("jobs", 2, 2, 1, "Cook", ""),
    ]


def test_files_sent_twice(spark):
    files, lines = feed(spark, [
        (9, "jobs.csv", [b"1,A", b"2,B"]),  # the first to arrive
        (1, "jobs.csv", [b"1,A", b"2,B"]),
        (2, "jobs.csv", [b"2,B", b"1,A"]),
        (3, "departments.csv", [b"1,A", b"2,B"]),
        (4, "jobs.csv", [b"1,A", b"2,B\r"]),
        (5, "jobs.csv", [b"1,A", b"2,B"]),
        (6, "jobs.csv", []),
        (7, "jobs.csv", []),
    ])
    assert found(feed_checks.duplicate_landing_files(files, lines)) == [(1, 9), (5, 9)]


def test_drops_are_summed_up(spark):
    files, lines = feed(spark, [(1, "jobs.csv", [b"1,A", b""]), (2, "Jobs.csv", [b"1,A"]), (3, "jobs.csv", [])])
    first = dt.datetime(2021, 1, 1)
    assert found(feed_checks.landing_drop_summary(files, lines)) == [
        (1, "drop", 3, 2, 1, 3, first, first + dt.timedelta(minutes=2))
    ]


def test_plain_lines_split_at_every_comma(spark, scratch):
    files = make_landing(spark, scratch, [
        (1, 1, "jobs.csv", b'1,"a,b"\r\n\n2,'),
        (2, 1, "departments.csv", b"1,A\n2,\xff\n"),  # one bad line takes the file out
        (3, 1, "notes.txt", b"free text\n"),
    ])
    lines = plain_csv_lines(read_folder_lines(spark, scratch, files)).collect()
    assert sorted((r.file_id, r.line_no, r.fields) for r in lines) == [
        (1, 1, ["1", '"a', 'b"']), (1, 2, [""]), (1, 3, ["2", ""]), (3, 1, ["free text"]),
    ]


def test_hires_with_names(spark):
    hires = spark.createDataFrame([(1, "A", "t", 1, 9), (2, None, None, None, 2)], HIRES)
    departments = spark.createDataFrame([(1, "Sales")], TABLES["departments"].schema)
    jobs = spark.createDataFrame([(2, "Cook")], TABLES["jobs"].schema)
    assert found(reports.hires_enriched(hires, departments, jobs)) == [
        (1, "A", "t", 1, "Sales", 9, None), (2, None, None, None, None, 2, "Cook"),
    ]


def test_a_year_ends_at_midnight_utc(spark):
    times = [
        "2021-01-01T00:00:00Z", "2020-12-31T23:59:59Z", "2021-01-01T01:00:00+02:00", "2020-12-31T23:00:00-02:00",
        "2021-12-31", "2022-01-01", "2021-02-30", "2021/03/03", None,
    ]
    hires = spark.createDataFrame([(i, "A", t, 1, 1) for i, t in enumerate(times)], HIRES)
    assert [r[0] for r in found(reports.hires_of_year(hires, 2021))] == [0, 3, 4]
    assert found(reports.hire_year_shift(hires)) == [(2, times[2], 2021, 2020), (3, times[3], 2020, 2021)]
