import os

import duckdb
import pytest

from hirewise.plans import reports
from hirewise.sources.tables import read_table
from tests.fixture import frames


def test_hires_by_quarter_golden(spark):
    h, d, j = frames(spark)
    got = [tuple(r) for r in reports.hires_by_quarter(h, d, j).collect()]
    assert got == [
        (None, "Data Analyst", 0, 0, 2, 0),
        ("Engineering", "Data Analyst", 0, 0, 1, 0),
        ("Engineering", "Software Engineer", 2, 1, 0, 0),
        ("Marketing", "Data Analyst", 0, 0, 0, 1),
        ("Sales", "Recruiter", 0, 2, 0, 0),
        ("analytics", "Data Analyst", 1, 0, 0, 0),
    ]


def test_long_form_sums_to_wide(spark):
    h, d, j = frames(spark)
    wide = {(r[0], r[1]): r[2:] for r in reports.hires_by_quarter(h, d, j).collect()}
    long = reports.hires_by_quarter_long(h, d, j).collect()
    assert len(long) == 7
    for r in long:
        assert wide[(r.department, r.job)][r.quarter - 1] == r.employees


def test_departments_above_mean_golden(spark):
    h, d, _ = frames(spark)
    assert [tuple(r) for r in reports.departments_above_mean(h, d).collect()] == [(1, "Engineering", 5)]
    counts = {r.id: (r.total_hired, r.mean_hired) for r in reports.department_hire_counts(h, d).collect()}
    assert counts == {1: (5, 2.0), 2: (1, 2.0), 3: (1, 2.0), 4: (1, 2.0), 6: (2, 2.0)}


def test_all_years_rows_equal_single_year(spark):
    h, d, j = frames(spark)
    all_years = reports.hires_by_quarter_all_years(h, d, j)
    for year in (2020, 2021):
        one = [tuple(r) for r in reports.hires_by_quarter(h, d, j, year).collect()]
        part = [tuple(r)[1:] for r in all_years.where(f"year = {year}").collect()]
        assert one == part
    above = reports.departments_above_mean_all_years(h, d).where("year = 2021").collect()
    assert [(r.id, r.total_hired) for r in above] == [(1, 5)]


def test_multi_department_jobs_and_pairs(spark):
    h, _, _ = frames(spark)
    assert sorted(tuple(r) for r in reports.multi_department_jobs(h).collect()) == [(1, 2), (2, 4), (3, 2)]
    pairs = sorted(tuple(r) for r in reports.multi_department_job_pairs(h).collect())
    assert pairs == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 6), (2, 99), (3, 3), (3, 4)]


def test_report_coverage_law(spark):
    h, d, j = frames(spark)
    cov = reports.report_coverage(h, d, j).collect()
    cells = sum(sum(r[2:]) for r in reports.hires_by_quarter(h, d, j).collect())
    assert sum(r.in_quarterly for r in cov) == cells
    assert sum(r.in_above_mean for r in cov) == 10


def test_dimension_rows_without_hires(spark):
    h, d, j = frames(spark)
    got = sorted(tuple(r) for r in reports.dimension_rows_without_hires(h, d, j).collect())
    assert got == [("departments", 5, "Legal")]


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("departments", "jobs", "hired_employees"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", ["hires_by_quarter", "departments_above_mean"])
def test_reports_match_their_sql(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.001")
    sql_path = os.path.join(os.path.dirname(reports.__file__), f"{name}.sql")
    with open(sql_path) as f:
        expected = [tuple(r) for r in _duck(sf).execute(f.read()).fetchall()]
    h, d, j = (read_table(spark, sf, t) for t in ("hired_employees", "departments", "jobs"))
    if name == "hires_by_quarter":
        got = [tuple(r) for r in reports.hires_by_quarter(h, d, j).collect()]
        assert got == expected
    else:
        got = reports.departments_above_mean(h, d).collect()
        assert sorted(tuple(r) for r in got) == sorted(expected)
        totals = [r.total_hired for r in got]
        assert totals == sorted(totals, reverse=True)


def test_partition_count_does_not_change_results(spark):
    h, d, j = frames(spark)
    a = [tuple(r) for r in reports.hires_by_quarter(h.repartition(1), d, j).collect()]
    b = [tuple(r) for r in reports.hires_by_quarter(h.repartition(7), d, j).collect()]
    assert a == b
