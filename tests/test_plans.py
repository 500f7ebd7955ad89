"""Plan shape checks: the reports stay on the JVM, prune columns and broadcast dimensions."""

import os

import pytest

from hirewise.plans import reports
from hirewise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    return tuple(read_table(spark, sf, t) for t in ("hired_employees", "departments", "jobs"))


@pytest.mark.parametrize(
    "build",
    [
        lambda h, d, j: reports.hires_by_quarter(h, d, j),
        lambda h, d, j: reports.departments_above_mean(h, d),
        lambda h, d, j: reports.hires_by_quarter_all_years(h, d, j),
        lambda h, d, j: reports.departments_above_mean_all_years(h, d),
        lambda h, d, j: reports.department_hire_counts(h, d),
    ],
)
def test_reports_stay_on_the_jvm(tables, build):
    plan = _plan(build(*tables))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_quarterly_scan_reads_three_hire_columns(tables):
    h, d, j = tables
    df = reports.hires_by_quarter(h, d, j)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<datetime:string,department_id:bigint,job_id:bigint>" in text or (
        "name:" not in text.split("hired_employees")[1].split("\n")[0]
    )


def test_mean_reports_scan_hires_once(tables):
    h, d, j = tables
    for df in (
        reports.departments_above_mean(h, d),
        reports.department_hire_counts(h, d),
        reports.departments_above_mean_all_years(h, d),
    ):
        plan = _plan(df)
        assert plan.count("hired_employees.parquet") == 1
        assert "SinglePartition" not in plan


def test_gold_reads_only_the_year_partitions(spark, scratch):
    from hirewise.functions.dates import with_hire_time
    from hirewise.plans.jobs import write_silver_hires
    from hirewise.plans.medallion import imputed_year_hires

    hires = spark.createDataFrame(
        [(1, "a", "2021-03-01", 1, 1), (2, "b", "2020-05-01", 1, 1), (3, "c", "", None, 1)],
        "id bigint, name string, datetime string, department_id bigint, job_id bigint",
    )
    path = os.path.join(scratch, "silver")
    write_silver_hires(with_hire_time(hires), path)
    df = imputed_year_hires(spark.read.parquet(path), 2021)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [((hire_year" in text and "= 2021)" in text
    assert [tuple(r) for r in df.collect()] == [(1, 1, 2021, 1)]
    assert sorted(tuple(r) for r in imputed_year_hires(spark.read.parquet(path), 2020).collect()) == [
        (0, 1, 2020, 4),
        (1, 1, 2020, 2),
    ]
