"""Runnable jobs: each reads its tables from a folder and returns a DataFrame.

A tables folder holds ``<table>.parquet`` for the store tables
(``departments``, ``jobs``, ``hired_employees``) and the landing feed
(``landing_files``, ``landing_lines``). Jobs that write a side table (a
quarantine, a partitioned silver table) put it under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.functions.dates import with_hire_time
from hirewise.operators import quality, store
from hirewise.plans import dimensions, feed_checks, handover, history, reports
from hirewise.session import new_work_dir
from hirewise.sources.landing import read_landing_feed, route_by_file_name
from hirewise.sources.tables import read_table


def _hdj(spark, d):
    return (
        read_table(spark, d, "hired_employees"),
        read_table(spark, d, "departments"),
        read_table(spark, d, "jobs"),
    )


# Reports -------------------------------------------------------------------


def hires_by_quarter_long(spark: SparkSession, d: str, year: int = 2021) -> DataFrame:
    h, dep, j = _hdj(spark, d)
    return reports.hires_by_quarter_long(h, dep, j, year)


def hires_by_quarter_all_years(spark: SparkSession, d: str) -> DataFrame:
    h, dep, j = _hdj(spark, d)
    return reports.hires_by_quarter_all_years(h, dep, j)


def departments_above_mean_all_years(spark: SparkSession, d: str) -> DataFrame:
    h, dep, _ = _hdj(spark, d)
    return reports.departments_above_mean_all_years(h, dep)


def department_hire_counts(spark: SparkSession, d: str, year: int = 2021) -> DataFrame:
    h, dep, _ = _hdj(spark, d)
    return reports.department_hire_counts(h, dep, year)


def multi_department_jobs(spark: SparkSession, d: str) -> DataFrame:
    return reports.multi_department_jobs(read_table(spark, d, "hired_employees"))


def multi_department_job_pairs(spark: SparkSession, d: str) -> DataFrame:
    return reports.multi_department_job_pairs(read_table(spark, d, "hired_employees"))


def departments_per_job(spark: SparkSession, d: str) -> DataFrame:
    return reports.departments_per_job(read_table(spark, d, "hired_employees"))


def hires_enriched(spark: SparkSession, d: str) -> DataFrame:
    h, dep, j = _hdj(spark, d)
    return reports.hires_enriched(h, dep, j)


def hires_of_year(spark: SparkSession, d: str, year: int = 2021) -> DataFrame:
    return reports.hires_of_year(read_table(spark, d, "hired_employees"), year)


def report_coverage(spark: SparkSession, d: str, year: int = 2021) -> DataFrame:
    h, dep, j = _hdj(spark, d)
    return reports.report_coverage(h, dep, j, year)


def dimension_rows_without_hires(spark: SparkSession, d: str, year: int = 2021) -> DataFrame:
    h, dep, j = _hdj(spark, d)
    return reports.dimension_rows_without_hires(h, dep, j, year)


def hiring_trend(spark: SparkSession, d: str) -> DataFrame:
    h, dep, _ = _hdj(spark, d)
    return reports.hiring_trend(h, dep)


def hires_by_quarter_drift(spark: SparkSession, d: str, year: int = 2021) -> DataFrame:
    return reports.hires_by_quarter_drift(*_hdj(spark, d), year)


# Data quality --------------------------------------------------------------


def column_profile(spark: SparkSession, d: str) -> DataFrame:
    out = None
    for t in ("departments", "jobs", "hired_employees"):
        p = quality.column_profile(read_table(spark, d, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def impute_hires(spark: SparkSession, d: str) -> DataFrame:
    return quality.impute_hires(read_table(spark, d, "hired_employees"))


def rows_with_nulls(spark: SparkSession, d: str) -> DataFrame:
    return quality.rows_with_nulls(read_table(spark, d, "hired_employees"))


def rows_with_empties(spark: SparkSession, d: str) -> DataFrame:
    return quality.rows_with_empties(read_table(spark, d, "hired_employees"))


def empty_to_null(spark: SparkSession, d: str) -> DataFrame:
    return quality.empty_to_null(read_table(spark, d, "hired_employees"))


def orphan_references(spark: SparkSession, d: str) -> DataFrame:
    h, dep, j = _hdj(spark, d)
    return quality.orphan_references(h, dep, j)


def duplicate_hire_content(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_hire_content(read_table(spark, d, "hired_employees"))


def hire_time_shape_counts(spark: SparkSession, d: str) -> DataFrame:
    return quality.hire_time_shape_counts(read_table(spark, d, "hired_employees"))


def column_distinct_estimates(spark: SparkSession, d: str) -> DataFrame:
    return quality.column_distinct_estimates(read_table(spark, d, "hired_employees"))


def shared_dimension_names(spark: SparkSession, d: str) -> DataFrame:
    a = quality.shared_dimension_names(read_table(spark, d, "departments"), "departments", "department")
    b = quality.shared_dimension_names(read_table(spark, d, "jobs"), "jobs", "job")
    return a.unionByName(b)


def store_key_violations(spark: SparkSession, d: str) -> DataFrame:
    return store.store_key_violations(spark, d)


def unparseable_hire_times(spark: SparkSession, d: str) -> DataFrame:
    """Unreadable hire times, written to a quarantine table and read back."""
    bad = quality.unparseable_hire_times(read_table(spark, d, "hired_employees"))
    path = os.path.join(new_work_dir(spark, "quarantine"), "unparseable_hire_times.parquet")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def silver_hires(spark: SparkSession, d: str) -> DataFrame:
    """Hires with parsed time, UTC year and text quarter, written partitioned by year."""
    h = with_hire_time(read_table(spark, d, "hired_employees"))
    path = os.path.join(new_work_dir(spark, "silver"), "hired_employees.parquet")
    write_silver_hires(h, path)
    return spark.read.parquet(path).select(
        "id", "name", "datetime", "department_id", "job_id", "hire_ts",
        F.col("hire_year").cast("int").alias("hire_year"), "hire_quarter",
    )


def write_silver_hires(silver: DataFrame, path: str) -> None:
    """Write silver hires partitioned by hire_year.

    Rebalancing brings a year together and splits a large one over several
    tasks by its measured size, so files are neither tiny nor huge and each hire
    time is parsed once.
    """
    silver.hint("rebalance", "hire_year").write.mode("overwrite").partitionBy("hire_year").parquet(path)


# Store ---------------------------------------------------------------------


def table_scan(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "hired_employees")


def table_preview(spark: SparkSession, d: str, n: int = 5) -> DataFrame:
    return store.table_preview(read_table(spark, d, "hired_employees"), n)


def declare_tables(spark: SparkSession, d: str) -> DataFrame:
    return store.declare_tables(spark, d)


# Landing feed --------------------------------------------------------------


def route_files(spark: SparkSession, d: str) -> DataFrame:
    files, _ = read_landing_feed(spark, d)
    return route_by_file_name(files)


def bad_line_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Lines the upload rules cannot take; raw bytes go to a quarantine table."""
    files, lines = read_landing_feed(spark, d)
    bad = feed_checks.bad_line_reasons(files, lines).select("file_id", "line_no", "reason", "content")
    path = os.path.join(new_work_dir(spark, "quarantine"), "bad_lines.parquet")
    bad.write.parquet(path)
    return spark.read.parquet(path).select("file_id", "line_no", "reason")


def upload_duplicate_hires(spark: SparkSession, d: str) -> DataFrame:
    files, lines = read_landing_feed(spark, d)
    return feed_checks.upload_duplicate_hires(read_table(spark, d, "hired_employees"), files, lines)


def incoming_ids_already_stored(spark: SparkSession, d: str) -> DataFrame:
    files, lines = read_landing_feed(spark, d)
    return feed_checks.incoming_ids_already_stored(spark, d, files, lines)


def ignored_dimension_updates(spark: SparkSession, d: str) -> DataFrame:
    files, lines = read_landing_feed(spark, d)
    return feed_checks.ignored_dimension_updates(
        read_table(spark, d, "departments"), read_table(spark, d, "jobs"), files, lines
    )


def dimension_history(spark: SparkSession, d: str) -> DataFrame:
    files, lines = read_landing_feed(spark, d)
    return history.dimension_history(read_table(spark, d, "departments"), read_table(spark, d, "jobs"), files, lines)


def duplicate_landing_files(spark: SparkSession, d: str) -> DataFrame:
    files, lines = read_landing_feed(spark, d)
    return feed_checks.duplicate_landing_files(files, lines)


def hires_by_quarter_legacy_dates(spark: SparkSession, d: str, year: int = 2021) -> DataFrame:
    h, dep, j = _hdj(spark, d)
    return reports.hires_by_quarter_legacy_dates(h, dep, j, year)


def hire_year_shift(spark: SparkSession, d: str) -> DataFrame:
    return reports.hire_year_shift(read_table(spark, d, "hired_employees"))


def landing_drop_summary(spark: SparkSession, d: str) -> DataFrame:
    files, lines = read_landing_feed(spark, d)
    return feed_checks.landing_drop_summary(files, lines)


# Repairs -------------------------------------------------------------------


def infer_departments(spark: SparkSession, d: str) -> DataFrame:
    return dimensions.infer_departments(read_table(spark, d, "hired_employees"))


def merge_dimension_copies(spark: SparkSession, d: str) -> DataFrame:
    """Merged dimensions in a new work folder; every hire with the ids that remain."""
    return dimensions.merge_dimension_copies(spark, d, new_work_dir(spark, "merged"))


def store_handover(spark: SparkSession, d: str) -> DataFrame:
    """The store written as CSV files and loaded back, in a new work folder; the hires that arrive."""
    return handover.hand_over(spark, d, new_work_dir(spark, "handover"))
