"""Hiring reports.

Each report is a function from DataFrames to a DataFrame, so it can run on the
store, on a stream's micro-batch or on test rows. The ``*_from_store`` variants
read the store tables from a folder.

Plan shape: hires are filtered by the parsed UTC year first, then joined to the
two dimension tables. The dimensions are small and fixed, so Spark broadcasts
them (their size is checked by ``spark.sql.autoBroadcastJoinThreshold``; above
it the joins fall back to shuffle joins). Counts are computed with one
aggregate, which Spark splits into a map-side partial and a final step, so a
department holding a large share of hires never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewise.functions.dates import hire_timestamp, text_quarter, utc_date, utc_year
from hirewise.functions.legacy_dates import legacy_quarter, legacy_year
from hirewise.session import ensure_checkpoint_dir
from hirewise.sources.tables import read_table

QUARTERS = (1, 2, 3, 4)


def _written_near(year: int) -> F.Column:
    """A range of text that holds every hire time of the UTC year; Parquet skips the rest.

    An offset moves a time into another year by less than a day.
    """
    return (F.col("datetime") >= f"{year - 1:04d}-12-30") & (F.col("datetime") < f"{year + 1:04d}-01-03")


def counted_hires(hires: DataFrame, year: int | None = 2021) -> DataFrame:
    """Hires with a valid hire time, with ``year`` (UTC) and ``quarter`` (from the text).

    With ``year`` set, only that year's hires are kept.
    """
    ts = hire_timestamp("datetime")
    if year is not None:
        hires = hires.where(_written_near(year))
    out = hires.select(
        "id",
        "department_id",
        "job_id",
        utc_year(ts).alias("year"),
        text_quarter("datetime").alias("quarter"),
    )
    return out.where(F.col("year").isNotNull() if year is None else F.col("year") == F.lit(year))


def _with_names(counted: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Counted hires with job title (unmatched jobs dropped) and department name (NULL if unmatched)."""
    d = departments.select(F.col("id").alias("department_id"), "department")
    j = jobs.select(F.col("id").alias("job_id"), "job")
    return counted.join(j, "job_id", "inner").join(d, "department_id", "left")


def _quarter_long(hires, departments, jobs, year, keys):
    joined = _with_names(counted_hires(hires, year), departments, jobs)
    return joined.groupBy(*keys).agg(F.count("*").alias("employees"))


def _quarter_wide(hires, departments, jobs, year, keys):
    return quarterly_from_counted(counted_hires(hires, year), departments, jobs, keys)


def quarterly_from_counted(counted: DataFrame, departments: DataFrame, jobs: DataFrame, keys):
    """Quarter counts per ``keys`` from hires already reduced to department_id, job_id, quarter."""
    return _with_names(counted, departments, jobs).groupBy(*keys).agg(
        *[F.count_if(F.col("quarter") == q).alias(f"Q{q}") for q in QUARTERS]
    )


def hires_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """Hires of one year per department name and job title, split by quarter.

    Department names and job titles compare exactly, so ids sharing a name merge.
    Hires without a matching department form a NULL department; hires without a
    matching job are left out. Ordered by department, then job, NULL first.
    """
    return _quarter_wide(hires, departments, jobs, year, ["department", "job"]).orderBy(
        F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first()
    )


def hires_by_quarter_long(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """One row per department, job and quarter with at least one hire in the year."""
    out = _quarter_long(hires, departments, jobs, year, ["department", "job", "quarter"])
    return out.select("department", "job", "quarter", "employees")


def hires_by_quarter_all_years(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """The quarterly report for every year at once, keyed by UTC year."""
    out = _quarter_wide(hires, departments, jobs, None, ["year", "department", "job"])
    return out.orderBy(
        "year", F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first()
    )


def department_hire_counts(
    hires: DataFrame, departments: DataFrame, year: int = 2021
) -> DataFrame:
    """Hires of one year per existing department, with the mean over hiring departments.

    Only department ids that match a department row count; jobs are not checked.
    ``mean_hired`` averages ``total_hired`` over the returned rows.
    """
    return _counts_with_mean(hires, departments, year).select(
        "id", "department", "total_hired", "mean_hired"
    )


def _department_counts(hires, departments, year, extra_keys):
    return department_counts_from_counted(counted_hires(hires, year), departments, extra_keys)


def department_counts_from_counted(counted: DataFrame, departments: DataFrame, extra_keys):
    """Hires per existing department (and ``extra_keys``) from already counted hires."""
    h = counted
    per_id = h.groupBy(*extra_keys, "department_id").agg(F.count("*").alias("total_hired"))
    d = departments.select(F.col("id"), "department")
    return per_id.join(d, per_id["department_id"] == d["id"], "inner").select(
        *extra_keys, "id", "department", "total_hired"
    )


def _counts_with_mean(hires, departments, year):
    return counts_with_mean_from_counted(counted_hires(hires, year), departments)


def counts_with_mean_from_counted(counted: DataFrame, departments: DataFrame) -> DataFrame:
    """Per (year, department) counts with the year's mean over hiring departments.

    The hires are scanned once: the mean is a window over the aggregated
    counts, partitioned by year, so each window partition holds at most one row
    per department (bounded by the dimension table), never hire rows.
    """
    counts = department_counts_from_counted(counted, departments, ["year"])
    return counts.withColumn("mean_hired", F.avg("total_hired").over(Window.partitionBy("year")))


def departments_above_mean(
    hires: DataFrame, departments: DataFrame, year: int = 2021
) -> DataFrame:
    """Departments whose hires in the year exceed the mean over departments that hired.

    Departments without hires that year do not enter the mean; the comparison
    is strict. Hires are counted per department id before the join, so the join
    sees one row per department. Ordered by total_hired descending, then id.
    """
    return (
        _counts_with_mean(hires, departments, year)
        .where(F.col("total_hired") > F.col("mean_hired"))
        .select("id", "department", "total_hired")
        .orderBy(F.desc("total_hired"), "id")
    )


def departments_above_mean_all_years(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """For every UTC year, the departments above that year's mean over hiring departments."""
    return (
        _counts_with_mean(hires, departments, None)
        .where(F.col("total_hired") > F.col("mean_hired"))
        .select(F.col("year").cast("int").alias("year"), "id", "department", "total_hired")
        .orderBy("year", F.desc("total_hired"), "id")
    )


def departments_per_job(hires: DataFrame) -> DataFrame:
    """Per job id (NULL as its own group): distinct non-NULL departments and hires."""
    return hires.groupBy("job_id").agg(
        F.count_distinct("department_id").alias("department_count"),
        F.count("*").alias("hires"),
    )


def multi_department_jobs(hires: DataFrame) -> DataFrame:
    """Jobs whose hires fall in more than one department, over all years.

    A check that a job determines its department. NULL job ids form one group;
    department ids count whether or not they match a department.
    """
    return (
        departments_per_job(hires)
        .where(F.col("department_count") > 1)
        .select("job_id", "department_count")
    )


def multi_department_job_pairs(hires: DataFrame) -> DataFrame:
    """The distinct (job_id, department_id) pairs behind jobs found in several departments.

    Rows with a NULL key are left out first.
    """
    pairs = hires.select("job_id", "department_id").dropna().distinct()
    per_job = Window.partitionBy("job_id")
    return (
        pairs.withColumn("n", F.count("*").over(per_job))
        .where(F.col("n") > 1)
        .select("job_id", "department_id")
    )


def hires_enriched(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire with its department name and job title (NULL when unmatched)."""
    d = departments.select(F.col("id").alias("department_id"), "department")
    j = jobs.select(F.col("id").alias("job_id"), "job")
    return (
        hires.join(d, "department_id", "left")
        .join(j, "job_id", "left")
        .select("id", "name", "datetime", "department_id", "department", "job_id", "job")
    )


def hires_of_year(hires: DataFrame, year: int = 2021) -> DataFrame:
    """Hires whose hire time is valid and falls in the UTC year, unchanged."""
    ts = hire_timestamp("datetime")
    return hires.where(_written_near(year)).where(utc_year(ts) == F.lit(year))


def report_coverage(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """Which of a year's hires each report counts.

    ``in_quarterly``: the job id matches a job (the quarterly report counts it).
    ``in_above_mean``: the department id matches a department (the above-mean
    report counts it).
    """
    h = counted_hires(hires, year).select("id", "department_id", "job_id")
    d = departments.select(F.col("id").alias("department_id")).distinct()
    j = jobs.select(F.col("id").alias("job_id")).distinct()
    d = d.withColumn("in_above_mean", F.lit(True))
    j = j.withColumn("in_quarterly", F.lit(True))
    return (
        h.join(j, "job_id", "left")
        .join(d, "department_id", "left")
        .select(
            "id",
            F.coalesce("in_quarterly", F.lit(False)).alias("in_quarterly"),
            F.coalesce("in_above_mean", F.lit(False)).alias("in_above_mean"),
        )
    )


def dimension_rows_without_hires(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """Departments and jobs with no valid hire in the year (the rows the mean leaves out)."""
    ensure_checkpoint_dir(hires.sparkSession)
    # No more rows than departments times jobs; the hires are read once.
    h = counted_hires(hires, year).select("department_id", "job_id").distinct().checkpoint(eager=True)
    used_d = h.select(F.col("department_id").alias("id")).where(F.col("id").isNotNull())
    used_j = h.select(F.col("job_id").alias("id")).where(F.col("id").isNotNull())
    d = departments.join(used_d.distinct(), "id", "left_anti").select(
        F.lit("departments").alias("dimension"), "id", F.col("department").alias("name")
    )
    j = jobs.join(used_j.distinct(), "id", "left_anti").select(
        F.lit("jobs").alias("dimension"), "id", F.col("job").alias("name")
    )
    return d.unionByName(j)


def _store(spark: SparkSession, store_dir: str):
    return (
        read_table(spark, store_dir, "hired_employees"),
        read_table(spark, store_dir, "departments"),
        read_table(spark, store_dir, "jobs"),
    )


def hires_by_quarter_from_store(spark: SparkSession, store_dir: str, year: int = 2021):
    """The quarterly report over the store in ``store_dir``."""
    h, d, j = _store(spark, store_dir)
    return hires_by_quarter(h, d, j, year)


def departments_above_mean_from_store(spark: SparkSession, store_dir: str, year: int = 2021):
    """The above-mean report over the store in ``store_dir``."""
    h, d, _ = _store(spark, store_dir)
    return departments_above_mean(h, d, year)


def hires_by_quarter_legacy_dates(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """The quarterly report with the original store's lenient date reading.

    See :mod:`hirewise.functions.legacy_dates`. Department and job rules are
    those of :func:`hires_by_quarter`; hires whose text quarter falls outside
    1-4 still make their (department, job) row appear, with zero counts.
    """
    h = hires.select(
        "department_id",
        "job_id",
        legacy_year(F.col("datetime")).alias("year"),
        legacy_quarter(F.col("datetime")).alias("quarter"),
    ).where(F.col("year") == F.lit(year))
    d = departments.select(F.col("id").alias("department_id"), "department")
    j = jobs.select(F.col("id").alias("job_id"), "job")
    joined = h.join(j, "job_id", "inner").join(d, "department_id", "left")
    return (
        joined.groupBy("department", "job")
        .agg(*[F.count_if(F.col("quarter") == q).alias(f"Q{q}") for q in QUARTERS])
        .orderBy(F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first())
    )


def hires_by_quarter_drift(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """How the quarterly report changes under the original store's lenient date reading.

    One row per department name, job title and quarter with a hire under either
    reading: ``strict_hires``, ``legacy_hires`` and their ``difference``. Hires
    that either reading puts outside quarters 1 to 4 are left out.
    """
    time = F.col("datetime")
    strict = F.when(utc_year(hire_timestamp(time)) == year, text_quarter(time))
    legacy = F.when(legacy_year(time) == year, legacy_quarter(time))
    read = hires.select("department_id", "job_id", strict.alias("strict"), legacy.alias("legacy"))
    # Both readings take the quarter from the same characters, so a hire has one quarter or none.
    quartered = read.withColumn("quarter", F.coalesce("strict", "legacy")).where(F.col("quarter").isin(*QUARTERS))
    counts = _with_names(quartered, departments, jobs).groupBy("department", "job", "quarter").agg(
        F.count("strict").alias("strict_hires"), F.count("legacy").alias("legacy_hires")
    )
    return counts.withColumn("difference", F.col("legacy_hires") - F.col("strict_hires"))


def hiring_trend(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per department and month, with the running total and the same month a year before.

    Every department with a hire gets every month from the first to the last in
    which any department hired, by the UTC time of the hire. ``hires_year_before``
    is NULL for the first twelve months. Windows run over months, never over hires.
    """
    ensure_checkpoint_dir(hires.sparkSession)
    month = F.trunc(utc_date(hire_timestamp("datetime")), "MM")
    per_id = hires.groupBy("department_id", month.alias("month")).agg(F.count("*").alias("hires")).where("month IS NOT NULL")
    counts = per_id.join(
        departments.select(F.col("id").alias("department_id"), "department"), "department_id"
    ).checkpoint(eager=True)
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    months = counts.select("department_id", "department").distinct().withColumn("month", F.explode(span))
    full = months.join(counts.select("department_id", "month", "hires"), ["department_id", "month"], "left").fillna(0, ["hires"])
    by_month = Window.partitionBy("department_id").orderBy("month")
    return full.select(
        F.col("department_id").alias("id"),
        "department",
        "month",
        "hires",
        F.sum("hires").over(by_month).alias("total_hires"),
        F.lag("hires", 12).over(by_month).alias("hires_year_before"),
    )


def hire_year_shift(hires: DataFrame) -> DataFrame:
    """Hires whose UTC year differs from the year written in the text.

    An offset such as ``+05:00`` on a New Year's night moves the instant into
    the previous UTC year while the quarter stays with the written month; these
    are the hires the year rule moves between yearly reports.
    """
    ts = hire_timestamp("datetime")
    written = F.substring("datetime", 1, 4).try_cast("int")
    return hires.select(
        "id", "datetime", written.alias("written_year"), utc_year(ts).alias("utc_year")
    ).where(F.col("utc_year").isNotNull() & (F.col("utc_year") != F.col("written_year")))
