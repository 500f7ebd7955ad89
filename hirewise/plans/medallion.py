"""Bronze, silver and gold build over the landing folder and the store.

* bronze: every line of a routed landing file as it came, with its file, table
  and line number, blank and unreadable lines included;
* silver: the typed, keyed store after the folder loader has taken every drop,
  with hires also written with their parsed hire time and the file they came
  from, partitioned by ``hire_year``; the loader checks the keys it adds;
* gold: the quarterly and above-mean reports of a year over imputed silver
  hires. Imputation happens on the way to gold and is never written back to silver.

Bronze and silver grow by one ``run=...`` folder per committed load. A folder is
written whole or not at all and never again, so a refresh writes new rows only
and one after a stop adds what is missing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewise.functions.dates import hire_timestamp, text_quarter, utc_year, with_hire_time
from hirewise.operators.quality import IMPUTE_DEFAULTS
from hirewise.plans import reports
from hirewise.plans.folder import folder_load
from hirewise.plans.jobs import write_silver_hires
from hirewise.plans.load_log import STATUS_SCHEMA, path_exists, runs_in, staged_rows
from hirewise.sources.landing import read_folder_lines, target_table
from hirewise.sources.tables import read_table


def imputed_year_hires(silver_hires: DataFrame, year: int, keep: Sequence[str] = ()) -> DataFrame:
    """Silver hires of one year after imputation, reduced to what the reports need and the columns to ``keep``.

    Imputation fills a NULL or empty hire time with a fixed date and NULL keys
    with 0, and is applied here on the way to gold. The parsed year and
    quarter come from silver, so the year filter prunes the ``hire_year``
    partitions: only the year asked for is read, plus the partition of hires
    without a readable time, whose imputed date may fall in that year.
    """
    default = F.lit(IMPUTE_DEFAULTS["datetime"])
    default_year = utc_year(hire_timestamp(default))
    default_quarter = text_quarter(default)
    missing = F.col("datetime").isNull() | (F.col("datetime") == "")
    return (
        silver_hires.where((F.col("hire_year") == F.lit(year)) | F.col("hire_year").isNull())
        .select(
            F.coalesce("department_id", F.lit(IMPUTE_DEFAULTS["department_id"]).cast("bigint")).alias(
                "department_id"
            ),
            F.coalesce("job_id", F.lit(IMPUTE_DEFAULTS["job_id"]).cast("bigint")).alias("job_id"),
            F.when(missing, default_year).otherwise(F.col("hire_year")).alias("year"),
            F.when(missing, default_quarter).otherwise(F.col("hire_quarter")).alias("quarter"),
            *keep,
        )
        .where(F.col("year") == F.lit(year))
    )


def _log_dir(lake_dir: str) -> str:
    return os.path.join(lake_dir, "_load_log")


def _silver_dir(lake_dir: str) -> str:
    return os.path.join(lake_dir, "silver", "hired_employees.parquet")


def _written(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, os.path.join(folder, "_SUCCESS"))


def refresh_layers(spark: SparkSession, landing_root: str, manifest: DataFrame, store_dir: str, lake_dir: str) -> None:
    """Load the drops that have no status yet and add their rows to bronze and silver."""
    silver_dir, bronze_dir = _silver_dir(lake_dir), os.path.join(lake_dir, "bronze", "lines.parquet")
    given = os.path.join(silver_dir, "run=given")
    if not _written(spark, given):
        hires = read_table(spark, store_dir, "hired_employees").withColumn("file_id", F.lit(None).cast("bigint"))
        write_silver_hires(with_hire_time(hires), given)
    folder_load(spark, landing_root, manifest, store_dir, _log_dir(lake_dir))
    routed = manifest.withColumn("table", target_table("file_name")).where("table IS NOT NULL")
    for run in runs_in(spark, _log_dir(lake_dir)):
        name = f"run={os.path.basename(run)}"
        silver, bronze = os.path.join(silver_dir, name), os.path.join(bronze_dir, name)
        if not _written(spark, silver):
            write_silver_hires(with_hire_time(spark.read.parquet(os.path.join(run, "hired_employees"))), silver)
        if not _written(spark, bronze):
            loaded = spark.read.schema(STATUS_SCHEMA).parquet(os.path.join(run, "status")).select("file_id")
            lines = read_folder_lines(spark, landing_root, routed.join(loaded, "file_id", "left_semi"), line_sep="\n")
            lines.select("file_id", "file_name", "table", "line_no", "raw", "valid_utf8").write.mode("overwrite").parquet(bronze)


def silver_hires(spark: SparkSession, store_dir: str, lake_dir: str) -> DataFrame:
    """All silver hires: the given ones, whose ``file_id`` is NULL, and those loaded since."""
    hires = read_table(spark, store_dir, "hired_employees").withColumn("file_id", F.lit(None).cast("bigint"))
    return spark.read.schema(with_hire_time(hires).schema).parquet(_silver_dir(lake_dir))


def build(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    store_dir: str,
    lake_dir: str,
    year: int = 2021,
) -> DataFrame:
    """Build the three layers under ``lake_dir``, or bring them up to date; ``store_dir`` is the silver store.

    Once the layers exist, only :func:`build` may load into the store. Returns
    the gold quarterly report.
    """
    refresh_layers(spark, landing_root, manifest, store_dir, lake_dir)
    departments = read_table(spark, store_dir, "departments")
    jobs = read_table(spark, store_dir, "jobs")
    counted = imputed_year_hires(silver_hires(spark, store_dir, lake_dir), year)
    quarterly = os.path.join(lake_dir, "gold", "hires_by_quarter.parquet")
    above = os.path.join(lake_dir, "gold", "departments_above_mean.parquet")
    reports.quarterly_from_counted(counted, departments, jobs, ["department", "job"]).orderBy(
        F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first()
    ).write.mode("overwrite").parquet(quarterly)
    (
        reports.counts_with_mean_from_counted(counted, departments)
        .where(F.col("total_hired") > F.col("mean_hired"))
        .select("id", "department", "total_hired")
        .orderBy(F.desc("total_hired"), "id")
        .write.mode("overwrite")
        .parquet(above)
    )
    return spark.read.parquet(quarterly).orderBy(
        F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first()
    )


def report_changes(spark: SparkSession, manifest: DataFrame, store_dir: str, lake_dir: str, year: int = 2021) -> DataFrame:
    """How each loaded drop changed the gold quarterly report.

    Returns ``drop_id``, ``department``, ``job``, ``quarter``, ``hires_before`` and
    ``hires_after`` where these differ. A hire counts from the drop on with which
    both it and its job are there; until its department arrives it counts under
    NULL. So every hire gives one or two changes, however many drops there were,
    and all drops are worked out at once from counts per id.
    """
    drops = manifest.groupBy("drop_id").agg(F.min("arrived_at").alias("drop_at"))
    came = manifest.select("file_id", "drop_id").join(drops, "drop_id").select(
        "file_id", F.struct("drop_at", "drop_id").alias("came")
    )

    def names(table: str, name: str) -> DataFrame:
        """The dimension's names with the drop each row came with, NULL for rows given at the start."""
        loaded = staged_rows(spark, _log_dir(lake_dir), table, "id bigint, file_id bigint").join(came, "file_id")
        rows = read_table(spark, store_dir, table).join(loaded.select("id", "came"), "id", "left")
        return rows.select(F.col("id").alias(f"{name}_id"), name, F.col("came").alias(f"{name}_came"))

    silver = silver_hires(spark, store_dir, lake_dir)
    hires = imputed_year_hires(silver, year, keep=["file_id"]).groupBy("department_id", "job_id", "quarter", "file_id").count()
    counts = hires.join(came, "file_id", "left").join(names("jobs", "job"), "job_id").join(
        names("departments", "department"), "department_id", "left"
    )
    begins = F.greatest("came", "job_came")  # NULL, the start, comes before all drops
    late = F.col("department_came").isNotNull() & (begins.isNull() | (F.col("department_came") > begins))
    change = lambda at, department, hires: F.struct(at.alias("at"), department.alias("department"), hires.alias("change"))
    nobody = F.lit(None).cast("string")
    changes = F.when(late, F.array(
        change(begins, nobody, F.col("count")),
        change(F.col("department_came"), nobody, -F.col("count")),
        change(F.col("department_came"), F.col("department"), F.col("count")),
    )).otherwise(F.array(change(begins, F.col("department"), F.col("count"))))
    summed = (
        counts.select("job", "quarter", F.explode(changes).alias("c")).select("job", "quarter", "c.*")
        .groupBy("at", "department", "job", "quarter").agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("department", "job", "quarter").orderBy(F.col("at").asc_nulls_first())
    after = F.sum("change").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return summed.withColumn("hires_after", after).where("at IS NOT NULL AND change <> 0").select(
        F.col("at.drop_id").alias("drop_id"), "department", "job", "quarter",
        (F.col("hires_after") - F.col("change")).alias("hires_before"), "hires_after",
    )
