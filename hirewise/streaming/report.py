"""The quarterly report kept current while hires arrive as a stream.

Hires are read from the store folder as a file stream; departments and jobs
are static and joined to each micro-batch (stream-static joins). The counts
per (department, job) are a streaming aggregation whose state lives in the
checkpoint, so a restart neither loses nor double-counts hires. There is no
watermark: late hires with old dates always count. After each micro-batch the
whole report (one row per department and job pair, bounded by the dimension
sizes) is rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.plans.reports import counted_hires, quarterly_from_counted
from hirewise.sources.tables import HIRED_EMPLOYEES, read_table, table_path


def run_incremental_quarterly_report(
    spark: SparkSession,
    store_dir: str,
    report_dir: str,
    year: int = 2021,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the report stream over the hires present now; returns the report, ordered."""
    # By default the file source skips files a week older than the newest one.
    reader = spark.readStream.schema(HIRED_EMPLOYEES.schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hires = reader.parquet(table_path(store_dir, "hired_employees"))
    d = read_table(spark, store_dir, "departments")
    j = read_table(spark, store_dir, "jobs")
    counts = quarterly_from_counted(counted_hires(hires, year), d, j, ["department", "job"])
    out_path = os.path.join(report_dir, "hires_by_quarter.parquet")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(report_dir, "_stream"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path).orderBy(
        F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first()
    )
