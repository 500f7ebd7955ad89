"""Repairs of hires and dimensions: departments found from jobs, and names entered twice made one."""

from __future__ import annotations

import os
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.sources.tables import TABLES, append_rows, read_table

# Unicode white space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def infer_departments(hires: DataFrame) -> DataFrame:
    """The department of hires without one, where their job is only ever hired into one department.

    Returns ``id``, ``job_id``, ``inferred_department_id`` (NULL if the job's hires
    name no department or several) and ``supporting_hires``. Jobs are added up
    first, so a job with a large share of the hires is no burden to one task.
    """
    per_job = hires.where("department_id IS NOT NULL AND job_id IS NOT NULL").groupBy("job_id").agg(
        F.min("department_id").alias("inferred_department_id"),
        F.max("department_id").alias("last"),
        F.count("*").alias("supporting_hires"),
    )
    sure = per_job.where("inferred_department_id = last").drop("last")
    return hires.where("department_id IS NULL").select("id", "job_id").join(sure, "job_id", "left").select(
        "id", "job_id", "inferred_department_id", F.coalesce("supporting_hires", F.lit(0)).cast("bigint").alias("supporting_hires")
    )


def comparable_name(name: str | None) -> str | None:
    """A name without differences of case, width, composition and white space; NULL if nothing is left."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    return _SPACES.sub(" ", folded).strip(" ") or None


def merged_ids(dimension: DataFrame, name: str) -> DataFrame:
    """Each ``id`` whose name an earlier row has too, in any spelling, with the smallest such id, ``merged_into``."""

    @F.pandas_udf("string")
    def comparable(names: pd.Series) -> pd.Series:
        return names.map(comparable_name).astype(object)

    named = dimension.select("id", comparable(name).alias("name")).where("name IS NOT NULL")
    first = named.groupBy("name").agg(F.min("id").alias("merged_into"))
    return named.join(first, "name").where("id <> merged_into").select("id", "merged_into")


def merge_dimension_copies(spark: SparkSession, store_dir: str, target_dir: str) -> DataFrame:
    """Merge departments and jobs entered more than once; returns every hire's ``id`` with the ids that remain.

    Writes the merged ``departments`` and ``jobs`` tables and ``merged_ids.parquet``
    (``table_name``, ``id``, ``merged_into``) to the new folder ``target_dir``. Of
    rows with the same name the one with the smallest id remains, unchanged.
    Empty names are not merged, and ids without a dimension row stay.
    """
    path = os.path.join(target_dir, "merged_ids.parquet")
    found = [
        merged_ids(read_table(spark, store_dir, t), TABLES[t].columns[1]).select(F.lit(t).alias("table_name"), "id", "merged_into")
        for t in ("departments", "jobs")
    ]
    found[0].union(found[1]).write.parquet(path)
    merged = spark.read.schema("table_name string, id bigint, merged_into bigint").parquet(path)
    hires = read_table(spark, store_dir, "hired_employees").select("id", "department_id", "job_id")
    for table, column in (("departments", "department_id"), ("jobs", "job_id")):
        own = merged.where(F.col("table_name") == table)
        append_rows(read_table(spark, store_dir, table).join(own, "id", "left_anti"), target_dir, table, mode="errorifexists")
        hires = hires.join(own.select(F.col("id").alias(column), "merged_into"), column, "left")
        hires = hires.withColumn(column, F.coalesce("merged_into", column)).drop("merged_into")
    return hires.select("id", "department_id", "job_id")
