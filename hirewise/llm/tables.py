"""Intermediate tables in the cluster's shared folder.

An iterative job writes each step as Parquet and reads it back. That cuts the
lineage, survives lost executors, and lets Spark plan the next join by the
table's true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirewise.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
