"""The three store tables: their fixed schemas, keys, CSV file names and readers.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files). Tables are always
read with their declared schema, never an inferred one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A store table: name, schema, key column and the CSV file name routed to it."""

    name: str
    schema: T.StructType
    key: str
    file_name: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DEPARTMENTS = TableSpec(
    "departments",
    T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("department", T.StringType())]
    ),
    "id",
    "departments.csv",
)
JOBS = TableSpec(
    "jobs",
    T.StructType([T.StructField("id", T.LongType()), T.StructField("job", T.StringType())]),
    "id",
    "jobs.csv",
)
HIRED_EMPLOYEES = TableSpec(
    "hired_employees",
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("datetime", T.StringType()),
            T.StructField("department_id", T.LongType()),
            T.StructField("job_id", T.LongType()),
        ]
    ),
    "id",
    "hired_employees.csv",
)

TABLES: dict[str, TableSpec] = {s.name: s for s in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}

# Landing file name -> target table; the match is exact.
FILE_ROUTES: dict[str, str] = {s.file_name: s.name for s in TABLES.values()}


def table_path(store_dir: str, table: str) -> str:
    """Location of a table inside a store folder."""
    return os.path.join(store_dir, f"{table}.parquet")


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def read_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Full scan of a store table with its declared schema; no order is promised."""
    spec = TABLES[table]
    return spark.read.schema(spec.schema).parquet(table_path(store_dir, table))


def append_rows(rows: DataFrame, store_dir: str, table: str, mode: str = "append") -> None:
    """Write rows to a store table, with a Bloom filter on the key in every row group.

    Files of a store overlap in their range of ids. The filters let a lookup
    skip those that do not hold the id.
    """
    writer = rows.write.mode(mode).option(f"parquet.bloom.filter.enabled#{TABLES[table].key}", "true")
    writer.parquet(table_path(store_dir, table))


def stored_keys(spark: SparkSession, tables_dir: str, name: str, ids: DataFrame) -> DataFrame:
    """The rows' ``id`` of a stored table that are among ``ids``, as often as they are stored.

    Only the range of ``ids`` is scanned, and a small ``ids`` is broadcast, so a
    large store is not shuffled. ``ids`` is read twice and should be materialised.
    """
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    stored = read_table(spark, tables_dir, name).select("id")
    return stored.where(F.lit(False) if low is None else F.col("id").between(low, high)).join(ids, "id", "left_semi")
