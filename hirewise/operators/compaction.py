"""Rewrite a store whose tables have grown into many small files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hirewise.sources.tables import TABLES, append_rows, folder_bytes, read_table, table_path


def compact_store(spark: SparkSession, store_dir: str, target_dir: str, file_bytes: int = 256 << 20) -> None:
    """Write the store's tables to the new folder ``target_dir``, in files of about ``file_bytes``.

    Rows are unchanged and ordered by id, so that lookups skip most files. The
    old store stays whole: readers and loads move to the new one once this
    returns, and after a stop it is run again with another folder.
    """
    for table, spec in TABLES.items():
        files = -(-folder_bytes(spark, table_path(store_dir, table)) // file_bytes)
        rows = read_table(spark, store_dir, table).repartitionByRange(max(files, 1), F.col(spec.key))
        append_rows(rows.sortWithinPartitions(spec.key), target_dir, table, mode="errorifexists")
