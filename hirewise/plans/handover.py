"""Hand a store over as plain CSV files, and take such files into a new store."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.operators.store import declare_tables
from hirewise.plans.folder import load_plain_folder
from hirewise.sources.tables import TABLES, read_table


def csv_record(columns: list[str]) -> Column:
    """A row as one CSV record: NULL is an empty field; quotes stand only where the text needs them."""

    def written(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *[written(c) for c in columns])


def write_csv_store(spark: SparkSession, store_dir: str, target_dir: str) -> None:
    """Write all rows of the store as ``<target_dir>/<number>/<table>.csv``, without headers, in UTF-8.

    Each task writes a file of its own, in a folder of its own. ``target_dir`` must
    be new. It holds a file ``_SUCCESS`` once everything is written; after a
    stop, write to another folder.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(target_dir)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.exists(target):
        raise FileExistsError(f"the folder exists already: {target_dir}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    for name, spec in TABLES.items():
        parts = os.path.join(target_dir, "_parts", name)
        rows = read_table(spark, store_dir, name).select(csv_record(spec.columns))
        rows.write.option("compression", "none").option("lineSep", "\n").text(parts)
        found = sorted(f.getPath().getName() for f in system.listStatus(path(parts)))
        for i, part in enumerate(p for p in found if p.startswith("part-")):
            folder = os.path.join(target_dir, f"{i:05d}")
            system.mkdirs(path(folder))
            if not system.rename(path(os.path.join(parts, part)), path(os.path.join(folder, spec.file_name))):
                raise OSError(f"could not name {part} in {folder}")
    system.create(path(os.path.join(target_dir, "_SUCCESS")), False).close()


def load_csv_store(spark: SparkSession, csv_dir: str, store_dir: str, log_dir: str) -> None:
    """Load files of :func:`write_csv_store` into a new store, character by character.

    NULL text comes back as the empty string. A file with a bad record is an error.
    """
    declare_tables(spark, store_dir)
    status = load_plain_folder(spark, csv_dir, store_dir, log_dir, keep_cr=True)
    bad = [f"{r['folder']}/{r['file_name']}: {r['reason']}" for r in status.where("status != 'loaded'").limit(20).collect()]
    if bad:
        raise ValueError(f"not loaded whole: {', '.join(bad)}")


def hand_over(spark: SparkSession, store_dir: str, work_dir: str) -> DataFrame:
    """Write the store as CSV below ``work_dir``, load it back and return the hires that arrive."""
    csv_dir, received = os.path.join(work_dir, "csv"), os.path.join(work_dir, "store")
    write_csv_store(spark, store_dir, csv_dir)
    load_csv_store(spark, csv_dir, received, os.path.join(work_dir, "log"))
    return read_table(spark, received, "hired_employees")
