"""Take a wrongly delivered drop back out of a store that the folder loader filled.

The drop's rows are not all that is wrong: files loaded after it may have lost
rows because it held their ids. So everything decided from the drop on is undone
and judged again without it. What was decided before stays as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.plans.folder import folder_load
from hirewise.plans.load_log import COMMITTED, STATUS_SCHEMA, mark, staged_rows
from hirewise.session import ensure_checkpoint_dir
from hirewise.sources.tables import TABLES, append_rows, read_table


def _loaded_files(spark: SparkSession, manifest: DataFrame, log_dir: str) -> DataFrame:
    """The loaded files' statuses and ``place``: by run, then in the order in which a run takes drops."""
    run = F.regexp_extract("_metadata.file_path", r"/staged/([^/]+)/status/", 1)
    status = staged_rows(spark, log_dir, "status", STATUS_SCHEMA).select("*", run.alias("run"))
    drops = manifest.groupBy("drop_id").agg(F.unix_micros(F.min("arrived_at")).alias("drop_at"))
    files = status.join(manifest.select("file_id", "drop_id"), "file_id").join(drops, "drop_id")
    return files.withColumn("place", F.struct("run", "drop_at", "drop_id"))


def _loaded_rows(spark: SparkSession, log_dir: str, table: str) -> DataFrame:
    """The rows that loads added to a table, with their file."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[table].schema.fields)
    return staged_rows(spark, log_dir, table, f"{columns}, file_id bigint")


def withdraw_drop(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    store_dir: str,
    log_dir: str,
    drop_id: int | str,
    target_dir: str,
    target_log: str,
) -> DataFrame:
    """Write the store as it would be without ``drop_id`` to the new folder ``target_dir``.

    ``store_dir`` was filled by :func:`hirewise.plans.folder.folder_load` with the
    log ``log_dir``; the landing files must still be there. The new store gets the
    load log ``target_log``, in which the drop's files are ``withdrawn`` and never
    load again. Later loads go on with these two folders.

    The old store and log stay whole, so a stop midway harms nothing: run it again
    with other folders. A drop that was never loaded is an error.

    Returns what differs, one row per ``table_name`` and ``id``: ``change`` is
    ``removed``, ``added`` (the drop had kept the row out) or ``replaced`` (another
    file supplies the id, with other values). Rows that no load added never change.
    """
    ensure_checkpoint_dir(spark)
    files = _loaded_files(spark, manifest, log_dir).checkpoint(eager=True)
    first = files.where(F.col("drop_id") == drop_id).agg(F.min("place").alias("place")).select("place.*").first()
    if first["run"] is None:
        raise ValueError(f"drop {drop_id} has not been loaded")
    start = F.struct(*[F.lit(first[c]).alias(c) for c in ("run", "drop_at", "drop_id")])
    undone = files.where(F.col("place") >= start).select("file_id")

    kept_run = os.path.join(target_log, "staged", "run-000000")
    for t, spec in TABLES.items():
        added = _loaded_rows(spark, log_dir, t)
        taken = added.join(undone, "file_id", "left_semi").select("id")
        rest = read_table(spark, store_dir, t).join(taken, "id", "left_anti").select(*spec.columns)
        append_rows(rest, target_dir, t, mode="errorifexists")
        added.join(undone, "file_id", "left_anti").write.parquet(os.path.join(kept_run, t))
    own = F.col("drop_id") == drop_id
    status = files.where((F.col("place") < start) | own).select(
        "file_id",
        F.when(own, "withdrawn").otherwise(F.col("status")).alias("status"),
        F.when(~own, F.col("reason")).alias("reason"),
        F.when(~own, F.col("line_no")).alias("line_no"),
        F.when(own, 0).otherwise(F.col("rows_added")).cast("bigint").alias("rows_added"),
    )
    for path in (os.path.join(kept_run, "status"), os.path.join(target_log, "status.parquet")):
        status.write.parquet(path)
    mark(spark, kept_run, COMMITTED)

    folder_load(spark, landing_root, manifest.join(files, "file_id", "left_semi"), target_dir, target_log)
    changes = None
    for t, spec in TABLES.items():
        values = F.struct(*[c for c in spec.columns if c != "id"])
        before, after = (
            _loaded_rows(spark, log, t).join(undone, "file_id", "left_semi").select("id", values.alias(side))
            for log, side in ((log_dir, "old"), (target_log, "new"))
        )
        change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("replaced")
        part = before.join(after, "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
        part = part.select(F.lit(t).alias("table_name"), "id", change.alias("change"))
        changes = part if changes is None else changes.union(part)
    return changes
