"""Durable progress for loaders that append to the store.

A run goes through these steps, each in its folder ``<log_dir>/staged/<run>``:

1. the rows it will add to each table and one status row per file are staged;
2. the ids are checked. If one is stored already or staged twice, another writer
   was at work. Nothing is appended, the clashing ids are kept (see
   :func:`clashing_ids`) and the run is abandoned: the load fails, and the next
   one plans the run's files again, against the store as it is by then;
3. the staged rows whose ids are not stored yet are appended to the store;
4. the statuses are appended to ``<log_dir>/status.parquet``, which commits the run.

After a stop, the next load finishes a staged run first (its appends skip rows
already written). Files with a committed status are never loaded again. A plan
may stage further tables, such as a quarantine, which stay in the run folders
(see :func:`staged_rows`). One writer at a time is assumed.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.session import ensure_checkpoint_dir
from hirewise.sources.tables import TABLES, append_rows, stored_keys

_log = logging.getLogger(__name__)

COMMITTED = "_COMMITTED"  # marks in a run's folder
APPENDING = "_APPENDING"
ABANDONED = "_ABANDONED"
CLASH_SCHEMA = "table string, id bigint"
STATUS_SCHEMA = "file_id bigint, status string, reason string, line_no bigint, rows_added bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def mark(spark: SparkSession, stage: str, state: str) -> None:
    """Leave an empty file named ``state`` in a run's folder."""
    fs, p = _fs(spark, os.path.join(stage, state))
    fs.create(p, True).close()


def is_marked(spark: SparkSession, stage: str, state: str) -> bool:
    return path_exists(spark, os.path.join(stage, state))


def is_staged(spark: SparkSession, stage: str) -> bool:
    """Whether a run folder is complete: its statuses are written last."""
    return path_exists(spark, os.path.join(stage, "status", "_SUCCESS"))


def runs_in(spark: SparkSession, log_dir: str, state: str = COMMITTED) -> list[str]:
    """The folders of all runs in one state, oldest first."""
    root = os.path.join(log_dir, "staged")
    return [f for f in (os.path.join(root, run) for run in list_dirs(spark, root)) if is_marked(spark, f, state)]


def staged_rows(spark: SparkSession, log_dir: str, name: str, schema: str, state: str = COMMITTED) -> DataFrame:
    """A table that loads keep beside the store, over all runs in one state."""
    paths = [os.path.join(run, name) for run in runs_in(spark, log_dir, state)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def clashing_ids(spark: SparkSession, log_dir: str) -> DataFrame:
    """All ids (``table``, ``id``) that abandoned runs would have stored more than once."""
    return staged_rows(spark, log_dir, "clashes", CLASH_SCHEMA, ABANDONED)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise when the landing folder does not exist (an empty folder is fine)."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"landing folder does not exist: {path}")


def read_status(spark: SparkSession, log_dir: str) -> DataFrame:
    path = os.path.join(log_dir, "status.parquet")
    if path_exists(spark, path):
        return spark.read.schema(STATUS_SCHEMA).parquet(path)
    return spark.createDataFrame([], STATUS_SCHEMA)


class KeyViolation(Exception):
    """A load would leave an id in the store more than once; nothing more of it is written."""


def _new_rows(spark: SparkSession, stage: str, store_dir: str) -> dict[str, DataFrame]:
    """The staged rows of each table that are not stored yet. Raises if an id would be stored twice.

    Once the run has begun to append, rows found in the store are its own.
    """
    resumed = is_marked(spark, stage, APPENDING)
    missing, clashes = {}, spark.createDataFrame([], CLASH_SCHEMA)
    for t, spec in TABLES.items():
        staged_path = os.path.join(stage, t)
        if not path_exists(spark, staged_path):
            continue
        staged = spark.read.parquet(staged_path).select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        held = stored_keys(spark, store_dir, t, staged.select("id")).checkpoint(eager=True)
        # A run that begins holds none of the stored ids, or it is abandoned below.
        missing[t] = staged.join(held, "id", "left_anti").select(*spec.columns) if resumed else staged
        ids = held.unionByName((missing[t] if resumed else staged).select("id"))
        clashes = clashes.union(ids.groupBy("id").count().where("count > 1").select(F.lit(t), "id"))
    path = os.path.join(stage, "clashes")
    clashes.write.mode("overwrite").parquet(path)
    sample = [f"{r['table']} {r['id']}" for r in spark.read.schema(CLASH_SCHEMA).parquet(path).limit(20).collect()]
    if sample:
        if not resumed:
            mark(spark, stage, ABANDONED)
        raise KeyViolation(f"ids would be stored more than once, all listed in {path}: {', '.join(sample)}")
    return missing


def commit(spark: SparkSession, stage: str, store_dir: str, log_dir: str) -> None:
    """Check a staged run's keys, append its rows, then commit its statuses."""
    ensure_checkpoint_dir(spark)
    missing = _new_rows(spark, stage, store_dir)
    mark(spark, stage, APPENDING)
    for t, rows in missing.items():
        append_rows(rows, store_dir, t)
    spark.read.parquet(os.path.join(stage, "status")).write.mode("append").parquet(
        os.path.join(log_dir, "status.parquet")
    )


def _finish_staged_runs(spark: SparkSession, stages: list[str], store_dir: str, log_dir: str) -> None:
    """Commit the runs that a stop left staged; a run that clashes before its first append is abandoned."""
    for stage in stages:
        # Finished runs carry a mark, so a long-lived log is not re-read.
        if is_marked(spark, stage, COMMITTED) or is_marked(spark, stage, ABANDONED) or not is_staged(spark, stage):
            continue
        staged_status = spark.read.parquet(os.path.join(stage, "status"))
        if not staged_status.join(read_status(spark, log_dir), "file_id", "left_anti").isEmpty():
            try:
                commit(spark, stage, store_dir, log_dir)
            except KeyViolation as clash:
                if not is_marked(spark, stage, ABANDONED):
                    raise
                _log.warning("the files of %s are planned again: %s", stage, clash)
                continue
        mark(spark, stage, COMMITTED)


def run_load(
    spark: SparkSession,
    manifest: DataFrame,
    store_dir: str,
    log_dir: str,
    plan: Callable[[DataFrame, str], tuple[dict[str, DataFrame], Callable[[DataFrame], DataFrame]]],
    stage_only: bool = False,
) -> DataFrame:
    """Load every manifest file without a committed status; returns all statuses.

    ``plan(pending_manifest, run_folder)`` returns the rows to add per table, computed
    against the store as it stands, and a function that gives the status rows
    from the number of rows added (``file_id``, ``rows_added``) per file. A
    status says in ``reason`` why a file was not loaded whole. The plan may keep
    what it has read in the run's folder.

    With ``stage_only`` the judged rows are left in the run's folder, to be looked
    at or stored later, and the store stays as it is: the next load stores them.
    """
    staged_root = os.path.join(log_dir, "staged")
    runs = list_dirs(spark, staged_root)
    _finish_staged_runs(spark, [os.path.join(staged_root, run) for run in runs], store_dir, log_dir)
    pending = manifest.join(read_status(spark, log_dir).select("file_id"), "file_id", "left_anti")
    if not pending.isEmpty():
        stage = os.path.join(staged_root, f"run-{len(runs):06d}")
        new_rows, status = plan(pending, stage)
        for t, df in new_rows.items():
            df.write.mode("overwrite").parquet(os.path.join(stage, t))
        # Counted from what was written, so no row is worked out twice.
        added = [spark.read.parquet(os.path.join(stage, t)).select("file_id") for t in new_rows if t in TABLES]
        counts = reduce(DataFrame.union, added).groupBy("file_id").agg(F.count("*").alias("rows_added"))
        status(counts).write.mode("overwrite").parquet(os.path.join(stage, "status"))
        if not stage_only:
            commit(spark, stage, store_dir, log_dir)
            mark(spark, stage, COMMITTED)
    return read_status(spark, log_dir)
