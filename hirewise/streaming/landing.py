"""Landing-area streams: files are loaded as they arrive, surviving stops and restarts.

The landing folder is read as a stream of text lines. The source delivers new
files oldest first by modification time, which is the file's arrival.

A load costs about the same for one file as for thousands, so a micro-batch only
takes its lines into an inbox beside the load log. Once enough of them wait
there, or the stream has drained, they are matched to their manifest files and
loaded together through the load log. A micro-batch that is delivered again
after a stop counts once, and no file is ever applied twice. Zero-byte files
have no lines; they get their status with the last load. Lines and paths stay in
DataFrames throughout.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.plans import folder as folder_plans
from hirewise.plans import upload as upload_plans
from hirewise.plans.load_log import is_marked, list_dirs, mark, read_status, require_folder, run_load
from hirewise.session import ensure_checkpoint_dir
from hirewise.sources.landing import SCAN_SCHEMA, folder_manifest, number_lines, path_below, scan_folder, with_scan_order
from hirewise.sources.tables import folder_bytes

LINE_ENDS = {"folder": "\n", "upload": None}  # as the batch loaders read files
LOADED = "_LOADED"  # marks a micro-batch in the inbox


def _without_lines(spark: SparkSession, landing_root: str, manifest: DataFrame, log_dir: str) -> DataFrame:
    """Files without a status that hold no byte; files that came after the stream ended are left to the next."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root)
    filled = listed.select(path_below(spark, landing_root, F.col("path"), encoded=False).alias("rel_path"))
    waiting = folder_manifest(manifest).join(read_status(spark, log_dir).select("file_id"), "file_id", "left_anti")
    return waiting.join(filled, "rel_path", "left_anti").select(*manifest.columns)


def _waiting(spark: SparkSession, inbox: str) -> list[str]:
    """The folders of the micro-batches in the inbox that are not loaded yet; one delivered again counts once."""
    whole = [os.path.join(inbox, name) for name in list_dirs(spark, inbox)]
    whole = [folder for folder in whole if is_marked(spark, folder, "_SUCCESS")]
    by_number = {os.path.basename(folder).split("-")[0]: folder for folder in whole}
    return [folder for folder in by_number.values() if not is_marked(spark, folder, LOADED)]


def _batch_loader(spark, landing_root, manifest, store_dir, log_dir, rules, max_lines, load_bytes):
    """A function that takes in one micro-batch, given with its number, or with None loads all that is left."""
    line_sep = LINE_ENDS[rules]
    inbox = os.path.join(log_dir, "_inbox")
    taken_in = 0

    def load_waiting(last: bool) -> None:
        folders = _waiting(spark, inbox)
        scan = spark.read.schema(SCAN_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCAN_SCHEMA)
        lines = number_lines(scan, landing_root, manifest, line_sep)
        lines = lines.select("file_id", "split", "line_no", "text", "cr", "valid_utf8").checkpoint(eager=True)
        files = manifest.join(lines.select("file_id"), "file_id", "left_semi").select(*manifest.columns)
        if last:
            files = files.unionByName(_without_lines(spark, landing_root, manifest, log_dir))

        def plan(pending: DataFrame, stage: str):
            own = lines.join(F.broadcast(pending.select("file_id")), "file_id", "left_semi")
            if rules == "upload":
                return upload_plans.plan_upload(spark, own, pending, store_dir, max_lines)
            bad = own.where(~F.col("valid_utf8")).select("file_id").distinct()
            records = folder_plans.keep_records(spark, folder_plans.quoted_records(own), os.path.join(stage, "records"))
            return folder_plans.plan_folder_load(spark, records, bad, pending, store_dir, manifest)

        run_load(spark, files, store_dir, log_dir, plan)
        for folder in folders:
            mark(spark, folder, LOADED)

    def load(batch: tuple[int, DataFrame] | None) -> None:
        nonlocal taken_in
        if batch is None:
            return load_waiting(last=True)
        number, scan = batch
        folder = os.path.join(inbox, f"{number:09d}-{uuid.uuid4().hex}")
        with_scan_order(scan).write.parquet(folder)
        taken_in += folder_bytes(spark, folder)
        if taken_in >= load_bytes:
            load_waiting(last=False)
            taken_in = 0

    return load


def run_landing_stream(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    store_dir: str,
    log_dir: str,
    rules: str = "folder",
    max_files_per_trigger: int | None = None,
    max_lines: int | None = 1000,
    load_bytes: int = 256 << 20,
) -> DataFrame:
    """Load the landing folder as a file stream until it is drained; returns the file statuses.

    ``rules`` is ``"folder"`` (folder-load rules, own ids, keep rows before
    the first error) or ``"upload"`` (all-or-nothing upload rules with
    generated hire ids). Files are loaded once ``load_bytes`` of lines (as
    compressed Parquet) have come in, and when the stream has drained. Progress
    is kept in the stream checkpoint, the inbox and the load log under
    ``log_dir``; calling again after a stop resumes.
    """
    require_folder(spark, landing_root)
    ensure_checkpoint_dir(spark)
    load = _batch_loader(spark, landing_root, manifest, store_dir, log_dir, rules, max_lines, load_bytes)
    # By default files a week older than the newest are skipped.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        scan_folder(reader, landing_root.rstrip("/"), LINE_ENDS[rules])
        .writeStream.foreachBatch(lambda batch, number: load((number, batch)))
        .option("checkpointLocation", os.path.join(log_dir, "_stream"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    load(None)
    return read_status(spark, log_dir)
