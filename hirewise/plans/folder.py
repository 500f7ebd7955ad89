"""Folder loader: drops of CSV files appended with their own ids.

Rules. Drops are loaded in order of their earliest arrival, then drop id;
within a drop only ``departments.csv``, ``jobs.csv`` and
``hired_employees.csv`` are read (each targets its own table, so their order
inside a drop does not matter). A file with invalid UTF-8 is rejected whole.
Records follow standard CSV quoting; LF or CR LF ends a record, blank records
are ignored. Records are taken in order until the first bad one: dimensions
need at least 2 fields, hires exactly 5, and the id must be an integer not
already stored or loaded. The good records before it are stored;
non-integer hire foreign keys become NULL.

Plan. The sequential rule "not already loaded" couples files through shared
ids only. Each file's *local* cut (bad shape, bad id, an id repeated inside
the file or already in the store) comes from aggregates. A record before its
local cut is a candidate. A file's true cut is then settled in waves: a file
is settled once, for every candidate before its first certain conflict, every
earlier file holding the same id is settled. The per-id summaries (first
settled loader, first unsettled holder) are aggregates, so no pairs of files
are ever formed, and the number of waves is the depth of the id-sharing chain
between files, not the number of drops.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewise.functions.csv_records import line_effect, parse_record
from hirewise.functions.integers import strict_bigint
from hirewise.functions.lines import field
from hirewise.plans.load_log import ABANDONED, path_exists, require_folder, run_load, runs_in
from hirewise.session import ensure_checkpoint_dir, new_work_dir
from hirewise.sources.landing import (
    SCAN_SCHEMA,
    list_landing_files,
    number_lines,
    read_folder_lines,
    scan_files,
    target_table,
    with_scan_order,
)
from hirewise.sources.tables import TABLES, read_table

_log = logging.getLogger(__name__)


def _compose(effect: str) -> Callable[[Column], Column]:
    """Apply a composed line effect to a start state: constant, or start XOR parity."""
    const, value, parity = (F.col(f"{effect}.{part}") for part in ("const", "value", "parity"))
    return lambda start: F.when(const, value).otherwise(start != parity)


def quoted_records(lines: DataFrame, keep_cr: bool = False) -> DataFrame:
    """Records of valid UTF-8 files under standard CSV quoting.

    ``lines`` are LF-split lines (file_id, split, line_no, text, valid_utf8).
    Returns file_id, line_no (the record's first line) and fields; blank
    records are dropped. A line break inside quotes is read as a line feed;
    ``keep_cr`` leaves a CR LF there as it is, given ``cr`` (whether the line
    ended with a CR).

    Whether a line starts a record depends on the quote state left by all
    lines before it. Each line's effect on the state is constant, identity or
    negation, and effects compose: the composition is the last constant,
    flipped by the parity of negations since. Running windows compose the
    effects inside each file split (bounded by the split size); a small table
    with one row per split carries the state, and the start line of a record
    that is still open, across split boundaries. No window holds a whole file.
    """
    bad_files = lines.where(~F.col("valid_utf8")).select("file_id").distinct()
    cr = F.col("cr") if keep_cr else F.lit(False)
    columns = ["file_id", "split", "line_no", "text", cr.alias("cr")]
    good = lines.join(F.broadcast(bad_files), "file_id", "left_anti").select(*columns)
    from_out, from_in = line_effect(F.col("text"))
    # Only a line that can end inside quotes when it starts outside can make a
    # record span lines. Files without such a line take each line as one
    # record; only the others go through the state composition below.
    spanning = F.broadcast(good.where(from_out).select("file_id").distinct())
    simple = good.join(spanning, "file_id", "left_anti").select(
        "file_id", F.col("line_no").alias("record_line"), "text"
    )
    in_split = Window.partitionBy("file_id", "split").orderBy("line_no")
    upto = in_split.rowsBetween(Window.unboundedPreceding, 0)
    s = good.join(spanning, "file_id", "left_semi").select(
        "*",
        (from_out == from_in).alias("is_const"),
        from_out.alias("const_value"),
        (from_out & ~from_in).cast("int").alias("neg"),
    )
    s = s.withColumn("negs", F.sum("neg").over(upto)).withColumn(
        "last_const",
        F.last(F.when(F.col("is_const"), F.struct("const_value", "negs")), ignorenulls=True).over(upto),
    )
    # Effect of the split's lines up to this one: constant c, or start XOR p.
    effect = F.struct(
        F.col("last_const").isNotNull().alias("const"),
        ((F.col("last_const.const_value")) != ((F.col("negs") - F.col("last_const.negs")) % 2 == 1)).alias("value"),
        (F.col("negs") % 2 == 1).alias("parity"),
    )
    s = s.select("file_id", "split", "line_no", "text", "cr", effect.alias("g"))
    s = s.withColumn("before", F.lag("g").over(in_split))

    def starts(split_start: Column) -> Column:
        """Whether the line starts a record, given the state that enters its split."""
        return ~F.when(F.col("before").isNull(), split_start).otherwise(_compose("before")(split_start))

    # One row per split: the effect of all its lines, and where its last record
    # starts if the split is entered outside or inside quotes.
    per_split = s.groupBy("file_id", "split").agg(
        F.max_by("g", "line_no").alias("g"),
        F.max(F.when(starts(F.lit(False)), F.col("line_no"))).alias("last_if_out"),
        F.max(F.when(starts(F.lit(True)), F.col("line_no"))).alias("last_if_in"),
    )
    in_file = Window.partitionBy("file_id").orderBy("split")
    across = in_file.rowsBetween(Window.unboundedPreceding, -1)
    per_split = per_split.withColumn(
        "n", F.sum(F.col("g.parity").cast("int")).over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_split = per_split.select(
        "*",
        F.lag("n", 1, 0).over(in_file).alias("negs_before"),
        F.last(F.when(F.col("g.const"), F.struct("g.value", "n")), ignorenulls=True).over(across).alias("const_before"),
    )
    # State entering each split: the last constant split's value flipped by
    # the parity of the identity/negation splits after it (outside at file start).
    start = (
        F.coalesce(F.col("const_before.value"), F.lit(False))
        != ((F.col("negs_before") - F.coalesce(F.col("const_before.n"), F.lit(0))) % 2 == 1)
    )
    per_split = per_split.withColumn("split_start", start)
    last_start = F.when(F.col("split_start"), F.col("last_if_in")).otherwise(F.col("last_if_out"))
    per_split = per_split.select(
        "file_id", "split", "split_start", F.max(last_start).over(across).alias("carried_start")
    )
    s = s.join(F.broadcast(per_split), ["file_id", "split"])
    s = s.withColumn("inside_after", _compose("g")(F.col("split_start"))).withColumn("starts", starts(F.col("split_start")))
    # Record start line: the last start at or before the line, looking into
    # earlier splits when the split opens inside a record.
    s = s.withColumn(
        "record_line", F.coalesce(F.max(F.when(F.col("starts"), F.col("line_no"))).over(upto), F.col("carried_start"))
    )
    if keep_cr:
        s = s.withColumn("text", F.when(F.col("cr") & F.col("inside_after"), F.concat("text", F.lit("\r"))).otherwise(F.col("text")))

    def joined(order: str) -> Column:
        parts = F.array_sort(F.collect_list(F.struct(order, "text")))
        return F.array_join(F.transform(parts, lambda x: x["text"]), "\n").alias("text")

    # Most records are one line and need no grouping. The lines of the others are
    # joined where their split was read, then their splits, so a quote that is
    # never closed does not bring the lines of a file together.
    alone = F.col("starts") & ~F.col("inside_after")
    in_splits = s.where(~alone).groupBy("file_id", "split", "record_line").agg(joined("line_no"))
    records = in_splits.groupBy("file_id", "record_line").agg(joined("split"))
    records = records.unionByName(s.where(alone).select("file_id", "record_line", "text")).unionByName(simple)
    # Records without a quote split at every comma; only quoted records need the quoting rules.
    fields = F.when(F.col("text").contains('"'), parse_record(F.col("text"))).otherwise(F.split("text", ",", -1))
    return records.where(F.col("text") != "").select("file_id", F.col("record_line").alias("line_no"), fields.alias("fields"))


# A record as it is judged: how many fields it has, the first five of them, and the first one read as an id.
RECORD_SCHEMA = "file_id bigint, line_no bigint, n_fields int, id bigint, f1 string, f2 string, f3 string, f4 string, f5 string"
# The files whose records a run keeps, and how it read them.
READ_SCHEMA = "file_id bigint, keep_cr boolean, valid_utf8 boolean"


def keep_records(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write records (``fields``) to a folder in the form in which they are judged, and return them from there."""
    texts = records.select("file_id", "line_no", F.size("fields").alias("n_fields"), *[field("fields", i).alias(f"f{i}") for i in range(1, 6)])
    texts.withColumn("id", strict_bigint("f1")).write.mode("overwrite").parquet(path)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def plan_folder_load(
    spark: SparkSession,
    records: DataFrame,
    bad_utf8: DataFrame,
    manifest: DataFrame,
    store_dir: str,
    all_files: DataFrame | None = None,
):
    """Rows each table gains and the statuses of the files of ``manifest`` (see :func:`run_load`); nothing is written.

    ``records`` come from :func:`keep_records`; those of other files are passed over.
    A drop's place in the order is that of its earliest file in ``all_files``,
    some of which may have been loaded before.
    """
    ensure_checkpoint_dir(spark)
    m = manifest.select(
        "file_id", "drop_id", "arrived_at", target_table("file_name").alias("table")
    )
    drops = (manifest if all_files is None else all_files).groupBy("drop_id").agg(F.min("arrived_at").alias("drop_at"))
    # One row per file, so the records are never moved to meet it.
    m = m.join(drops, "drop_id").withColumn("ford", F.struct("drop_at", "drop_id")).checkpoint(eager=True)
    routed = m.where(F.col("table").isNotNull()).join(bad_utf8, "file_id", "left_anti").select("file_id", "table", "ford")
    n = F.col("n_fields")
    read = records.join(F.broadcast(routed.select("file_id", "table")), "file_id").withColumn(
        "wrong_width", F.when(F.col("table") == "hired_employees", n != 5).otherwise(n < 2)
    )
    shape_cuts = read.where(F.col("wrong_width") | F.col("id").isNull()).groupBy("file_id").agg(F.min("line_no").alias("shape_cut"))
    routed = routed.join(shape_cuts, "file_id", "left").checkpoint(eager=True)
    # No record from a file's first one of bad shape on is loaded, so none of them can take an id from another.
    incoming = (
        records.select("file_id", "line_no", "id")
        .join(F.broadcast(routed.select("file_id", "table", "shape_cut")), "file_id")
        .where(F.col("shape_cut").isNull() | (F.col("line_no") < F.col("shape_cut")))
        .select("file_id", "table", "line_no", "id")
        .checkpoint(eager=True)
    )
    # Only an id that is stored or that several records hold can make a record of good shape bad.
    held = incoming.groupBy("table", "id").agg(F.count("*").alias("holders"))
    stored = None
    for t in TABLES:
        s_ids = read_table(spark, store_dir, t).select(F.lit(t).alias("table"), "id")
        stored = s_ids if stored is None else stored.unionByName(s_ids)
    hits = stored.join(held, ["table", "id"], "left_semi").distinct().withColumn("in_store", F.lit(True))
    contested = (
        held.join(hits, ["table", "id"], "left")
        .where((F.col("holders") > 1) | F.col("in_store"))
        .join(incoming, ["table", "id"])
        .select("file_id", "table", "line_no", "id", F.coalesce("in_store", F.lit(False)).alias("in_store"))
        .checkpoint(eager=True)
    )
    first_in_file = contested.groupBy("file_id", "id").agg(F.min("line_no").alias("first_line"))
    taken = contested.join(first_in_file, ["file_id", "id"]).where(F.col("in_store") | (F.col("line_no") > F.col("first_line")))
    taken_cuts = taken.groupBy("file_id").agg(F.min("line_no").alias("taken_cut"))
    files = routed.join(taken_cuts, "file_id", "left").select(
        "file_id", "ford", F.least("shape_cut", "taken_cut").alias("local_cut")
    ).checkpoint(eager=True)
    cand = contested.join(F.broadcast(files.select("file_id", "ford", "local_cut")), "file_id").where(
        ~F.col("in_store") & (F.col("local_cut").isNull() | (F.col("line_no") < F.col("local_cut")))
    )
    settled = _settle(spark, files, cand.select("file_id", "table", "ford", "line_no", "id"))
    full = read.join(F.broadcast(settled), "file_id").where(F.col("cut").isNull() | (F.col("line_no") < F.col("cut")))
    new_rows = {}
    for t in ("departments", "jobs"):
        name_col = TABLES[t].columns[1]
        new_rows[t] = full.where(F.col("table") == t).select("id", F.col("f2").alias(name_col), "file_id")
    new_rows["hired_employees"] = full.where(F.col("table") == "hired_employees").select(
        "id",
        F.col("f2").alias("name"),
        F.col("f3").alias("datetime"),
        strict_bigint("f4").alias("department_id"),
        strict_bigint("f5").alias("job_id"),
        "file_id",
    )
    wanted = F.when(F.col("table") == "hired_employees", F.lit("5 fields")).otherwise(F.lit("at least 2 fields"))
    fault = (
        F.when(F.col("wrong_width"), F.format_string("line %d has %d fields, not %s", "line_no", "n_fields", wanted))
        .when(F.col("id").isNull(), F.format_string("line %d: id '%s' is not an integer", "line_no", "f1"))
        .otherwise(F.format_string("line %d: id %d is taken already", "line_no", "id"))
    )
    # One row per file: its first bad record.
    faults = read.join(F.broadcast(settled.select("file_id", F.col("cut").alias("line_no"))), ["file_id", "line_no"]).select(
        "file_id", fault.alias("fault")
    )

    def status(added: DataFrame) -> DataFrame:
        unreadable = bad_utf8.withColumn("bad", F.lit(True))
        known = m.join(settled, "file_id", "left").join(faults, "file_id", "left")
        known = known.join(added, "file_id", "left").join(unreadable, "file_id", "left")
        return known.select(
            "file_id",
            F.when(F.col("table").isNull(), F.lit("skipped"))
            .when(F.col("bad"), F.lit("rejected"))
            .when(F.col("cut").isNull(), F.lit("loaded"))
            .when(F.coalesce("rows_added", F.lit(0)) == 0, F.lit("rejected"))
            .otherwise(F.lit("partial"))
            .alias("status"),
            F.when(F.col("table").isNull(), F.lit("no table takes a file of this name"))
            .when(F.col("bad"), F.lit("not valid UTF-8"))
            .otherwise(F.col("fault"))
            .alias("reason"),
            F.when(F.col("table").isNotNull() & F.col("bad").isNull(), F.col("cut"))
            .cast("bigint")
            .alias("line_no"),
            F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        )

    return new_rows, status


_NO_CUT = 1 << 62


def _settle(spark: SparkSession, files: DataFrame, cand: DataFrame) -> DataFrame:
    """The true cut of every file (NULL: no bad record), settled in waves.

    Each file keeps two bounds on its cut: every candidate before ``lo`` is
    certainly loaded, every line from ``hi`` on certainly is not. A candidate
    in between conflicts for certain when an earlier file certainly loads its
    id, and is unknown while an earlier file still holds that id between its
    own bounds. ``hi`` only falls and ``lo`` only rises; a file is settled
    when they meet. The earliest open file always settles, and certainly
    loaded prefixes settle later files before their own files are done. Only
    ids that several files hold can conflict, so the waves read no others.
    """
    cand = cand.checkpoint(eager=True)
    shared = cand.groupBy("table", "id").count().where("count > 1")  # a file holds a candidate's id once
    contested = cand.join(shared, ["table", "id"], "left_semi").checkpoint(eager=True)
    bounds = files.select(
        "file_id",
        F.lit(0).cast("bigint").alias("lo"),
        F.coalesce(F.col("local_cut"), F.lit(_NO_CUT)).cast("bigint").alias("hi"),
    ).checkpoint(eager=True)
    waves = 0
    while not bounds.where(F.col("lo") < F.col("hi")).isEmpty():
        waves += 1
        c = contested.join(F.broadcast(bounds), "file_id")
        zone_rows = (F.col("line_no") >= F.col("lo")) & (F.col("line_no") < F.col("hi"))
        per_id = c.groupBy("table", "id").agg(
            F.min(F.when(F.col("line_no") < F.col("lo"), F.col("ford"))).alias("first_loader"),
            F.min(F.when(zone_rows, F.col("ford"))).alias("first_holder"),
        )
        probe = (
            c.where(zone_rows)
            .join(per_id, ["table", "id"], "left")
            .withColumn("certain", F.coalesce(F.col("first_loader") < F.col("ford"), F.lit(False)))
            .withColumn(
                "unknown",
                ~F.col("certain") & F.coalesce(F.col("first_holder") < F.col("ford"), F.lit(False)),
            )
            .groupBy("file_id")
            .agg(
                F.min(F.when(F.col("certain"), F.col("line_no"))).alias("p"),
                F.min(F.when(F.col("unknown"), F.col("line_no"))).alias("u"),
            )
        )
        nb = bounds.join(probe, "file_id", "left")
        hi = F.least(F.col("hi"), F.coalesce(F.col("p"), F.lit(_NO_CUT)))
        lo = F.when(
            F.col("lo") >= F.col("hi"), F.col("lo")
        ).otherwise(F.least(F.coalesce(F.col("u"), F.lit(_NO_CUT)), hi))
        bounds = nb.select("file_id", lo.alias("lo"), hi.alias("hi")).checkpoint(eager=True)
    _log.info("folder load settled in %d waves", waves)
    return bounds.select(
        "file_id", F.when(F.col("hi") < F.lit(_NO_CUT), F.col("hi")).alias("cut")
    )


def _read_records(spark: SparkSession, landing_root: str, files: DataFrame, stage: str, keep_cr: bool) -> None:
    """Read landing files into a run's folder: their records, then in ``files`` which of them are valid UTF-8."""
    routed = files.where(target_table("file_name").isNotNull())
    # Each step reads its lines more than once, so they are kept: the landing folder is read only here.
    scan, numbered = new_work_dir(spark, "scan"), new_work_dir(spark, "lines")
    with_scan_order(scan_files(spark, landing_root, routed, "\n")).write.parquet(scan)
    lines = number_lines(spark.read.schema(SCAN_SCHEMA).parquet(scan), landing_root, routed, "\n")
    lines = lines.select("file_id", "split", "line_no", "text", "cr", "valid_utf8")
    lines.write.parquet(numbered)
    lines = spark.read.schema(lines.schema).parquet(numbered)
    keep_records(spark, quoted_records(lines, keep_cr), os.path.join(stage, "records"))
    bad = lines.where(~F.col("valid_utf8")).select("file_id", F.lit(False).alias("valid_utf8")).distinct()
    read = files.select("file_id", F.lit(keep_cr).alias("keep_cr")).join(F.broadcast(bad), "file_id", "left")
    read.fillna(True, ["valid_utf8"]).write.mode("overwrite").parquet(os.path.join(stage, "files"))


def _records_of(
    spark: SparkSession, landing_root: str, files: DataFrame, log_dir: str, stage: str, keep_cr: bool
) -> tuple[DataFrame, DataFrame]:
    """The records of ``files``, maybe among others, and the files that are not valid UTF-8.

    What abandoned runs have read is judged anew from their folders. Only the
    other files are read, into the folder of this run.
    """
    runs = [run for run in runs_in(spark, log_dir, ABANDONED) if path_exists(spark, os.path.join(run, "files"))]

    def read_by(runs: list[str]) -> DataFrame:
        paths = [os.path.join(run, "files") for run in runs]
        read = spark.read.schema(READ_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], READ_SCHEMA)
        return read.where(F.col("keep_cr") == keep_cr)

    if runs:
        name = F.regexp_extract("_metadata.file_path", r"/staged/([^/]+)/files/", 1)
        own = read_by(runs).select("file_id", name.alias("run")).join(files, "file_id", "left_semi")
        names = {r["run"] for r in own.select("run").distinct().collect()}
        runs = [run for run in runs if os.path.basename(run) in names]
    unread = files.join(read_by(runs), "file_id", "left_anti")
    if not unread.isEmpty():
        _read_records(spark, landing_root, unread, stage, keep_cr)
        runs = [*runs, stage]
    records = spark.read.schema(RECORD_SCHEMA).parquet(*[os.path.join(run, "records") for run in runs])
    return records, read_by(runs).where(~F.col("valid_utf8")).select("file_id")


def folder_load(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    store_dir: str,
    log_dir: str,
    stage_only: bool = False,
    keep_cr: bool = False,
) -> DataFrame:
    """Load every drop under the landing root into the store; returns all file statuses.

    Rerunning after a stop continues from the durable log and gives the same
    tables as one uninterrupted run. ``stage_only`` judges the files and leaves
    the storing to the next load. ``keep_cr`` keeps a CR LF inside quotes, which
    is otherwise read as a line feed.

    If another writer takes ids that the load is about to store, it fails
    before it stores anything and lists them (see
    :func:`hirewise.plans.load_log.clashing_ids`). Run again, it judges the files,
    as it has read them, against the store as it then is.
    """

    require_folder(spark, landing_root)
    ensure_checkpoint_dir(spark)

    def plan(pending: DataFrame, stage: str):
        records, bad_utf8 = _records_of(spark, landing_root, pending, log_dir, stage, keep_cr)
        return plan_folder_load(spark, records, bad_utf8, pending, store_dir, manifest)

    return run_load(spark, manifest, store_dir, log_dir, plan, stage_only)


def load_plain_folder(
    spark: SparkSession, landing_root: str, store_dir: str, log_dir: str, keep_cr: bool = False
) -> DataFrame:
    """Load all CSV files below a folder by the rules of :func:`folder_load`, without a manifest.

    Each folder that holds files is one drop; drops are loaded by name, in byte
    order. Returns the load log: one row per file, with the ``reason`` why it
    was not loaded whole.
    """
    require_folder(spark, landing_root)
    found = list_landing_files(spark, landing_root)
    status = folder_load(spark, landing_root, found, store_dir, log_dir, keep_cr=keep_cr)
    return found.join(status, "file_id").select(
        F.col("drop_name").alias("folder"), "file_name", "status", "reason", "line_no", "rows_added"
    )


def load_status_summary(manifest: DataFrame, status: DataFrame) -> DataFrame:
    """Files and stored rows per drop and load status, with the drop's first arrival."""
    drops = manifest.groupBy("drop_id").agg(F.min("arrived_at").alias("first_arrived_at"))
    counts = manifest.select("file_id", "drop_id").join(status, "file_id").groupBy("drop_id", "status").agg(
        F.count("*").alias("files"), F.sum("rows_added").alias("rows_added")
    )
    return counts.join(drops, "drop_id").select("drop_id", "status", "first_arrived_at", "files", "rows_added")


def quoted_csv_source(spark: SparkSession, landing_root: str, manifest: DataFrame) -> DataFrame:
    """Records of every landing file under standard CSV quoting (file_id, line_no, fields).

    LF, CR LF and a lone CR end a line; inside quotes each is read as a line feed.
    """
    return quoted_records(read_folder_lines(spark, landing_root, manifest))

