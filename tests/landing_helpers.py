"""Build a small landing folder and store for loader tests. All rows are made up."""

import datetime as dt
import os

from hirewise.sources.tables import TABLES, table_path


def make_landing(spark, root, files):
    """files: list of (file_id, drop_id, file_name, bytes). Arrival follows the list order."""
    rows = []
    t0 = dt.datetime(2021, 1, 1)
    for i, (fid, drop, name, data) in enumerate(files):
        drop_name = f"inbox/2021-01-01/drop-{drop:04x}"
        path = os.path.join(root, drop_name, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        rows.append((fid, drop, drop_name, name, t0 + dt.timedelta(minutes=i)))
    return spark.createDataFrame(
        rows, "file_id bigint, drop_id bigint, drop_name string, file_name string, arrived_at timestamp"
    )


def make_store(spark, store_dir, departments=(), jobs=(), hires=()):
    for spec, rows in ((TABLES["departments"], departments), (TABLES["jobs"], jobs), (TABLES["hired_employees"], hires)):
        spark.createDataFrame(list(rows), spec.schema).write.parquet(table_path(store_dir, spec.name))
    return store_dir


def rows(spark, store_dir, table):
    from hirewise.sources.tables import read_table

    return sorted(tuple(r) for r in read_table(spark, store_dir, table).collect())


def feed(spark, files):
    """Landing tables of (file_id, name, lines); files arrive a minute apart."""
    start = dt.datetime(2021, 1, 1)
    manifest = [(i, 1, "drop", name, start + dt.timedelta(minutes=n)) for n, (i, name, _) in enumerate(files)]
    lines = [(i, n, bytearray(line)) for i, _, own in files for n, line in enumerate(own, 1)]
    return (
        spark.createDataFrame(manifest, "file_id bigint, drop_id bigint, drop_name string, file_name string, arrived_at timestamp"),
        spark.createDataFrame(lines, "file_id bigint, line_no bigint, content binary"),
    )
