"""Every reference SQL file beside the jobs must give the same rows as the job."""

import os

import duckdb
import pytest

from hirewise.plans import jobs, reports

PLANS = os.path.dirname(jobs.__file__)
NAMES = sorted(f[:-4] for f in os.listdir(PLANS) if f.endswith(".sql"))
SPECIAL = {
    "hires_by_quarter": reports.hires_by_quarter_from_store,
    "departments_above_mean": reports.departments_above_mean_from_store,
    "route_by_file_name": jobs.route_files,
}


def _norm(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for f in os.listdir(sf):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf}/{f}')")
    with open(os.path.join(PLANS, f"{name}.sql")) as f:
        expected = con.execute(f.read()).fetchall()
    job = SPECIAL.get(name) or getattr(jobs, name)
    assert _norm(job(spark, sf).collect()) == _norm(expected)
