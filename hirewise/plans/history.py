"""The names that departments and jobs have carried over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirewise.plans.feed_checks import dimension_batch
from hirewise.sources.tables import TABLES


def dimension_history(departments: DataFrame, jobs: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per name that a department or job id has carried, with the time it held.

    The stored row is an id's first version, without a ``valid_from``. Each
    delivered line that changes the name begins the next at its file's arrival;
    of lines that arrive at once the last counts. ``valid_to`` is NULL for the
    current name.
    """
    parts = []
    for table, stored in (("departments", departments), ("jobs", jobs)):
        name = F.col(TABLES[table].columns[1])
        delivered = dimension_batch(files, lines, table).groupBy("id", "arrived_at").agg(
            F.max_by(F.struct(name.alias("name")), F.struct("file_id", "line_no"))["name"].alias("name")
        )
        known = stored.select("id", F.lit(None).cast("timestamp").alias("arrived_at"), name.alias("name"))
        parts.append(known.unionByName(delivered).select(F.lit(table).alias("dimension"), "*"))
    in_time = Window.partitionBy("dimension", "id").orderBy(F.col("arrived_at").asc_nulls_first())
    before = F.lag(F.struct("name")).over(in_time)
    changes = parts[0].unionByName(parts[1]).withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.name").eqNullSafe(F.col("name"))
    )
    return changes.select(
        "dimension", "id", "name", F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(in_time).alias("valid_to")
    )
