"""Results stored by day, of which a micro-batch rewrites only the days it touches.

Each version consists of one part per day. A day's rows lie in the folder of
the version that last changed it, and the version's record names that version,
so untouched days are neither read nor written again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.streaming.publish import version_path

DAY = "event_date"
NO_DAY = ""  # names the part of rows without a date


def day_path(root: str, day: str, version: int) -> str:
    """Where ``version`` keeps ``day``: Spark's name for the partition."""
    return f"{version_path(root, version)}/{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"


def read_days(spark: SparkSession, root: str, parts: Mapping[str, int], schema: str) -> DataFrame:
    """The rows of the given days: the columns of ``schema`` and the day."""
    columns = f"{schema}, {DAY} date"
    if not parts:
        return spark.createDataFrame([], columns)
    paths = [day_path(root, day, version) for day, version in parts.items()]
    rows = spark.read.schema(columns).option("basePath", root).parquet(*paths)
    return rows.select(spark.createDataFrame([], columns).columns)


def fold_days(
    changes: DataFrame,
    root: str,
    version: int,
    before: Mapping[str, int],
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    keep: bool = True,
) -> dict[str, int]:
    """Write the days of ``changes`` anew, as parts of ``version``: ``merge``
    gets their stored rows together with the new ones. Returns all parts of
    the version; ``before`` holds those of the version before it. ``keep``
    holds the changes between finding their days and merging them; without it
    they are computed twice.
    """
    spark = changes.sparkSession
    changes = changes.persist() if keep else changes
    try:
        days = changes.select(F.coalesce(F.col(DAY).cast("string"), F.lit(NO_DAY)).alias("day")).distinct()
        touched = [row["day"] for row in days.collect()]  # the days of one batch
        stored = read_days(spark, root, {day: before[day] for day in touched if day in before}, schema)
        merged = merge(stored.unionByName(changes)).hint("rebalance", DAY)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DAY).parquet(version_path(root, version))
    finally:
        if keep:
            changes.unpersist()
    return {**before, **dict.fromkeys(touched, version)}


def unused_days(root: str, before: Mapping[str, int], parts: Mapping[str, int]) -> list[tuple[str, int]]:
    """The folders of days that a new version replaced, and their versions."""
    return [(day_path(root, day, held_by), held_by) for day, held_by in before.items() if parts.get(day) != held_by]
