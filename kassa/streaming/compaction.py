"""Compaction of the event log: few files by event day instead of countless small ones.

The ingest leaves a file or more per micro-batch. Compaction copies the events
into one folder per day. It runs beside the ingest: a later run takes only the
files that came since, and writes only the days they touch. Readers see the log
before or after a run, never a mixture, and always every event of the log once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.eventtime import to_event_time
from kassa.schemas import EVENT_COLUMNS, EVENT_DDL
from kassa.sources.event_log import read_event_log
from kassa.streaming.days import DAY, fold_days, read_days
from kassa.streaming.publish import latest_version, read_version, record_version, version_parts, version_path

# The newest files that a version covers. Older ones are covered too.
_COVERED = "file string, modified timestamp"


def _log_files(spark: SparkSession, log_dir: str, root: str, version: int | None) -> DataFrame | None:
    """The events that ``version`` doesn't cover, with their file; None if
    there is no log."""
    log = read_event_log(spark, log_dir)
    if not log.inputFiles():
        return None
    events = log.select(*EVENT_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
    covered = read_version(spark, f"{root}/covered", version, _COVERED).collect()  # files of one moment
    if covered:
        # Files may share a modification time, so those of the last moment are told apart by name.
        last, names = covered[0]["modified"], [row["file"] for row in covered]
        events = events.where((F.col("modified") >= F.lit(last)) & ~F.col("file").isin(names))
    return events


def _dated(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS, to_event_time(F.col("timestamp")).cast("date").alias(DAY))


def compact_log(spark: SparkSession, log_dir: str, root: str) -> int | None:
    """Bring the compacted copy of ``log_dir`` under ``root`` up to date, and
    return its version (None without any log).

    Events keep their values and repeats. ``event_date`` is the date of the
    event's time; events without a valid time have none. The log itself and
    replaced versions are left in place for their readers.
    """
    before = latest_version(spark, root)
    events = _log_files(spark, log_dir, root, before)
    newest = events.groupBy("modified").agg(F.collect_set("file").alias("files")) if events is not None else None
    newest = newest.orderBy(F.desc("modified")).first() if newest is not None else None
    if newest is None:
        return before
    version = 0 if before is None else before + 1
    days = fold_days(_dated(events), root, version, version_parts(spark, root, before), EVENT_DDL, lambda rows: rows, keep=False)
    covered = spark.createDataFrame([(file, newest["modified"]) for file in newest["files"]], _COVERED)
    covered.coalesce(1).write.mode("overwrite").parquet(version_path(f"{root}/covered", version))
    record_version(spark, root, version, days)
    return version


def read_compacted_log(spark: SparkSession, log_dir: str, root: str) -> DataFrame:
    """Every event of the log with its ``event_date``: compacted ones, and those
    that came since. Filters on ``event_date`` skip the other days' files."""
    version = latest_version(spark, root)
    compacted = read_days(spark, root, version_parts(spark, root, version), EVENT_DDL)
    since = _log_files(spark, log_dir, root, version)
    return compacted if since is None else compacted.unionByName(_dated(since))
