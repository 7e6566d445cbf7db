"""How far a capped intake of landed files falls behind the producers.

A trigger fires at every multiple of the interval and reads the files that have
landed, earliest first, up to the cap. File ``i`` is therefore read at the first
trigger after its landing, or one interval after file ``i - cap``, whichever is
later. Written out, that is a running maximum over every ``cap``-th file, so the
schedule needs no simulation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.eventtime import epoch, epoch_micros
from kassa.operators.drops import is_blank
from kassa.sources.ordered import numbered, with_running_max


def _time(seconds: Column) -> Column:
    days = F.floor(seconds / 86_400).cast("int")
    return epoch() + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds - days * 86_400)


def ingest_backlog(drops: DataFrame, max_files: int = 1, trigger_seconds: int = 5) -> DataFrame:
    """One row per trigger that reads files: ``batch_time``, ``files`` and
    ``events`` read, ``lag_seconds`` since the earliest of them landed, and
    ``waiting_files``, landed but not read yet.

    ``drops`` holds the lines of landed files. A file lands with its last line;
    blank lines are no events. A lag or a number of waiting files that keeps
    growing means that the cap is too low for the producers.
    """
    if max_files < 1 or trigger_seconds < 1:
        raise ValueError("the cap and the interval must be at least 1")
    files = drops.groupBy("file_name").agg(F.max("dropped_at").alias("landed"), F.count_if(~is_blank(F.col("body"))).alias("events"))
    files = numbered(files.where("landed is not null"), "landed", "file_name")
    seen = F.ceil(epoch_micros(F.col("landed")) / (trigger_seconds * 1_000_000))  # the first trigger that sees the file
    turn = F.floor(F.col("row") / max_files)
    files = with_running_max(files.withColumn("seen", seen), F.col("seen") - turn, "late", F.col("row") % max_files)
    batches = files.groupBy((F.col("late") + turn).alias("trigger")).agg(
        F.count("*").alias("files"), F.sum("events").alias("events"), F.min("landed").alias("first"), F.max("row").alias("read")
    )
    # A trigger that sees new files always reads some, so it has a row to note them in.
    landed = files.groupBy(F.col("seen").alias("trigger")).agg(F.max("row").alias("landed"))
    batches = with_running_max(numbered(batches.join(landed, "trigger", "left"), "trigger"), F.col("landed"), "landed_so_far")
    at = F.col("trigger") * trigger_seconds
    return batches.select(
        _time(at).alias("batch_time"),
        "files",
        "events",
        ((at * 1_000_000 - epoch_micros(F.col("first"))) / 1_000_000).alias("lag_seconds"),
        (F.col("landed_so_far") - F.col("read")).alias("waiting_files"),
    )


#: DuckDB SQL over ``event_drops``, for one file per trigger every 5 seconds.
INGEST_BACKLOG_SQL = r"""
WITH files AS (
  SELECT file_name, max(dropped_at) AS landed, count(*) FILTER (WHERE NOT regexp_full_match(body, '\s*')) AS events
  FROM event_drops GROUP BY file_name
),
seen AS (
  SELECT *, row_number() OVER (ORDER BY landed, file_name) - 1 AS i, CAST(ceil(epoch_us(landed) / 5000000.0) AS BIGINT) AS slot
  FROM files
),
read AS (SELECT *, i + max(slot - i) OVER (ORDER BY i) AS fired FROM seen)
SELECT make_timestamp(fired * 5000000) AS batch_time, CAST(1 AS BIGINT) AS files, events,
       (fired * 5000000 - epoch_us(landed)) / 1000000.0 AS lag_seconds,
       (SELECT count(*) FROM seen AS other WHERE other.slot <= read.fired) - i - 1 AS waiting_files
FROM read"""
