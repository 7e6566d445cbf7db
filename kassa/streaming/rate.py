"""Throughput and lag of the event ingest per micro-batch, against the producers.

The ingest caps the files it takes per micro-batch and fires on a fixed
interval, so its intake is bounded by ``max_files`` files per trigger; when
producers land events faster than that, the backlog and the lag grow.  This
module records the progress Spark reports for every micro-batch of an
ingest run and sets it beside the producers' landing rate measured from
the landed lines themselves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from kassa.functions.eventtime import epoch_micros
from kassa.streaming.ingest import INTAKE

PROGRESS_SCHEMA = (
    "batch_id long, batch_started string, input_rows long, duration_ms long, processed_rows_per_second double,"
    " lag_seconds double"
)


def lag_seconds(started: str, intake: Row | None) -> float | None:
    """How long the first file of a micro-batch had been waiting when the batch
    started; None for a batch without files."""
    if intake is None or intake["first_landed"] is None:
        return None
    return datetime.fromisoformat(started).timestamp() - intake["first_landed"] / 1e6


class ProgressRecorder(StreamingQueryListener):
    """Keeps the progress report of every micro-batch of one query."""

    def __init__(self) -> None:
        self.query_id = None
        self.rows: list[tuple] = []

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if self.query_id is not None and str(p.id) != str(self.query_id):
            return
        intake = p.observedMetrics.get(INTAKE)
        lines = int(intake["lines"]) if intake else 0  # Spark's own count may be one of files
        took = int((p.durationMs or {}).get("triggerExecution", 0))
        per_second = 1000.0 * lines / took if took else 0.0
        self.rows.append((int(p.batchId), str(p.timestamp), lines, took, per_second, lag_seconds(str(p.timestamp), intake)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def producer_rates(drops: DataFrame) -> DataFrame:
    """One row: landed files, non-blank lines, and lines and files landed per
    second over the span of landing times."""
    span = (epoch_micros(F.max("dropped_at")) - epoch_micros(F.min("dropped_at"))) / F.lit(1e6)
    events = F.count_if(~F.col("body").rlike(r"^\s*\z"))
    return drops.agg(
        F.count_distinct("file_name").alias("files"),
        events.alias("events"),
        F.try_divide(events, span).alias("producer_events_per_second"),
        F.try_divide(F.count_distinct("file_name"), span).alias("producer_files_per_second"),
    )


def rate_report(
    spark: SparkSession, progress: list[tuple], drops: DataFrame, max_files: int, trigger_seconds: float
) -> DataFrame:
    """Per micro-batch: rows taken in, time spent, rows per second and lag, beside
    the producers' landing rate and the most the capped intake can take per
    second at the trigger interval."""
    rates = producer_rates(drops)
    per_file = rates.select(F.try_divide("events", "files")).scalar()
    producer = rates.select("producer_events_per_second").scalar()
    batches = spark.createDataFrame(progress, PROGRESS_SCHEMA).where(F.col("input_rows") > 0)
    return batches.select(
        "batch_id",
        "batch_started",
        "input_rows",
        "duration_ms",
        "processed_rows_per_second",
        "lag_seconds",
        producer.alias("producer_events_per_second"),
        (per_file * F.lit(max_files / trigger_seconds)).alias("capped_events_per_second"),
    ).orderBy("batch_id")
