"""Ingest and live KPIs as one job that can start before there is any event.

Neither the landing folder nor the event log needs to exist. Until the first
file lands, readers see the KPIs of no events; from then on, those of
everything ingested.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kassa.schemas import EVENT
from kassa.session import make_folder
from kassa.streaming.ingest import DEFAULT_TRIGGER, ingest_events
from kassa.streaming.metrics import CITY_STATE, kpis_from_city_state, running_kpis
from kassa.streaming.publish import latest_version, write_version

BEFORE_ANY_BATCH = -1  # streaming batches are numbered from 0


def follow_events(
    spark: SparkSession, landing_dir: str, root: str, max_files: int = 1, trigger: str = DEFAULT_TRIGGER
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries; returns the ingest and the KPIs.

    The log goes to ``log`` under ``root`` and the KPIs to ``kpis``, to be read
    with ``metrics.read_kpis``. Both resume from their checkpoints there.
    """
    log_dir, out = f"{root}/log", f"{root}/kpis"
    if latest_version(spark, out) is None:
        write_version(kpis_from_city_state(spark.createDataFrame([], CITY_STATE)), out, BEFORE_ANY_BATCH)
    ingest = ingest_events(spark, landing_dir, log_dir, f"{root}/checkpoints/ingest", max_files, trigger)
    make_folder(spark, log_dir)
    log = spark.readStream.schema(EVENT).parquet(log_dir)
    return ingest, running_kpis(log, out, f"{root}/checkpoints/kpis", trigger)
