"""Event queries over a data folder: the dashboard's metrics and the
monitoring of landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import backlog, bursts, drops, events
from kassa.plans.inputs import event_drops, event_log

TREND_START = dt.datetime(2026, 2, 1)
TREND_END = dt.datetime(2026, 3, 1)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged events with the time parsed."""
    return events.parse_event_time(event_log(spark, data_dir))


def event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline numbers."""
    return events.event_kpis(event_log(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers with whole-dollar labels."""
    return events.kpi_labels(event_log(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per city, highest first."""
    return events.revenue_by(event_log(spark, data_dir), "city")


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product, highest first."""
    return events.revenue_by(event_log(spark, data_dir), "product")


def city_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per city and product, highest first."""
    return events.revenue_by_city_and_product(event_log(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 10-second revenue trend from the first to the last event."""
    return events.revenue_trend(event_log(spark, data_dir))


def revenue_trend_bounded(
    spark: SparkSession, data_dir: str, start: dt.datetime = TREND_START, end: dt.datetime = TREND_END
) -> DataFrame:
    """Dense 10-second revenue trend over ``[start, end)``."""
    return events.revenue_trend(event_log(spark, data_dir), start=start, end=end)


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 newest events."""
    return events.latest_events(event_log(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts over the event log."""
    return events.event_quality_report(event_log(spark, data_dir))


def event_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON lines parsed into events."""
    return drops.parse_event_lines(event_drops(spark, data_dir))


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, events, unreadable lines and event-time span."""
    return drops.ingest_file_report(event_drops(spark, data_dir))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trigger of a one-file intake: files read, lag and files waiting."""
    return backlog.ingest_backlog(event_drops(spark, data_dir))


def buyer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most purchases that each account makes within a minute."""
    return bursts.buyer_bursts(event_log(spark, data_dir))
