"""The three input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.schemas import EVENT, EVENT_DROP, SALE_RAW


def transactions_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines, every cell as text."""
    return spark.read.schema(SALE_RAW).parquet(f"{data_dir}/transactions_raw.parquet")


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events already ingested into the log."""
    return spark.read.schema(EVENT).parquet(f"{data_dir}/event_log.parquet")


def event_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed JSON event files."""
    return spark.read.schema(EVENT_DROP).parquet(f"{data_dir}/event_drops.parquet")
