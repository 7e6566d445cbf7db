"""Snapshot of the Parquet event log.

The log is written by a streaming file sink, which records every committed
file in ``_spark_metadata``.  Reading the directory (not a glob of its
files) makes Spark honour that record, so files of an unfinished batch are
never seen.  A log that does not exist yet reads as an empty table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kassa.schemas import EVENT


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Every committed event with the fixed five-column schema."""
    try:
        return spark.read.schema(EVENT).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], EVENT)
