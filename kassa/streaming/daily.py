"""A report per day of event time, kept up to date as events stream in.

Revenue and counts are stored per day and city, so that late events revise
their day without reading its old events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.eventtime import to_event_time
from kassa.functions.money import money_sum
from kassa.operators.events import EVENT_TIME_SQL, USABLE_PRICE_SQL
from kassa.streaming.days import DAY, fold_days, read_days, unused_days
from kassa.streaming.metrics import CITY_STATE, city_state_kpis, keyed_state
from kassa.streaming.publish import KEEP_SECONDS, VersionPruner, latest_version, record_version, version_parts


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DAY, "city").agg(F.sum("n").alias("n"), money_sum(F.col("revenue")).alias("revenue"), F.sum("priced").alias("priced"))


def run_daily_report(
    stream: DataFrame, root: str, checkpoint: str, trigger: str | None = "5 seconds", keep_seconds: float = KEEP_SECONDS
) -> StreamingQuery:
    """Keep the report of ``stream`` published under ``root``.

    Every micro-batch publishes a version; readers of a replaced one have
    ``keep_seconds`` to finish. Versions left by earlier runs are not removed.
    """
    spark = stream.sparkSession
    pruner = VersionPruner(spark, keep_seconds)

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = version_parts(spark, root, latest_version(spark, root, before=batch_id))
        dated = batch.select(to_event_time(F.col("timestamp")).cast("date").alias(DAY), "city", "price")
        parts = fold_days(keyed_state(dated, DAY, "city"), root, batch_id, before, CITY_STATE, _merge)
        record_version(spark, root, batch_id, parts)
        pruner.wrote(root, batch_id, (), unused_days(root, before, parts))

    writer = stream.select("timestamp", "city", "price").writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the report: the headline KPIs of every day with
    events. Events without a valid time share a row without a date."""
    parts = version_parts(spark, root, latest_version(spark, root))
    return read_days(spark, root, parts, CITY_STATE).groupBy(DAY).agg(*city_state_kpis())


#: DuckDB SQL over ``event_log``: what the report holds once all events have arrived.
DAILY_REPORT_SQL = f"""
SELECT CAST({EVENT_TIME_SQL} AS DATE) AS event_date, count(*) AS total_transactions,
       coalesce(sum({USABLE_PRICE_SQL}), 0.0) AS total_revenue, avg({USABLE_PRICE_SQL}) AS avg_transaction,
       count(DISTINCT city) AS unique_cities
FROM event_log GROUP BY 1"""
