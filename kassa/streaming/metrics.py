"""Live event metrics kept up to date as events stream in.

Each metric is a streaming query whose result after every micro-batch
equals its batch counterpart over all events received so far; no event is
ever dropped for being late, exactly as a dashboard that recomputes from
all history on every refresh would show it.

* Headline KPIs, revenue by city and revenue by product keep Spark state
  keyed by city or product (a few rows per distinct key, however many
  events) in complete mode; each batch's complete result is published as a
  new version.
* The revenue trend keeps one row per non-empty 10-second bucket, stored by
  day; a batch rewrites only the days that it touches. The dense grid with its
  empty buckets is generated when the result is read.
* The newest-events feed cannot be a streaming sort, so each batch merges
  its rows into the previous published top n and publishes the new top n
  under its own batch id: replaying a batch reads the same previous version
  and writes the same result.

Every query has its own checkpoint and resumes from it after a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.money import money_sum, usable_price
from kassa.operators.events import LATEST_N, TREND_SECONDS, bucket_sums, fill_trend, latest_order, parse_event_time
from kassa.schemas import EVENT_COLUMNS, TIMED_EVENT
from kassa.streaming.days import DAY, fold_days, read_days, unused_days
from kassa.streaming.publish import (
    VersionPruner,
    latest_version,
    read_latest,
    read_version,
    record_version,
    version_parts,
    write_version,
)

CITY_STATE = "city string, n bigint, revenue double, priced bigint"
KPI_SCHEMA = "total_transactions bigint, total_revenue double, avg_transaction double, unique_cities bigint"
TREND_STATE = "bucket_start timestamp_ntz, revenue double"


def _start(
    frame: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    trigger: str | None,
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


# --------------------------------------------------------------------------
# Headline KPIs


def keyed_state(stream: DataFrame, *keys: str) -> DataFrame:
    """Per value of ``keys`` (null included): events, revenue of usable prices,
    and how many prices were usable."""
    price = usable_price(F.col("price"))
    return stream.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        money_sum(price).alias("revenue"),
        F.count(price).alias("priced"),
    )


def city_state(stream: DataFrame) -> DataFrame:
    """Per-city state; the headline KPIs and the city ranking are both
    functions of it."""
    return keyed_state(stream, "city")


def kpis_from_city_state(state: DataFrame) -> DataFrame:
    """The headline KPI row from per-city state."""
    return state.agg(*city_state_kpis())


def city_state_kpis() -> list[Column]:
    """The four headline aggregates over rows of per-city state."""
    return [
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce(money_sum(F.col("revenue")), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(money_sum(F.col("revenue")), F.sum("priced")).alias("avg_transaction"),
        F.count("city").cast("long").alias("unique_cities"),
    ]


def running_kpis(stream: DataFrame, out_root: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep the headline KPIs of ``stream`` published under ``out_root``."""
    pruner = VersionPruner(stream.sparkSession)

    def publish(state: DataFrame, batch_id: int) -> None:
        write_version(kpis_from_city_state(state), out_root, batch_id)
        pruner.wrote(out_root, batch_id)

    return _start(city_state(stream), publish, checkpoint, "complete", trigger)


def read_kpis(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published KPI row; the empty-input row when nothing has
    been published yet."""
    version = latest_version(spark, out_root)
    if version is None:
        return kpis_from_city_state(spark.createDataFrame([], CITY_STATE))
    return read_version(spark, out_root, version, KPI_SCHEMA)


# --------------------------------------------------------------------------
# Rankings


def revenue_state(stream: DataFrame, key: str) -> DataFrame:
    """Revenue of usable prices per non-null ``key``."""
    return (
        stream.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(money_sum(usable_price(F.col("price"))), F.lit(0.0)).alias("revenue"))
    )


def ranking_schema(key: str) -> str:
    return f"{key} string, revenue double"


def running_revenue_by(
    stream: DataFrame, key: str, out_root: str, checkpoint: str, trigger: str | None = "5 seconds"
) -> StreamingQuery:
    """Keep revenue per ``key`` (``city`` or ``product``) published."""
    pruner = VersionPruner(stream.sparkSession)

    def publish(state: DataFrame, batch_id: int) -> None:
        write_version(state, out_root, batch_id)
        pruner.wrote(out_root, batch_id)

    return _start(revenue_state(stream, key), publish, checkpoint, "complete", trigger)


def read_ranking(spark: SparkSession, out_root: str, key: str) -> DataFrame:
    """The latest published ranking, highest revenue first, ties by key."""
    return read_latest(spark, out_root, ranking_schema(key)).orderBy(F.desc("revenue"), F.asc(key))


# --------------------------------------------------------------------------
# Trend


def trend_state(stream: DataFrame, every_seconds: int = TREND_SECONDS) -> DataFrame:
    """Revenue per non-empty bucket of events with a valid time, with its day."""
    return bucket_sums(stream, every_seconds).withColumn(DAY, F.col("bucket_start").cast("date"))


def merge_trend(rows: DataFrame) -> DataFrame:
    """Add up the revenue of equal buckets."""
    return rows.groupBy("bucket_start", DAY).agg(money_sum(F.col("revenue")).alias("revenue"))


def running_trend(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    every_seconds: int = TREND_SECONDS,
) -> StreamingQuery:
    """Keep the per-bucket revenue published; late events revise their
    bucket."""
    spark = stream.sparkSession
    pruner = VersionPruner(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = version_parts(spark, out_root, latest_version(spark, out_root, before=batch_id))
        parts = fold_days(trend_state(batch, every_seconds), out_root, batch_id, before, TREND_STATE, merge_trend)
        record_version(spark, out_root, batch_id, parts)
        pruner.wrote(out_root, batch_id, (), unused_days(out_root, before, parts))

    return _start(stream.select("price", "timestamp"), publish, checkpoint, "append", trigger)


def read_trend(spark: SparkSession, out_root: str, every_seconds: int = TREND_SECONDS) -> DataFrame:
    """The latest published trend, dense, in bucket order."""
    parts = version_parts(spark, out_root, latest_version(spark, out_root))
    return fill_trend(read_days(spark, out_root, parts, TREND_STATE).drop(DAY), every_seconds)


# --------------------------------------------------------------------------
# Newest events


def merge_latest(previous: DataFrame, batch: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The newest ``n`` of the previous top n and a batch of raw events."""
    fresh = parse_event_time(batch.select(*EVENT_COLUMNS))
    return previous.unionByName(fresh).orderBy(*latest_order()).limit(n)


def running_latest(
    stream: DataFrame, out_root: str, checkpoint: str, trigger: str | None = "5 seconds", n: int = LATEST_N
) -> StreamingQuery:
    """Keep the ``n`` newest events published."""
    spark = stream.sparkSession
    pruner = VersionPruner(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = read_version(spark, out_root, latest_version(spark, out_root, before=batch_id), TIMED_EVENT)
        write_version(merge_latest(previous, batch, n), out_root, batch_id)
        pruner.wrote(out_root, batch_id)

    return _start(stream.select(*EVENT_COLUMNS), publish, checkpoint, "append", trigger)


def read_latest_events(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published newest-events table, newest first."""
    return read_latest(spark, out_root, TIMED_EVENT).orderBy(*latest_order())
