"""All live metrics from one streaming query over the event log.

Instead of one stateful query per metric, a single ``foreachBatch`` query
folds every micro-batch into small versioned tables: per-city and
per-product partial sums, per-bucket revenue and the newest events.  Each
batch reads the previous version of each table, merges the batch's own
pre-aggregated rows into it, and publishes the next version under its batch
id, so a replayed batch reproduces exactly the same versions.  The trend is
stored by day, and only the days of the batch are merged.  The batch is
cached once and aggregated four times; only aggregates (a few rows per
city, product or bucket) are ever merged, never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.money import money_sum
from kassa.operators.events import LATEST_N, TREND_SECONDS, fill_trend, latest_order
from kassa.schemas import EVENT_COLUMNS, TIMED_EVENT
from kassa.streaming.days import DAY, fold_days, read_days, unused_days
from kassa.streaming.metrics import (
    CITY_STATE,
    TREND_STATE,
    city_state,
    keyed_state,
    kpis_from_city_state,
    merge_latest,
    merge_trend,
    trend_state,
)
from kassa.streaming.publish import (
    KEEP_SECONDS,
    VersionPruner,
    latest_version,
    read_version,
    record_version,
    version_parts,
    write_panel,
)

PRODUCT_STATE = "product string, n bigint, revenue double, priced bigint"
PANELS = ("by_city", "by_product", "latest")  # written anew by every batch


def _merge_keyed(previous: DataFrame, delta: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """Add ``delta``'s per-key sums to ``previous`` (full outer merge by key).
    Money (``revenue``) is added exactly, counts as integers."""
    return previous.unionByName(delta).groupBy(key).agg(
        *[(money_sum(F.col(c)) if c == "revenue" else F.sum(c)).alias(c) for c in sums]
    )


def fold_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, n_latest: int = LATEST_N) -> list[tuple[str, int]]:
    """Merge one micro-batch of raw events into every panel's table. Returns
    the folders of the trend's days that this replaced, with their versions.

    All panels of one batch share one version number, recorded once after
    every panel is written, so readers always see panels of the same batch.
    """
    batch = batch.select(*EVENT_COLUMNS).persist()
    try:
        before = latest_version(spark, root, before=batch_id)
        schemas = {"by_city": CITY_STATE, "by_product": PRODUCT_STATE, "latest": TIMED_EVENT}
        previous = {p: read_version(spark, f"{root}/{p}", before, schema) for p, schema in schemas.items()}
        merged = {
            "by_city": _merge_keyed(previous["by_city"], city_state(batch), "city", ["n", "revenue", "priced"]),
            "by_product": _merge_keyed(
                previous["by_product"], keyed_state(batch, "product"), "product", ["n", "revenue", "priced"]
            ),
            "latest": merge_latest(previous["latest"], batch, n_latest),
        }
        for p, panel in merged.items():
            write_panel(panel, f"{root}/{p}", batch_id)
        old_days = version_parts(spark, root, before)
        days = fold_days(trend_state(batch), f"{root}/trend", batch_id, old_days, TREND_STATE, merge_trend)
        record_version(spark, root, batch_id, days)
        return unused_days(f"{root}/trend", old_days, days)
    finally:
        batch.unpersist()


def run_live_metrics(
    stream: DataFrame, root: str, checkpoint: str, trigger: str | None = "5 seconds", n_latest: int = LATEST_N,
    keep_seconds: float = KEEP_SECONDS,
) -> StreamingQuery:
    """Keep every live panel published under ``root``. Readers of a replaced
    version have ``keep_seconds`` to finish."""
    spark = stream.sparkSession
    pruner = VersionPruner(spark, keep_seconds)

    def publish(batch: DataFrame, batch_id: int) -> None:
        unused = fold_batch(spark, batch, root, batch_id, n_latest)
        pruner.wrote(root, batch_id, PANELS, unused)

    writer = stream.select(*EVENT_COLUMNS).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_panels(spark: SparkSession, root: str, every_seconds: int = TREND_SECONDS) -> dict[str, DataFrame]:
    """The panels of the latest published batch, in the dashboard's shapes."""
    version = latest_version(spark, root)
    by_city = read_version(spark, f"{root}/by_city", version, CITY_STATE)
    by_product = read_version(spark, f"{root}/by_product", version, PRODUCT_STATE)
    trend = read_days(spark, f"{root}/trend", version_parts(spark, root, version), TREND_STATE)
    return {
        "kpis": kpis_from_city_state(by_city),
        "revenue_by_city": by_city.where(F.col("city").isNotNull())
        .select("city", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("city")),
        "revenue_by_product": by_product.where(F.col("product").isNotNull())
        .select("product", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("product")),
        "revenue_trend": fill_trend(trend.drop(DAY), every_seconds),
        "latest_events": read_version(spark, f"{root}/latest", version, TIMED_EVENT).orderBy(*latest_order()),
    }
