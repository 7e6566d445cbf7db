"""The live sales dashboard, refreshed from snapshots of the event log.

Each refresh reads everything committed to the log so far and recomputes
the five panels (headline KPIs, revenue by city and by product, the dense
10-second trend, the 30 newest events), then publishes them together as
one version.  This is the simple, always-correct way to run the dashboard;
its cost grows with the whole history on every refresh, which is what the
incremental streaming job in ``kassa.streaming.live`` avoids.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import events
from kassa.session import run_folder
from kassa.sources.event_log import read_event_log
from kassa.streaming.publish import KEEP_SECONDS, VersionPruner, latest_version, record_version

REFRESH_SECONDS = 5.0


def panels(log: DataFrame) -> dict[str, DataFrame]:
    """The five dashboard panels over a snapshot of the event log."""
    return {
        "kpis": events.event_kpis(log),
        "revenue_by_city": events.revenue_by(log, "city"),
        "revenue_by_product": events.revenue_by(log, "product"),
        "revenue_trend": events.revenue_trend(log),
        "latest_events": events.latest_events(log),
    }


def refresh(spark: SparkSession, log_dir: str, out_root: str, version: int) -> None:
    """Recompute every panel from the log and publish them as ``version``."""
    for name, df in panels(read_event_log(spark, log_dir)).items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}/v={version}")
    record_version(spark, out_root, version)


def read_dashboard(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The panels of the newest complete refresh."""
    version = latest_version(spark, out_root)
    if version is None:
        return {}
    return {name: spark.read.parquet(f"{out_root}/{name}/v={version}") for name in panels_names()}


def panels_names() -> tuple[str, ...]:
    return ("kpis", "revenue_by_city", "revenue_by_product", "revenue_trend", "latest_events")


def run_dashboard(
    spark: SparkSession,
    log_dir: str,
    out_root: str,
    every_seconds: float = REFRESH_SECONDS,
    refreshes: int | None = None,
    keep_seconds: float = KEEP_SECONDS,
) -> int:
    """Refresh every ``every_seconds`` (``refreshes`` times, or forever).
    Readers of a replaced version have ``keep_seconds`` to finish. Returns the
    last version published."""
    pruner = VersionPruner(spark, keep_seconds)
    version = (latest_version(spark, out_root) or 0) + 1
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        refresh(spark, log_dir, out_root, version)
        pruner.wrote(out_root, version, panels_names())
        done += 1
        if refreshes is not None and done >= refreshes:
            break
        version += 1
        time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))
    return version


def panel_summary(panels_by_name: dict[str, DataFrame]) -> DataFrame:
    """One row per panel: its name, row count and revenue total (null for
    the newest-events table, which is a sample, not a breakdown)."""
    parts = []
    for name, df in panels_by_name.items():
        if name == "kpis":
            measure = F.sum("total_revenue")
        elif name == "latest_events":
            measure = F.lit(None).cast("double")
        else:
            measure = F.sum("revenue")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), measure.alias("revenue")).select(
                F.lit(name).alias("panel"), "rows", "revenue"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of the dashboard over the folder's event log; returns the
    per-panel summary of what was published."""
    out_root = run_folder(spark, "live_dashboard_refresh")
    run_dashboard(spark, f"{data_dir}/event_log.parquet", out_root, refreshes=1)
    return panel_summary(read_dashboard(spark, out_root))
