"""Opt-in streaming trend with bounded state.

The default trend never drops a late event, so its state grows with the
time span it covers.  This variant bounds the state with a watermark: a
bucket is final once the latest event time seen, minus ``delay``, passes its
end; it is then emitted once and its state dropped, and events arriving
later for it are ignored.  Final buckets are appended to a Parquet table
by the file sink (exactly once across restarts).

The time seen moves with the events, but never past the arrival of their
file, so a clock that runs days ahead can't make other events late. An event
dated after its file's arrival still counts in its own bucket, as a separate
row that becomes final with the events that arrived with it; reading the trend
adds up a bucket's rows. File times are read in the session's time zone, which
should be that of the event times.

Watermarks need a zoned timestamp, so the local event time is carried as
the same wall-clock reading in UTC (time zone independent both ways).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.eventtime import epoch, epoch_micros, to_event_time
from kassa.functions.money import money_sum, usable_price
from kassa.operators.events import TREND_SECONDS, fill_trend

DEFAULT_DELAY = "1 hour"
FINAL_BUCKETS = "bucket_start timestamp_ntz, revenue double"


def watermarked_trend(stream: DataFrame, delay: str = DEFAULT_DELAY, every_seconds: int = TREND_SECONDS) -> DataFrame:
    """Final per-bucket revenue of a stream of raw events read from files."""
    at, arrived = F.col("at"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    # Parsed in a step of its own: what follows reads the time several times.
    timed = stream.select(
        to_event_time(F.col("timestamp")).alias("time"),
        arrived.alias("arrived"),
        usable_price(F.col("price")).alias("price"),
    ).where("time is not null")
    timed = timed.select(epoch_micros(F.col("time")).alias("at"), epoch_micros(F.col("arrived")).alias("arrived"), "price")
    timed = timed.select(
        F.timestamp_micros(F.least("at", "arrived")).alias("seen"),
        (at - F.pmod(at, F.lit(every_seconds * 1_000_000))).alias("bucket"),
        "price",
    )
    buckets = (
        timed.withWatermark("seen", delay)
        .groupBy(F.window("seen", f"{every_seconds} seconds"), "bucket")
        .agg(F.coalesce(money_sum(F.col("price")), F.lit(0.0)).alias("revenue"))
    )
    return buckets.select(F.timestamp_add("MICROSECOND", F.col("bucket"), epoch()).alias("bucket_start"), "revenue")


def run_watermarked_trend(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
    trigger: str | None = "5 seconds",
) -> StreamingQuery:
    """Append each bucket to ``out_dir`` once it is final."""
    writer = (
        watermarked_trend(stream, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_final_trend(spark: SparkSession, out_dir: str, every_seconds: int = TREND_SECONDS) -> DataFrame:
    """The final buckets so far, dense between the first and last of them."""
    final = spark.read.schema(FINAL_BUCKETS).parquet(out_dir)
    final = final.groupBy("bucket_start").agg(money_sum(F.col("revenue")).alias("revenue"))
    return fill_trend(final, every_seconds)
