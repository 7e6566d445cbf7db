"""How many purchases an account makes within a minute: load tests and bots show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.eventtime import epoch_micros
from kassa.functions.money import money_sum, usable_price
from kassa.operators.events import EVENT_TIME_SQL, USABLE_PRICE_SQL, parse_event_time
from kassa.schemas import EVENT_COLUMNS

SPAN = 60_000_000  # microseconds


def buyer_bursts(events: DataFrame) -> DataFrame:
    """Per user: ``events``, ``revenue``, ``most_in_minute`` (the most events in any
    60 seconds) and ``busiest_from``, when the first such minute starts.

    Rows equal in all values are one event, sent again by the producer. Rows
    without a user or a valid time are left out.

    A user's events are compared minute by minute: whatever follows an event
    within 60 seconds lies in its own clock minute or the next. So even an
    account that sends most of all events is spread over many tasks.
    """
    timed = parse_event_time(events.select(*EVENT_COLUMNS)).where("user_id is not null and timestamp is not null").distinct()
    at = timed.select("user_id", "timestamp", "price", epoch_micros(F.col("timestamp")).alias("at"))
    minute = F.floor(F.col("at") / SPAN)
    seen = at.select("*", F.explode(F.array(minute, minute - 1)).alias("minute"))
    following = Window.partitionBy("user_id", "minute").orderBy("at").rangeBetween(0, SPAN - 1)
    counted = seen.withColumn("in_minute", F.count("*").over(following)).where(F.col("minute") == minute)
    best = F.max(F.struct("in_minute", (-F.col("at")).alias("early"), "timestamp"))
    users = counted.groupBy("user_id").agg(
        F.count("*").alias("events"), F.coalesce(money_sum(usable_price(F.col("price"))), F.lit(0.0)).alias("revenue"), best.alias("best")
    )
    return users.select("user_id", "events", "revenue", F.col("best.in_minute").alias("most_in_minute"), F.col("best.timestamp").alias("busiest_from"))


#: DuckDB SQL over ``event_log``.
BUYER_BURSTS_SQL = f"""
WITH timed AS (
  SELECT DISTINCT * FROM (SELECT user_id, product, price, city, {EVENT_TIME_SQL} AS timestamp FROM event_log)
  WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE BETWEEN CURRENT ROW AND {SPAN - 1} FOLLOWING) AS n
  FROM timed
)
SELECT user_id, count(*) AS events, coalesce(sum({USABLE_PRICE_SQL}), 0.0) AS revenue, max(n) AS most_in_minute,
       arg_max(timestamp, n * 100000000000000000::HUGEINT - epoch_us(timestamp)) AS busiest_from
FROM counted GROUP BY user_id"""
