"""Live-dashboard metrics over purchase events.

Events follow dashboard rules rather than SQL rules for nulls: a missing or
NaN price is skipped by sums and means, a group whose prices are all missing
sums to 0.0, and rows with a null city (or product) are left out of the
per-city (per-product) ranking while still counted in the headline KPIs.

The dense revenue trend is the one operator that needs more than a plain
aggregate: Spark's time windows only produce buckets that hold events, so
the empty buckets in between are generated from the first and last bucket.
The grid is generated one day per row, spread over tasks, never as one big
array in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.eventtime import bucket_of, day_of, seconds, to_event_time
from kassa.functions.money import dollar_label, money_avg, money_sum, usable_price
from kassa.schemas import EVENT_COLUMNS

TREND_SECONDS = 10
LATEST_N = 30


def parse_event_time(events: DataFrame, col: str = "timestamp") -> DataFrame:
    """Replace the timestamp text by a ``TIMESTAMP_NTZ``; unparsable text
    becomes null.  A frame without the column is returned unchanged."""
    if col not in events.columns:
        return events
    return events.withColumn(col, to_event_time(F.col(col)))


def kpi_columns() -> list[Column]:
    """The four headline aggregates, for batch and streaming use alike."""
    price = usable_price(F.col("price"))
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(money_sum(price), F.lit(0.0)).alias("total_revenue"),
        money_avg(price).alias("avg_transaction"),
        F.count_distinct("city").alias("unique_cities"),
    ]


def event_kpis(events: DataFrame) -> DataFrame:
    """One row: ``total_transactions`` (every row), ``total_revenue`` (sum of
    usable prices, 0.0 if none), ``avg_transaction`` (their mean, null if
    none) and ``unique_cities`` (distinct non-null city texts)."""
    return events.agg(*kpi_columns())


def kpi_labels(events: DataFrame) -> DataFrame:
    """The KPI row with revenue and mean as whole-dollar labels."""
    return event_kpis(events).select(
        "total_transactions",
        dollar_label(F.col("total_revenue")).alias("revenue_label"),
        dollar_label(F.col("avg_transaction")).alias("avg_label"),
        "unique_cities",
    )


def revenue_by(events: DataFrame, key: str) -> DataFrame:
    """Revenue per non-null ``key`` (``city`` or ``product``), highest first,
    ties by key; no limit."""
    return (
        events.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(money_sum(usable_price(F.col("price"))), F.lit(0.0)).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc(key))
    )


def revenue_by_city_and_product(events: DataFrame) -> DataFrame:
    """Revenue per (city, product) pair with both keys present, highest
    first, ties by city then product; no limit."""
    return (
        events.where(F.col("city").isNotNull() & F.col("product").isNotNull())
        .groupBy("city", "product")
        .agg(F.coalesce(money_sum(usable_price(F.col("price"))), F.lit(0.0)).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("city"), F.asc("product"))
    )


def bucket_sums(events: DataFrame, every_seconds: int = TREND_SECONDS) -> DataFrame:
    """Sparse trend: ``(bucket_start, revenue)`` for every bucket that holds
    at least one event with a valid time.

    The key is made non-nullable (the window already drops null times), so
    the optimizer adds no null filter that would parse every time again.
    """
    timed = parse_event_time(events.select("price", "timestamp"))
    keyed = timed.select("price", bucket_of(F.col("timestamp"), every_seconds).alias("bucket_start"))
    return keyed.groupBy(F.coalesce("bucket_start", _ntz(_dt.datetime(1970, 1, 1))).alias("bucket_start")).agg(
        F.coalesce(money_sum(usable_price(F.col("price"))), F.lit(0.0)).alias("revenue")
    )


def bucket_grid(bounds: DataFrame, every_seconds: int) -> DataFrame:
    """Every bucket start from ``lo`` to ``hi`` of the rows of ``bounds``,
    with the ``day`` it falls in.

    Days are listed first, range-partitioned and only then expanded into
    their buckets, so a long range is generated by many tasks; and sorting
    the result by (day, bucket) needs no further shuffle, because each
    partition already holds consecutive days in order.
    """
    days = bounds.select(
        "lo", "hi", F.explode(F.sequence(day_of(F.col("lo")), day_of(F.col("hi")), seconds(86_400))).alias("day")
    )
    first = F.greatest(F.col("lo"), F.col("day"))
    last = F.least(F.col("hi"), F.col("day") + seconds(86_400 - every_seconds))
    return days.repartitionByRange("day").select(
        "day", F.explode(F.sequence(first, last, seconds(every_seconds))).alias("bucket_start")
    )


def fill_trend(
    sparse: DataFrame,
    every_seconds: int = TREND_SECONDS,
    start: _dt.datetime | None = None,
    end: _dt.datetime | None = None,
) -> DataFrame:
    """Dense trend from sparse ``(bucket_start, revenue)`` rows.

    The grid covers ``[start, end)`` and buckets outside are dropped. Where a
    bound is missing, it starts or ends with the first or last bucket present.
    Rows are ``(bucket_start, revenue)`` in bucket order, empty buckets 0.0.
    The width must divide a day, so that buckets never straddle midnight.
    """
    if 86_400 % every_seconds:
        raise ValueError("the bucket width must divide a day")
    epoch = _dt.datetime(1970, 1, 1)
    lo = hi = None
    if start is not None:
        lo = epoch + _dt.timedelta(seconds=int((start - epoch).total_seconds()) // every_seconds * every_seconds)
        sparse = sparse.where(F.col("bucket_start") >= _ntz(lo))
    if end is not None:
        hi = epoch + _dt.timedelta(seconds=(-(-int((end - epoch).total_seconds()) // every_seconds) - 1) * every_seconds)
        sparse = sparse.where(F.col("bucket_start") <= _ntz(hi))
    if lo is None or hi is None:
        # Open bounds are taken from the sparse sums themselves, revenue
        # included, so the optimizer can neither answer min and max straight
        # from the scan nor prune the prices: both uses of the sparse sums
        # are then the same plan, and its shuffle is computed once and
        # reused instead of reading the input a second time.
        bounds = sparse.agg(
            F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"), F.sum("revenue").alias("revenue")
        ).where(F.col("revenue").isNotNull())
    else:
        bounds = sparse.sparkSession.range(1)
    bounds = bounds.select(_ntz(lo).alias("lo") if lo else "lo", _ntz(hi).alias("hi") if hi else "hi").where("lo <= hi")
    grid = bucket_grid(bounds, every_seconds)
    return (
        grid.join(sparse, "bucket_start", "left")
        .select("day", "bucket_start", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))
        .orderBy("day", "bucket_start")
        .drop("day")
    )


def revenue_trend(
    events: DataFrame,
    every_seconds: int = TREND_SECONDS,
    start: _dt.datetime | None = None,
    end: _dt.datetime | None = None,
) -> DataFrame:
    """Revenue per ``every_seconds`` bucket, dense, in bucket order.

    Buckets are ``[s, s + every)`` with ``s`` a whole multiple of the width
    on the event clock.  Exactly the buckets of ``[start, end)`` appear and
    events outside are ignored, so a stray clock-skewed event cannot stretch
    the grid.  Without a bound, the earliest or latest event gives it.
    """
    ts = to_event_time(F.col("timestamp"))
    if start is not None:
        events = events.where(ts >= _ntz(start))
    if end is not None:
        events = events.where(ts < _ntz(end))
    return fill_trend(bucket_sums(events, every_seconds), every_seconds, start, end)


def _ntz(value: _dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_order() -> list[Column]:
    """Newest first, null times last; ties by the other columns ascending,
    nulls last (NaN above every number)."""
    return [
        F.desc_nulls_last("timestamp"),
        F.asc_nulls_last("user_id"),
        F.asc_nulls_last("product"),
        F.asc_nulls_last("price"),
        F.asc_nulls_last("city"),
    ]


def latest_events(events: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The ``n`` newest events with their parsed time.  Plans as a top-n:
    each task keeps only its own newest ``n`` rows."""
    return parse_event_time(events.select(*EVENT_COLUMNS)).orderBy(*latest_order()).limit(n)


def event_quality_report(events: DataFrame) -> DataFrame:
    """One row of data-quality counts over the event log.

    Rows are grouped once over all five columns (copies collapse map-side);
    every count is then a weighted sum over the groups, and the number of
    groups gives the distinct rows for ``repeated_rows``.
    """
    groups = events.select(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long").alias(name)

    parsed = to_event_time(F.col("timestamp"))
    report = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        *[weighted(F.col(c).isNull(), f"null_{c}") for c in EVENT_COLUMNS],
        weighted(F.isnan("price"), "nan_price"),
        weighted(F.col("price") < 0, "negative_price"),
        weighted(F.col("timestamp").isNotNull() & parsed.isNull(), "bad_timestamp"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return report.select(
        "rows",
        *[f"null_{c}" for c in EVENT_COLUMNS],
        "nan_price",
        "negative_price",
        "bad_timestamp",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``event_log``, used by the tests.

EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match(timestamp,
    '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\s*')
  THEN TRY_CAST(replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END"""

USABLE_PRICE_SQL = "CASE WHEN NOT isnan(price) THEN price END"

PARSE_EVENT_TIME_SQL = f"SELECT user_id, product, price, city, {EVENT_TIME_SQL} AS timestamp FROM event_log"

EVENT_KPIS_SQL = f"""
SELECT count(*) AS total_transactions,
       coalesce(sum({USABLE_PRICE_SQL}), 0.0) AS total_revenue,
       avg({USABLE_PRICE_SQL}) AS avg_transaction,
       count(DISTINCT city) AS unique_cities
FROM event_log"""

KPI_LABELS_SQL = f"""
SELECT total_transactions,
       '$' || CAST(CAST(trunc(total_revenue) AS HUGEINT) AS VARCHAR) AS revenue_label,
       '$' || CAST(CAST(trunc(avg_transaction) AS HUGEINT) AS VARCHAR) AS avg_label,
       unique_cities
FROM ({EVENT_KPIS_SQL})"""

REVENUE_BY_CITY_SQL = f"""
SELECT city, coalesce(sum({USABLE_PRICE_SQL}), 0.0) AS revenue
FROM event_log WHERE city IS NOT NULL GROUP BY city ORDER BY revenue DESC, city ASC"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, coalesce(sum({USABLE_PRICE_SQL}), 0.0) AS revenue
FROM event_log WHERE product IS NOT NULL GROUP BY product ORDER BY revenue DESC, product ASC"""

CITY_PRODUCT_REVENUE_SQL = f"""
SELECT city, product, coalesce(sum({USABLE_PRICE_SQL}), 0.0) AS revenue
FROM event_log WHERE city IS NOT NULL AND product IS NOT NULL GROUP BY city, product
ORDER BY revenue DESC, city ASC, product ASC"""

REVENUE_TREND_SQL = f"""
WITH timed AS (
  SELECT {EVENT_TIME_SQL} AS ts, {USABLE_PRICE_SQL} AS price FROM event_log
),
sparse AS (
  SELECT time_bucket(INTERVAL 10 SECOND, ts) AS bucket_start, coalesce(sum(price), 0.0) AS revenue
  FROM timed WHERE ts IS NOT NULL GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 10 SECOND)) AS bucket_start
  FROM sparse
)
SELECT grid.bucket_start, coalesce(sparse.revenue, 0.0) AS revenue
FROM grid LEFT JOIN sparse USING (bucket_start) ORDER BY bucket_start"""

REVENUE_TREND_BOUNDED_SQL = f"""
WITH timed AS (
  SELECT {EVENT_TIME_SQL} AS ts, {USABLE_PRICE_SQL} AS price FROM event_log
),
sparse AS (
  SELECT time_bucket(INTERVAL 10 SECOND, ts) AS bucket_start, coalesce(sum(price), 0.0) AS revenue
  FROM timed WHERE ts >= TIMESTAMP '2026-02-01 00:00:00' AND ts < TIMESTAMP '2026-03-01 00:00:00' GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-02-28 23:59:50',
                                INTERVAL 10 SECOND)) AS bucket_start
)
SELECT grid.bucket_start, coalesce(sparse.revenue, 0.0) AS revenue
FROM grid LEFT JOIN sparse USING (bucket_start) ORDER BY bucket_start"""

LATEST_EVENTS_SQL = f"""
SELECT user_id, product, price, city, {EVENT_TIME_SQL} AS timestamp FROM event_log
ORDER BY timestamp DESC NULLS LAST, user_id ASC NULLS LAST, product ASC NULLS LAST,
         price ASC NULLS LAST, city ASC NULLS LAST
LIMIT 30"""

EVENT_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE product IS NULL) AS null_product,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE price < 0) AS negative_price,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND ({EVENT_TIME_SQL}) IS NULL) AS bad_timestamp,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_log)) AS repeated_rows
FROM event_log"""
