"""Typing of raw cells and event times, on small hand-made rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from kassa.functions.cells import present, to_price, to_quantity, to_sale_date
from kassa.functions.eventtime import bucket_of, to_event_time
from kassa.functions.money import dollar_label, usable_price


def _one_col(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_price_forms(spark):
    cells = ["19.99", " 5.0 ", "+3", "-2.5", "1e2", ".5", "7.", "NaN", "Inf", "-Inf",
             "N/A", "$19.99", "12,50", "1.2.3", "abc", "", None, "free", "-", "1.5f", "Infinity", "0x10"]
    got = _one_col(spark, cells, to_price)
    expected = [19.99, 5.0, 3.0, -2.5, 100.0, 0.5, 7.0, "nan", math.inf, -math.inf] + [None] * 12
    for g, e in zip(got, expected):
        if e == "nan":
            assert math.isnan(g)
        else:
            assert g == e


def test_quantity_forms(spark):
    cells = ["2", "+5", "-1", "0", "007", "2.0", " 2", "1 ", "1e2", "two", "3000000000", "2147483647", "", None, "5\n"]
    got = _one_col(spark, cells, to_quantity)
    assert got == [2, 5, -1, 0, 7, None, None, None, None, None, None, 2147483647, None, None, None]


def test_sale_date_is_strict(spark):
    cells = ["2024-02-29", "2024-02-30", "2024-1-5", "2024/01/05", "05-01-2024", " 2024-01-05", "2024-01-05 ",
             "2024-01-05 10:00:00", "", None, "2023-13-01", "2024-01-05\n"]
    got = _one_col(spark, cells, to_sale_date)
    assert got == [dt.date(2024, 2, 29)] + [None] * 11


def test_empty_cell_is_null_text_kept(spark):
    got = _one_col(spark, ["", " ", "a ", "É", None], present)
    assert got == [None, " ", "a ", "É", None]


def test_event_time_forms(spark):
    cells = ["2026-02-01 00:00:04", "2026-02-01T00:00:04", "2026-02-10 22:15:39.250", " 2026-02-10 22:15:39 ",
             "2026-02-01 00:00:04.123456", "2026-02-01 00:00:04.1234567", "2026-02-30 10:00:00",
             "2026-02-01 24:00:00", "2026-02-01 23:60:00", "31/02/2026 10:00:00", "2026-2-01 00:00:04",
             "junk", "", "N/A", "yesterday", None]
    got = _one_col(spark, cells, to_event_time)
    assert got[:5] == [
        dt.datetime(2026, 2, 1, 0, 0, 4),
        dt.datetime(2026, 2, 1, 0, 0, 4),
        dt.datetime(2026, 2, 10, 22, 15, 39, 250000),
        dt.datetime(2026, 2, 10, 22, 15, 39),
        dt.datetime(2026, 2, 1, 0, 0, 4, 123456),
    ]
    assert got[5:] == [None] * 11


def test_event_time_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one_col(spark, ["2026-03-08 02:30:00"], to_event_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # A wall-clock time that does not exist in New York is still kept as written.
    assert got == [dt.datetime(2026, 3, 8, 2, 30)]


def test_buckets_align_to_the_clock(spark):
    df = spark.createDataFrame([("2026-02-01 00:00:09.999",), ("2026-02-01 00:00:10",), ("1969-12-31 23:59:55",)], "s string")
    rows = df.select(bucket_of(to_event_time(F.col("s")), 10).alias("b")).collect()
    assert [r.b for r in rows] == [
        dt.datetime(2026, 2, 1, 0, 0, 0),
        dt.datetime(2026, 2, 1, 0, 0, 10),
        dt.datetime(1969, 12, 31, 23, 59, 50),
    ]


def test_dollar_label_truncates_toward_zero(spark):
    got = _one_col(spark, [49.63, -3.7, 0.0, 1e12 + 0.9, None], dollar_label, "x double")
    assert got == ["$49", "$-3", "$0", "$1000000000000", None]


def test_usable_price_skips_nan(spark):
    got = _one_col(spark, [1.5, float("nan"), None, -2.0], usable_price, "x double")
    assert got == [1.5, None, None, -2.0]


def test_buckets_ignore_daylight_saving(spark):
    from kassa.operators.drops import ingest_file_report
    from kassa.operators.events import revenue_trend
    from kassa.schemas import EVENT

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:00-03:00 on 2026-03-08 does not exist in New York; the event
        # clock has no zone, so the hour is still there.
        rows = [(1, "a", 1.0, "c", "2026-03-08 01:59:55"), (1, "a", 2.0, "c", "2026-03-08 03:00:05")]
        trend = revenue_trend(spark.createDataFrame(rows, EVENT)).collect()
        drops = spark.createDataFrame(
            [("f", dt.datetime(2026, 3, 8, 3, 0, 0), 1, '{"timestamp": "2026-03-08 01:59:59"}')],
            "file_name string, dropped_at timestamp_ntz, line_no int, body string",
        )
        lag = ingest_file_report(drops).first().max_lag_seconds
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(trend) == 362
    assert trend[0].bucket_start == dt.datetime(2026, 3, 8, 1, 59, 50)
    assert trend[-1].bucket_start == dt.datetime(2026, 3, 8, 3, 0, 0)
    assert lag == 3601


def test_money_sum_is_exact_and_order_independent(spark):
    from kassa.functions.money import money_avg, money_sum

    values = [0.1, 0.2, 0.3, 1e9, -1e9, 19.99, 3.33] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    sums = {df.repartition(n).agg(money_sum(F.col("x"))).first()[0] for n in (1, 3, 7)}
    assert sums == {round(sum(round(v * 10_000) for v in values) / 10_000, 6)}
    assert df.agg(money_avg(F.col("x"))).first()[0] == sums.pop() / len(values)
    inf = spark.createDataFrame([(1.0,), (float("inf"),), (None,)], "x double")
    assert inf.agg(money_sum(F.col("x"))).first()[0] == float("inf")
    empty = spark.createDataFrame([], "x double")
    assert tuple(empty.agg(money_sum(F.col("x")), money_avg(F.col("x"))).first()) == (None, None)


def test_money_sum_loses_nothing(spark):
    from kassa.functions.money import money_sum

    for value, rows in ((0.00125, 1000), (0.00004, 3), (9e12, 2), (-0.00001, 7)):
        got = spark.range(rows).agg(money_sum(F.lit(value))).first()[0]
        assert abs(got - value * rows) <= 1e-12 * abs(value * rows)
