"""Event metrics: null handling, dense trend, newest events, quality."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from kassa.operators import drops, events
from kassa.plans import events as plans
from kassa.schemas import EVENT
from tests.oracle import assert_same

EVENTS = [
    (1, "Lamp", 10.0, "Oslo", "2026-02-01 00:00:03"),
    (2, "Lamp", 5.0, "Oslo", "2026-02-01 00:00:35"),
    (3, "Mug", float("nan"), "Bergen", "2026-02-01 00:00:10"),
    (4, "Mug", None, "Bergen", "junk"),
    (5, None, -2.0, None, None),
    (6, " Mug", None, "Tromsø", "2026-02-01T00:00:12"),
]


def _events(spark, rows=EVENTS):
    return spark.createDataFrame(rows, EVENT)


def test_kpis(spark):
    k = events.event_kpis(_events(spark)).first()
    assert (k.total_transactions, k.total_revenue, k.unique_cities) == (6, 13.0, 3)
    assert k.avg_transaction == pytest.approx(13.0 / 3)


def test_kpis_of_nothing(spark):
    k = events.event_kpis(_events(spark, [])).first()
    assert tuple(k) == (0, 0.0, None, 0)
    assert tuple(events.kpi_labels(_events(spark, [])).first()) == (0, "$0", None, 0)


def test_revenue_by_city_drops_null_keeps_priceless_city(spark):
    got = [tuple(r) for r in events.revenue_by(_events(spark), "city").collect()]
    assert got == [("Oslo", 15.0), ("Bergen", 0.0), ("Tromsø", 0.0)]
    products = [tuple(r) for r in events.revenue_by(_events(spark), "product").collect()]
    assert products == [("Lamp", 15.0), (" Mug", 0.0), ("Mug", 0.0)]


def test_trend_is_dense(spark):
    rows = [(1, "a", 1.0, "c", "2026-02-01 00:00:03"), (1, "a", 2.0, "c", "2026-02-01 00:00:10"),
            (1, "a", 4.0, "c", "2026-02-01 00:00:35"), (1, "a", 9.0, "c", "bad")]
    got = [tuple(r) for r in events.revenue_trend(_events(spark, rows)).collect()]
    base = dt.datetime(2026, 2, 1)
    assert got == [(base, 1.0), (base + dt.timedelta(seconds=10), 2.0),
                   (base + dt.timedelta(seconds=20), 0.0), (base + dt.timedelta(seconds=30), 4.0)]
    assert events.revenue_trend(_events(spark, [(1, "a", 1.0, "c", None)])).count() == 0


def test_trend_spanning_days_is_generated_in_chunks(spark):
    rows = [(1, "a", 1.0, "c", "2026-02-01 23:59:55"), (1, "a", 2.0, "c", "2026-02-03 00:00:05")]
    trend = events.revenue_trend(_events(spark, rows)).collect()
    assert len(trend) == 8640 + 2
    assert [r.bucket_start for r in trend] == sorted(r.bucket_start for r in trend)
    assert sum(r.revenue for r in trend) == 3.0


def test_bounded_trend_ignores_outside_events(spark):
    rows = [(1, "a", 1.0, "c", "2026-02-01 00:00:03"), (1, "a", 2.0, "c", "2035-01-01 00:00:00"),
            (1, "a", 4.0, "c", "2026-02-01 00:00:59.9")]
    got = events.revenue_trend(
        _events(spark, rows), start=dt.datetime(2026, 2, 1), end=dt.datetime(2026, 2, 1, 0, 1)
    ).collect()
    assert len(got) == 6 and got[0].revenue == 1.0 and got[-1].revenue == 4.0


def test_latest_events_order(spark):
    rows = EVENTS + [(1, "Lamp", float("nan"), "Oslo", "2026-02-01 00:00:35"), (1, "Lamp", 3.0, "Oslo", "2026-02-01 00:00:35")]
    got = [tuple(r) for r in events.latest_events(_events(spark, rows), 5).collect()]
    assert got[0][:3] == (1, "Lamp", 3.0)
    assert math.isnan(got[1][2]) and got[2][0] == 2
    assert got[-1][4] == dt.datetime(2026, 2, 1, 0, 0, 10)
    everything = events.latest_events(_events(spark, rows), 30).collect()
    assert [r.timestamp for r in everything][-2:] == [None, None]


def test_quality_report(spark):
    rows = EVENTS + [EVENTS[0], EVENTS[4]]
    q = events.event_quality_report(_events(spark, rows)).first().asDict()
    assert q == {"rows": 8, "null_user_id": 0, "null_product": 2, "null_price": 2, "null_city": 2,
                 "null_timestamp": 2, "nan_price": 1, "negative_price": 2, "bad_timestamp": 1, "repeated_rows": 2}


def test_line_parse(spark):
    # Made-up landed lines, including broken and odd ones.
    lines = [
        '{"user_id": 7, "product": "Lamp", "price": 12, "city": "Low\\u00e9", "timestamp": "2026-03-01 00:00:01"}',
        '{"city": "Oslo", "coupon": "X", "user_id": "anon", "price": "n/a"}',
        '{"user_',
        "",
        "   ",
        '{"user_id": 3000000000, "price": -4.5, "product": null}',
        "[1, 2]",
    ]
    df = spark.createDataFrame([("f.json", dt.datetime(2026, 3, 1, 0, 5), i + 1, b) for i, b in enumerate(lines)],
                               "file_name string, dropped_at timestamp_ntz, line_no int, body string")
    got = [tuple(r) for r in drops.parse_event_lines(df).orderBy("line_no").collect()]
    assert got == [
        ("f.json", 1, 7, "Lamp", 12.0, "Lowé", "2026-03-01 00:00:01"),
        ("f.json", 2, None, None, None, "Oslo", None),
        ("f.json", 3, None, None, None, None, None),
        ("f.json", 6, None, None, -4.5, None, None),
        ("f.json", 7, None, None, None, None, None),
    ]
    report = drops.ingest_file_report(df).first()
    assert (report.lines, report.blank, report.events, report.unreadable) == (7, 2, 5, 2)
    assert report.max_lag_seconds == 299


EVENT_QUERIES = [
    ("parse_event_time", events.PARSE_EVENT_TIME_SQL, False),
    ("event_kpis", events.EVENT_KPIS_SQL, False),
    ("kpi_labels", events.KPI_LABELS_SQL, False),
    ("revenue_by_city", events.REVENUE_BY_CITY_SQL, True),
    ("revenue_by_product", events.REVENUE_BY_PRODUCT_SQL, True),
    ("city_product_revenue", events.CITY_PRODUCT_REVENUE_SQL, True),
    ("revenue_trend", events.REVENUE_TREND_SQL, True),
    ("revenue_trend_bounded", events.REVENUE_TREND_BOUNDED_SQL, True),
    ("latest_events", events.LATEST_EVENTS_SQL, True),
    ("event_quality_report", events.EVENT_QUALITY_REPORT_SQL, False),
    ("event_line_parse", drops.EVENT_LINES_SQL, False),
    ("ingest_file_report", drops.INGEST_FILE_REPORT_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", EVENT_QUERIES, ids=[q[0] for q in EVENT_QUERIES])
def test_matches_reference_sql(spark, data_root, sf, name, sql, ordered):
    folder = os.path.join(data_root, sf)
    assert_same(getattr(plans, name)(spark, folder), sql, folder, ordered)


def test_only_whole_json_objects_are_events(spark):
    """Deliberately corrupted lines, made up for this test."""
    good = '{"product": "a", "price": 2}'
    broken = [good + good, good + " x", good + ",", good + "]", good + "} {", "{'product': 'a'}", good[:-1], "[1]", "5"]
    lines = spark.createDataFrame([(b,) for b in broken], "body string")
    assert [tuple(r) for r in drops.parse_lines(lines).collect()] == [(None,) * 5] * len(broken)
    assert lines.where(drops.is_json_object(F.col("body"))).count() == 0
    whole = [good, good + " ", " " + good, '{"product": "}", "price": 2}', '{"product": "{", "x": {"y": {}}}', "{}"]
    half = ['{"product": "}', '{"x": {"y": 1}', '{"x": [}', "}", good + '"}']
    judged = spark.createDataFrame([(b,) for b in whole + half], "body string").select("body", drops.is_json_object(F.col("body")))
    assert {b for b, is_object in judged.collect() if is_object} == set(whole)
    kinds = spark.createDataFrame([('{"product": 5, "city": {"a": 1}, "timestamp": "t", "price": "2", "user_id": 7} ',)], "body string")
    assert tuple(drops.parse_lines(kinds).first()) == (7, None, None, None, "t")


@pytest.mark.parametrize("start, end, want", [(50, None, [5, 6]), (None, 35, [0, 1, 2, 3]), (20, 45, [2, 3, 4]), (70, None, []), (None, 0, [])])
def test_trend_with_one_or_two_bounds(spark, start, end, want):
    rows = [(1, "a", 1.0, "x", "2026-02-01 00:00:00"), (1, "a", 2.0, "x", "2026-02-01 00:01:00")]
    start, end = (None if s is None else dt.datetime(2026, 2, 1) + dt.timedelta(seconds=s) for s in (start, end))
    found = events.revenue_trend(spark.createDataFrame(rows, EVENT), start=start, end=end).collect()
    assert [(r.bucket_start - dt.datetime(2026, 2, 1)).seconds // 10 for r in found] == want
    assert [r.revenue for r in found] == [{0: 1.0, 6: 2.0}.get(n, 0.0) for n in want]
