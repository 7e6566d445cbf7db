"""Customer scores, change drivers and bursts against DuckDB and small made-up rows."""

import datetime as dt

from kassa.operators.bursts import BUYER_BURSTS_SQL, buyer_bursts
from kassa.operators.changes import REVENUE_CHANGE_DRIVERS_SQL, revenue_change_drivers
from kassa.operators.customers import CUSTOMER_SEGMENTS_SQL, customer_segments
from kassa.plans import events as event_plans
from kassa.plans import sales as sales_plans
from kassa.schemas import CLEAN_SALE, EVENT
from tests.oracle import assert_same, data_dir


def _sale(receipt, customer, product, price, quantity, day):
    return (receipt, customer, product, "c", price, quantity, dt.date.fromisoformat(day), price * quantity)


def test_same_as_reference_sql(spark):
    folder = data_dir("odd")
    assert_same(sales_plans.customer_segments(spark, folder), CUSTOMER_SEGMENTS_SQL, folder)
    assert_same(sales_plans.revenue_change_drivers(spark, folder), REVENUE_CHANGE_DRIVERS_SQL, folder)
    assert_same(event_plans.buyer_bursts(spark, folder), BUYER_BURSTS_SQL, folder)


def test_equal_customers_score_the_same(spark):
    rows = [_sale(f"T{i}", f"C{i}", "p", 1.0 + (i == 9), 1, "2024-01-05") for i in range(10)]
    found = {r.customer_id: tuple(r)[4:] for r in customer_segments(spark.createDataFrame(rows, CLEAN_SALE)).collect()}
    assert found == {**{f"C{i}": (1, 1, 1) for i in range(9)}, "C9": (1, 1, 5)}
    assert customer_segments(spark.createDataFrame([], CLEAN_SALE)).count() == 0


def test_prices_and_units_are_told_apart(spark):
    rows = [
        _sale("T1", "C", "p", 10.0, 2, "2024-01-31"), _sale("T2", "C", None, 5.0, 1, "2024-01-01"),
        _sale("T3", "C", "p", 12.0, 3, "2024-02-01"), _sale("T4", "C", "new", 7.0, 1, "2024-02-29"), _sale("T5", "C", None, 5.0, 2, "2024-02-02"),
        _sale("T6", "C", "p", 12.0, 1, "2024-04-01"),
    ]
    found = sorted(tuple(r)[1:] for r in revenue_change_drivers(spark.createDataFrame(rows, CLEAN_SALE)).collect())
    assert found == [(dt.date(2024, 1, 1), 0.0, 25.0, 25.0), (dt.date(2024, 2, 1), 25.0, 47.0, 53.0), (dt.date(2024, 4, 1), 0.0, 12.0, 12.0)]


def test_a_burst_may_cross_midnight(spark):
    times = ["2026-02-01 23:59:30", "2026-02-02 00:00:29.999999", "2026-02-02 00:00:30", "2026-02-02 00:00:30", "junk"]
    rows = [(1, "a", 2.0, str(i), t) for i, t in enumerate(times)] + [(1, "a", 2.0, "0", times[0]), (2, None, None, None, times[0])]
    found = sorted(map(tuple, buyer_bursts(spark.createDataFrame(rows, EVENT)).collect()))
    assert found == [(1, 4, 8.0, 3, dt.datetime(2026, 2, 2, 0, 0, 29, 999999)), (2, 1, 0.0, 1, dt.datetime(2026, 2, 1, 23, 59, 30))]
