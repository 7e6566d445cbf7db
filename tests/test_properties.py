"""Properties that hold for any input: order and partitioning never change
a result, revenue breakdowns add up, and the dashboard refresh publishes
what the batch operators compute."""

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kassa.operators import cleaning, events, sales
from kassa.plans import dashboard
from kassa.schemas import EVENT, SALE_RAW
from kassa.sources.tables import write_table

CELLS = st.tuples(
    st.sampled_from(["T1", "T2", "T3", " ", None]),
    st.sampled_from(["C1", "GUEST", None]),
    st.sampled_from(["Lamp", "Mug", None]),
    st.sampled_from(["Home", "home", "Home ", None]),
    st.sampled_from(["1.50", "1.5", "2", "0", "NaN", "x"]),
    st.sampled_from(["1", "2", "0", "x"]),
    st.sampled_from(["2024-01-01", "2024-01-02", "bad"]),
)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=str)


@SETTINGS
@given(rows=st.lists(CELLS, max_size=30), parts=st.integers(min_value=1, max_value=5), seed=st.integers(0, 99))
def test_cleaning_ignores_order_and_partitioning(spark, rows, parts, seed):
    import random

    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = cleaning.clean_sales(spark.createDataFrame(rows, SALE_RAW))
    b = cleaning.clean_sales(spark.createDataFrame(shuffled, SALE_RAW).repartition(parts))
    assert _rows(a) == _rows(b)
    ra = {r.reason: r.rows for r in cleaning.rejection_reason_counts(spark.createDataFrame(rows, SALE_RAW)).collect()}
    rb = {r.reason: r.rows for r in cleaning.rejection_reason_counts(spark.createDataFrame(shuffled, SALE_RAW).repartition(parts)).collect()}
    assert ra == rb


@SETTINGS
@given(rows=st.lists(CELLS, max_size=30))
def test_category_revenue_adds_up_to_total(spark, rows):
    clean = cleaning.clean_sales(spark.createDataFrame(rows, SALE_RAW))
    total = sales.total_revenue(clean).first().total_revenue
    parts = [r.total_revenue for r in sales.revenue_by_category(clean).collect()]
    if total is None:
        assert parts == []
    else:
        assert math.isclose(sum(parts), total, rel_tol=1e-12, abs_tol=1e-9)
    units = sum(r.total_quantity for r in sales.units_by_product(clean).collect())
    assert units == sum(r.quantity for r in clean.collect())


EVENTS = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from(["Lamp", None]),
    st.sampled_from([1.0, 2.25, -1.0, float("nan"), None]),
    st.sampled_from(["Oslo", None]),
    st.sampled_from(["2026-02-01 00:00:01", "2026-02-01 00:00:31", "2026-02-01 00:02:00", "junk", None]),
)


@SETTINGS
@given(rows=st.lists(EVENTS, max_size=25))
def test_trend_adds_up_to_revenue_of_timed_events(spark, rows):
    df = spark.createDataFrame(rows, EVENT)
    trend = events.revenue_trend(df).collect()
    timed = events.parse_event_time(df).where("timestamp is not null")
    expected = events.event_kpis(timed).first().total_revenue
    assert math.isclose(sum(r.revenue for r in trend), expected, abs_tol=1e-9)
    if trend:
        starts = [r.bucket_start for r in trend]
        assert all((b - a).total_seconds() == 10 for a, b in zip(starts, starts[1:]))


def test_dashboard_refresh_publishes_the_panels(spark, scratch):
    rows = [(1, "Lamp", 2.0, "Oslo", "2026-02-01 00:00:01"), (2, "Mug", None, None, "junk")]
    log = os.path.join(scratch, "log")
    write_table(spark.createDataFrame(rows, EVENT), log)
    out = os.path.join(scratch, "dash")
    assert dashboard.run_dashboard(spark, log, out, every_seconds=0.0, refreshes=2) == 2
    panels = dashboard.read_dashboard(spark, out)
    assert tuple(panels["kpis"].first()) == (2, 2.0, 2.0, 1)
    assert [tuple(r) for r in panels["revenue_by_city"].collect()] == [("Oslo", 2.0)]
    assert panels["latest_events"].count() == 2
    summary = {r.panel: r.rows for r in dashboard.panel_summary(panels).collect()}
    assert summary == {"kpis": 1, "revenue_by_city": 1, "revenue_by_product": 2, "revenue_trend": 1, "latest_events": 2}
