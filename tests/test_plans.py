"""Physical plans: scans read only the needed columns, aggregates combine
map-side before the shuffle, top-n never sorts everything, and no Python
runs inside a query."""

import os

import pytest

from kassa.plans import events as event_plans
from kassa.plans import sales as sales_plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_event_kpis_reads_two_columns(spark, folder):
    plan = _plan(event_plans.event_kpis(spark, folder))
    assert "ReadSchema: struct<price:double,city:string>" in plan


def test_revenue_by_city_reads_two_columns(spark, folder):
    plan = _plan(event_plans.revenue_by_city(spark, folder))
    assert "ReadSchema: struct<price:double,city:string>" in plan
    assert "PushedFilters: [IsNotNull(city)]" in plan


def test_dedupe_combines_copies_before_the_shuffle(spark, folder):
    df = sales_plans.clean_sales(spark, folder)
    formatted = df._jdf.queryExecution().executedPlan().treeString()
    partial = formatted.index("HashAggregate")
    # The last HashAggregate in the tree string sits below the exchange: the
    # map-side partial step.
    assert formatted.count("HashAggregate") >= 2 and "Exchange hashpartitioning" in formatted[partial:]


@pytest.mark.parametrize(
    "query", [sales_plans.top5_products, sales_plans.top10_products, event_plans.latest_events]
)
def test_top_n_is_take_ordered(spark, folder, query):
    df = query(spark, folder)
    df.collect()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


ALL = [getattr(sales_plans, n) for n in (
    "clean_sales", "row_audit", "rejected_rows_quarantine", "rejection_reason_counts", "raw_cell_quality",
    "category_revenue_share", "customer_summary", "conflicting_transaction_ids",
)] + [getattr(event_plans, n) for n in (
    "event_kpis", "kpi_labels", "revenue_trend", "revenue_trend_bounded", "latest_events", "event_quality_report",
    "event_line_parse", "ingest_file_report",
)]


@pytest.mark.parametrize("query", ALL, ids=[q.__name__ for q in ALL])
def test_no_python_in_queries(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dense_trend_reads_the_log_once(spark, folder):
    df = event_plans.revenue_trend(spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1


def test_share_total_reuses_the_category_aggregate(spark, folder):
    df = sales_plans.category_revenue_share(spark, folder)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
