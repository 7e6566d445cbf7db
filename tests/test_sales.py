"""Sales metrics: null groups, tie order, limits and shares."""

import os

import pytest

from kassa.operators import cleaning, names, sales
from kassa.plans import jobs
from kassa.plans import sales as plans
from kassa.schemas import SALE_RAW
from tests.oracle import assert_same


def _clean(spark, rows):
    return cleaning.clean_sales(spark.createDataFrame(rows, SALE_RAW))


ROWS = [
    ("T1", "C1", "b", "X", "10", "2", "2024-01-01"),
    ("T1", "C1", "a", "X", "5", "4", "2024-01-01"),
    ("T2", "GUEST", None, None, "1.5", "2", "2024-01-02"),
    ("T3", "GUEST", "c", "Y", "3", "1", "2024-01-02"),
    ("T4", "C2", "d", "x", "2", "4", "2024-01-03"),
]


def test_null_is_a_group_and_ranking_order(spark):
    ranked = [tuple(r) for r in sales.rank_categories(_clean(spark, ROWS)).collect()]
    assert ranked == [("X", 40.0), ("x", 8.0), ("Y", 3.0), (None, 3.0)]


def test_top_products_ties_lower_name_first_null_last(spark):
    top = [tuple(r) for r in sales.top_products(_clean(spark, ROWS), 3).collect()]
    assert top == [("a", 4), ("d", 4), ("b", 2)]
    everything = [tuple(r) for r in sales.top_products(_clean(spark, ROWS), 10).collect()]
    assert len(everything) == 5 and everything[-1] == ("c", 1)
    assert everything[3] == (None, 2)


def test_share_adds_up_to_one(spark):
    shares = sales.category_revenue_share(_clean(spark, ROWS)).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    total = sales.total_revenue(_clean(spark, ROWS)).first().total_revenue
    assert total == pytest.approx(sum(r.total_revenue for r in shares))


def test_customer_summary_counts_lines_and_receipts(spark):
    got = {r.customer_id: tuple(r)[1:] for r in sales.customer_summary(_clean(spark, ROWS)).collect()}
    assert got["C1"] == (2, 1, 6, 40.0, 20.0)
    assert got["GUEST"] == (2, 2, 3, 6.0, 3.0)


def test_conflicting_ids(spark):
    rows = ROWS + [("T1", "C1", "b", "X", "11", "2", "2024-01-01")]
    got = [tuple(r) for r in sales.conflicting_transaction_ids(_clean(spark, rows)).collect()]
    assert got == [("T1", "b", 2, 2, 42.0)]


def test_empty_clean_layer(spark):
    empty = _clean(spark, [])
    assert sales.total_revenue(empty).first().total_revenue is None
    assert sales.category_revenue_share(empty).count() == 0
    assert sales.top_products(empty, 5).count() == 0


def test_retention_counts_calendar_months(spark):
    rows = [
        ("T1", "C1", "a", "X", "1", "1", "2023-12-31"),
        ("T2", "C1", "a", "X", "1", "1", "2024-01-01"),
        ("T3", "C2", "a", "X", "1", "1", "2023-12-01"),
        ("T4", "C2", "b", "X", "1", "1", "2023-12-01"),
    ]
    got = sorted((str(r[0]), *r[1:]) for r in sales.customer_retention(_clean(spark, rows)).collect())
    assert got == [("2023-12-01", 0, 2, 1.0), ("2023-12-01", 1, 1, 0.5)]


def test_products_bought_together_leaves_blank_receipts_out(spark):
    rows = ROWS + [
        (" ", "C1", "a", "X", "1", "1", "2024-01-01"),
        (" ", "C1", "d", "X", "1", "1", "2024-01-01"),
    ]
    got = [tuple(r) for r in sales.products_bought_together(_clean(spark, rows)).collect()]
    assert got == [("a", "b", 1, 1, 1, 3.0)]  # T1, T3 and T4 hold a product


def test_spellings_merge_without_losing_lines(spark, tmp_path):
    spelled = ["Größe", "GRÖSSE ", "GRÖSSE ", "gro sse", None, "Mug", "\tmug"]
    rows = [(f"T{i}", "C", name, None, "1", "1", "2024-01-01") for i, name in enumerate(spelled)]
    found = jobs.write_merged_names(spark, spark.createDataFrame(rows, SALE_RAW), str(tmp_path))
    assert {r.spelling: (r.merged_name, r.lines) for r in found.collect()} == {
        "Größe": ("GRÖSSE ", 1),
        "GRÖSSE ": ("GRÖSSE ", 2),
        "gro sse": ("gro sse", 1),
        "Mug": ("\tmug", 1),
        "\tmug": ("\tmug", 1),
    }
    written = {r.transaction_id: r.product for r in spark.read.parquet(jobs.merged_path(str(tmp_path))).collect()}
    assert [written[f"T{i}"] for i in range(7)] == ["GRÖSSE "] * 3 + ["gro sse", None, "\tmug", "\tmug"]


BATCH_QUERIES = [
    ("clean_sales", cleaning.CLEAN_SALES_SQL, False),
    ("dedupe_rows", cleaning.DEDUPE_ROWS_SQL, False),
    ("require_present", cleaning.REQUIRE_PRESENT_SQL, False),
    ("require_positive", cleaning.REQUIRE_POSITIVE_SQL, False),
    ("parse_date", cleaning.PARSE_DATE_SQL, False),
    ("require_valid_date", cleaning.REQUIRE_VALID_DATE_SQL, False),
    ("line_total", cleaning.LINE_TOTAL_SQL, False),
    ("row_audit", cleaning.ROW_AUDIT_SQL, False),
    ("rejected_rows_quarantine", cleaning.REJECTED_ROWS_SQL, False),
    ("rejection_reason_counts", cleaning.REJECTION_REASON_COUNTS_SQL, False),
    ("raw_cell_quality", cleaning.RAW_CELL_QUALITY_SQL, False),
    ("total_revenue", sales.TOTAL_REVENUE_SQL, False),
    ("revenue_by_category", sales.REVENUE_BY_CATEGORY_SQL, False),
    ("units_by_product", sales.UNITS_BY_PRODUCT_SQL, False),
    ("avg_value_by_customer", sales.AVG_VALUE_BY_CUSTOMER_SQL, False),
    ("top5_products", sales.TOP5_PRODUCTS_SQL, True),
    ("top10_products", sales.TOP10_PRODUCTS_SQL, True),
    ("category_ranking", sales.CATEGORY_RANKING_SQL, True),
    ("category_chart_job", sales.CATEGORY_CHART_SQL, True),
    ("category_revenue_share", sales.CATEGORY_REVENUE_SHARE_SQL, False),
    ("customer_summary", sales.CUSTOMER_SUMMARY_SQL, False),
    ("conflicting_transaction_ids", sales.CONFLICTING_TRANSACTION_IDS_SQL, False),
    ("daily_sales", sales.DAILY_SALES_SQL, True),
    ("customer_retention", sales.CUSTOMER_RETENTION_SQL, False),
    ("products_bought_together", sales.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("name_spelling_merge", names.MERGED_NAMES_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", BATCH_QUERIES, ids=[q[0] for q in BATCH_QUERIES])
def test_matches_reference_sql(spark, data_root, sf, name, sql, ordered):
    folder = os.path.join(data_root, sf)
    assert_same(getattr(plans, name)(spark, folder), sql, folder, ordered)


def test_category_ranking_is_sorted(spark, data_root):
    rows = plans.category_ranking(spark, os.path.join(data_root, "sf0.01")).collect()
    values = [r.category_revenue for r in rows]
    assert values == sorted(values, reverse=True)
    assert rows[0].category is not None
