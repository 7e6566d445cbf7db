"""Sales queries over a data folder: cleaning steps and business metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.functions.cells import typed_sales
from kassa.operators import changes, cleaning, customers, sales
from kassa.plans import jobs
from kassa.plans.inputs import transactions_raw
from kassa.session import run_folder


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(transactions_raw(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean layer: typed, complete, positive, dated, distinct lines."""
    return _clean(spark, data_dir)


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw lines with exact copies removed, nothing else dropped."""
    return cleaning.drop_exact_duplicates(typed_sales(transactions_raw(spark, data_dir)))


def require_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw lines with ids, price and quantity present and price not NaN."""
    return cleaning.require_present(typed_sales(transactions_raw(spark, data_dir)))


def require_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw lines with strictly positive price and quantity."""
    return cleaning.require_positive(typed_sales(transactions_raw(spark, data_dir)))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw lines with the date parsed strictly."""
    return cleaning.parse_date(typed_sales(transactions_raw(spark, data_dir)))


def require_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw lines whose date parses strictly."""
    return cleaning.require_valid_date(typed_sales(transactions_raw(spark, data_dir)))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed raw line with its line total."""
    return cleaning.with_line_total(typed_sales(transactions_raw(spark, data_dir)))


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean and removed line counts."""
    return cleaning.row_audit(transactions_raw(spark, data_dir))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every removed raw line with the first rule it breaks, written to a
    quarantine table and read back from it."""
    root = run_folder(spark, "rejected_rows_quarantine")
    return jobs.write_quarantine(spark, transactions_raw(spark, data_dir), root)


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed lines per rule."""
    return cleaning.rejection_reason_counts(transactions_raw(spark, data_dir))


def raw_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and invalid cells per raw column."""
    return cleaning.raw_cell_quality(transactions_raw(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of the clean lines."""
    return sales.total_revenue(_clean(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category."""
    return sales.revenue_by_category(_clean(spark, data_dir))


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product."""
    return sales.units_by_product(_clean(spark, data_dir))


def avg_value_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line total per customer."""
    return sales.avg_value_by_customer(_clean(spark, data_dir))


def top5_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products by units (curated layer)."""
    return sales.top_products(_clean(spark, data_dir), 5)


def top10_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by units (serving layer)."""
    return sales.top_products(_clean(spark, data_dir), 10)


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories by revenue, highest first (serving layer)."""
    return sales.rank_categories(_clean(spark, data_dir), "category_revenue")


def category_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the category revenue bar chart."""
    return sales.rank_categories(_clean(spark, data_dir), "total_revenue")


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue and share of the total."""
    return sales.category_revenue_share(_clean(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, receipts, units, revenue and mean line value per customer."""
    return sales.customer_summary(_clean(spark, data_dir))


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt and product pairs with more than one distinct clean line."""
    return sales.conflicting_transaction_ids(_clean(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per sale date."""
    return sales.daily_sales(_clean(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return sales.customer_retention(_clean(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that share receipts, with their lift."""
    return sales.products_bought_together(_clean(spark, data_dir))


def name_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged name of every product and category spelling; also writes the
    clean lines under their merged names."""
    root = run_folder(spark, "name_spelling_merge")
    return jobs.write_merged_names(spark, transactions_raw(spark, data_dir), root)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they buy."""
    return customers.customer_segments(_clean(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each category's monthly revenue change comes from."""
    return changes.revenue_change_drivers(_clean(spark, data_dir))
