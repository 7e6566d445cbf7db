"""Business metrics over clean sales lines.

All of them are hash aggregates with a map-side partial step, so a hot key
(the walk-in customer ``GUEST``, a best-selling product) is pre-aggregated
inside every map task and only one partial row per task crosses the
shuffle.  Rankings with a limit plan as ``TakeOrderedAndProject``: every
task keeps its own top n and only those meet.  Null is a group of its own
for product and category; ties are broken by the key, ascending, nulls
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.money import money_avg, money_sum
from kassa.operators.cleaning import CLEAN_SALES_SQL


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: the sum of ``total_amount`` (null when there are no lines)."""
    return sales.agg(money_sum(F.col("total_amount")).alias("total_revenue"))


def revenue_by_category(sales: DataFrame, alias: str = "total_revenue") -> DataFrame:
    """Revenue per category, unordered; null is a category of its own."""
    return sales.groupBy("category").agg(money_sum(F.col("total_amount")).alias(alias))


def units_by_product(sales: DataFrame) -> DataFrame:
    """Units sold per product as a 64-bit sum; null is a product of its own."""
    return sales.groupBy("product").agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"))


def avg_value_by_customer(sales: DataFrame) -> DataFrame:
    """Mean line total per customer.  It averages lines, not receipts."""
    return sales.groupBy("customer_id").agg(money_avg(F.col("total_amount")).alias("avg_transaction_value"))


def top_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most units, most first; fewer if fewer exist."""
    return (
        units_by_product(sales)
        .orderBy(F.desc("total_quantity"), F.asc_nulls_last("product"))
        .limit(n)
    )


def rank_categories(sales: DataFrame, alias: str = "category_revenue") -> DataFrame:
    """Every category with its revenue, highest first, under the name
    ``alias`` (``category_revenue`` for the serving layer, ``total_revenue``
    for the chart)."""
    return revenue_by_category(sales, alias).orderBy(F.desc(alias), F.asc_nulls_last("category"))


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all revenue.

    The grand total is a scalar subquery over the same aggregate, so the
    per-category rows are never gathered into one task to sum them.
    """
    by_cat = revenue_by_category(sales)
    grand = by_cat.agg(money_sum(F.col("total_revenue"))).scalar()
    return by_cat.select("category", "total_revenue", (F.col("total_revenue") / grand).alias("share"))


def customer_summary(sales: DataFrame) -> DataFrame:
    """Per customer: lines, distinct receipts, units, revenue and mean line value.

    The distinct receipt count plans as a two-level aggregation keyed first
    by (customer, receipt), which spreads a hot customer over many tasks.
    """
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("receipts"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        money_sum(F.col("total_amount")).alias("revenue"),
        money_avg(F.col("total_amount")).alias("avg_transaction_value"),
    )


def conflicting_transaction_ids(sales: DataFrame) -> DataFrame:
    """(transaction id, product) pairs carried by two or more distinct clean
    lines, such as a line re-exported with a corrected price."""
    return (
        sales.groupBy("transaction_id", "product")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("price").alias("distinct_prices"),
            money_sum(F.col("total_amount")).alias("total_amount"),
        )
        .where(F.col("lines") >= 2)
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per sale date: clean lines, units (64-bit) and revenue, oldest first.

    Dates with no clean line do not appear; the number of dates is bounded
    by the calendar, so the final sort is cheap however many lines exist.
    """
    return (
        sales.groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            money_sum(F.col("total_amount")).alias("revenue"),
        )
        .orderBy("transaction_date")
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each cohort buy again, by calendar month.

    A cohort is all customers whose first purchase fell in the same month.
    Months in which none of them bought have no row.  Lines are reduced to one
    row per customer and month first, so the windows stay as short as the
    calendar, however busy a customer is.
    """
    months = sales.select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # All customers of a cohort bought in its own month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("customers") / size)


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share a receipt, and their lift: how much more
    often they do than if products were bought independently.

    Lines without a product, or with a blank receipt id, take no part: a blank
    id would join unrelated sales.  A product counts once per receipt.
    """
    items = (
        sales.where(F.col("product").isNotNull() & F.col("transaction_id").rlike(r"(?U)\S"))
        .select("transaction_id", "product")
        .distinct()
    )
    pairs = (
        items.withColumnRenamed("product", "product_a")
        .join(items.withColumnRenamed("product", "product_b"), "transaction_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    by_product = items.groupBy("product").agg(F.count(F.lit(1)).alias("receipts"))
    all_receipts = items.agg(F.count_distinct("transaction_id").cast("double")).scalar()
    return (
        pairs.join(by_product.toDF("product_a", "receipts_a"), "product_a")
        .join(by_product.toDF("product_b", "receipts_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "receipts",
            "receipts_a",
            "receipts_b",
            (F.col("receipts") * all_receipts / (F.col("receipts_a").cast("double") * F.col("receipts_b"))).alias("lift"),
        )
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``transactions_raw``, used by the tests.

_CLEAN = "(" + CLEAN_SALES_SQL + ")"

TOTAL_REVENUE_SQL = f"SELECT sum(total_amount) AS total_revenue FROM {_CLEAN}"

REVENUE_BY_CATEGORY_SQL = f"SELECT category, sum(total_amount) AS total_revenue FROM {_CLEAN} GROUP BY category"

UNITS_BY_PRODUCT_SQL = (
    f"SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM {_CLEAN} GROUP BY product"
)

AVG_VALUE_BY_CUSTOMER_SQL = (
    f"SELECT customer_id, avg(total_amount) AS avg_transaction_value FROM {_CLEAN} GROUP BY customer_id"
)

TOP5_PRODUCTS_SQL = UNITS_BY_PRODUCT_SQL + " ORDER BY total_quantity DESC, product ASC NULLS LAST LIMIT 5"

TOP10_PRODUCTS_SQL = UNITS_BY_PRODUCT_SQL + " ORDER BY total_quantity DESC, product ASC NULLS LAST LIMIT 10"

CATEGORY_RANKING_SQL = (
    f"SELECT category, sum(total_amount) AS category_revenue FROM {_CLEAN} GROUP BY category "
    "ORDER BY category_revenue DESC, category ASC NULLS LAST"
)

CATEGORY_CHART_SQL = REVENUE_BY_CATEGORY_SQL + " ORDER BY total_revenue DESC, category ASC NULLS LAST"

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, sum(total_amount) AS total_revenue,
       sum(total_amount) / (SELECT sum(r) FROM (SELECT sum(total_amount) AS r FROM {_CLEAN} GROUP BY category)) AS share
FROM {_CLEAN} GROUP BY category"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS lines, count(DISTINCT transaction_id) AS receipts,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue,
       avg(total_amount) AS avg_transaction_value
FROM {_CLEAN} GROUP BY customer_id"""

CONFLICTING_TRANSACTION_IDS_SQL = f"""
SELECT transaction_id, product, count(*) AS lines, count(DISTINCT price) AS distinct_prices,
       sum(total_amount) AS total_amount
FROM {_CLEAN} GROUP BY transaction_id, product HAVING count(*) >= 2"""

DAILY_SALES_SQL = f"""
SELECT transaction_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue
FROM {_CLEAN} GROUP BY transaction_date ORDER BY transaction_date"""

CUSTOMER_RETENTION_SQL = f"""
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM {_CLEAN}
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS customers, count(*) / any_value(size) AS share
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month"""

PRODUCTS_BOUGHT_TOGETHER_SQL = rf"""
WITH items AS (
  SELECT DISTINCT transaction_id, product FROM {_CLEAN}
  WHERE product IS NOT NULL AND regexp_matches(transaction_id, '\S')
),
by_product AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS receipts
  FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product < b.product
  GROUP BY a.product, b.product
)
SELECT product_a, product_b, receipts, a.n AS receipts_a, b.n AS receipts_b,
       receipts * (SELECT count(DISTINCT transaction_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN by_product a ON a.product = product_a JOIN by_product b ON b.product = product_b"""
