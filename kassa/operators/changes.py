"""Why revenue changed from month to month: prices, or what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.money import money_sum
from kassa.operators.cleaning import CLEAN_SALES_SQL


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Per category and month with sales: ``previous_revenue`` (of the month
    before), ``revenue_at_old_prices`` and ``revenue``.

    The middle one values this month's units at each product's mean price of the
    month before. So the first step, up to it, is the effect of units and
    products, and the second one that of prices. A product without sales in the
    month before counts with what it earned.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    products = sales.groupBy("category", "product", month).agg(
        money_sum(F.col("total_amount")).alias("revenue"), F.sum(F.col("quantity").cast("long")).alias("units")
    )
    before = products.select(
        F.col("category").alias("old_category"),
        F.col("product").alias("old_product"),
        F.add_months("month", 1).alias("next_month"),
        (F.col("revenue") / F.col("units")).alias("old_price"),
    )
    same = F.col("category").eqNullSafe(F.col("old_category")) & (F.col("month") == F.col("next_month"))
    valued = products.join(before, same & F.col("product").eqNullSafe(F.col("old_product")), "left")
    months = valued.groupBy("category", "month").agg(
        money_sum(F.coalesce(F.col("units") * F.col("old_price"), F.col("revenue"))).alias("revenue_at_old_prices"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    last = products.groupBy(F.col("category").alias("old_category"), F.add_months("month", 1).alias("next_month")).agg(money_sum(F.col("revenue")).alias("previous_revenue"))
    return months.join(last, same, "left").select(
        "category", "month", F.coalesce("previous_revenue", F.lit(0.0)).alias("previous_revenue"), "revenue_at_old_prices", "revenue"
    )


#: DuckDB SQL over ``transactions_raw``.
REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH products AS (
  SELECT category, product, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(total_amount) AS revenue, sum(quantity) AS units
  FROM ({CLEAN_SALES_SQL}) GROUP BY ALL
),
months AS (SELECT category, month, sum(revenue) AS revenue FROM products GROUP BY ALL),
valued AS (
  SELECT p.category, p.month, sum(coalesce(p.units * (b.revenue / b.units), p.revenue)) AS revenue_at_old_prices
  FROM products p LEFT JOIN products b ON p.category IS NOT DISTINCT FROM b.category AND p.product IS NOT DISTINCT FROM b.product
   AND p.month = b.month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT m.category, m.month, coalesce(b.revenue, 0.0) AS previous_revenue, v.revenue_at_old_prices, m.revenue
FROM months m JOIN valued v ON m.category IS NOT DISTINCT FROM v.category AND m.month = v.month
LEFT JOIN months b ON m.category IS NOT DISTINCT FROM b.category AND m.month = b.month + INTERVAL 1 MONTH"""
