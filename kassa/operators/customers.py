"""Customers by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.money import money_sum
from kassa.operators.cleaning import CLEAN_SALES_SQL
from kassa.sources.ordered import numbered, written

SCORES = {"recency_score": "last_purchase", "frequency_score": "receipts", "money_score": "cents"}


def customer_segments(sales: DataFrame) -> DataFrame:
    """Per customer: ``last_purchase``, ``receipts``, ``revenue``, and a score from
    1 to 5 for each of them (``recency_score``, ``frequency_score``,
    ``money_score``).

    A score tells which fifth of all customers has lower values, so 5 is best,
    and equal values always score the same. Revenues are compared in whole cents.
    """
    customers = sales.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count_distinct("transaction_id").alias("receipts"),
        money_sum(F.col("total_amount")).alias("revenue"),
    )
    customers = written(customers.withColumn("cents", F.round(F.col("revenue") * 100)), "customers")
    everyone = F.lit(customers.count())
    for score, value in SCORES.items():
        # Grouped first, because very many customers can share a value.
        lower = numbered(customers.select(value), value).groupBy(value).agg(F.min("row").alias("lower"))
        lower = lower.select(F.col(value).alias("of"), (F.lit(1) + F.floor(F.lit(5) * F.col("lower") / everyone)).cast("int").alias(score))
        customers = customers.join(lower, F.col(value) == F.col("of")).drop("of")
    return customers.drop("cents")


#: DuckDB SQL over ``transactions_raw``.
CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS (
  SELECT customer_id, max(transaction_date) AS last_purchase, count(DISTINCT transaction_id) AS receipts, sum(total_amount) AS revenue
  FROM ({CLEAN_SALES_SQL}) GROUP BY customer_id
),
ranked AS (
  SELECT *, rank() OVER (ORDER BY last_purchase) - 1 AS r, rank() OVER (ORDER BY receipts) - 1 AS f,
         rank() OVER (ORDER BY round(revenue * 100)) - 1 AS m, count(*) OVER () AS n
  FROM customers
)
SELECT customer_id, last_purchase, receipts, revenue, CAST(1 + 5 * r // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * f // n AS INTEGER) AS frequency_score, CAST(1 + 5 * m // n AS INTEGER) AS money_score
FROM ranked"""
