"""Storage queries over a data folder: the clean layer written and read
back in each of its forms, the batch and serving jobs.

Each query writes into a new folder under the cluster's shared checkpoint
folder and returns a lazy read of what it wrote, so the result outlives
the call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import sales
from kassa.operators.cleaning import CLEAN_SALES_SQL, clean_sales
from kassa.plans import jobs
from kassa.plans.inputs import transactions_raw
from kassa.schemas import CLEAN_SALE
from kassa.session import run_folder
from kassa.sources.sales_csv import export_csv, read_csv_export
from kassa.sources.tables import read_category, read_partitioned, read_table, write_table

RANKING_SCHEMA = "category string, category_revenue double"


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean layer twice to one path (the second write replaces
    the first) and read it back with its stored schema."""
    path = run_folder(spark, "parquet_roundtrip")
    clean = clean_sales(transactions_raw(spark, data_dir))
    write_table(clean, path)
    write_table(clean, path)
    return read_table(spark, path)


def partitioned_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean layer partitioned by category over an earlier output
    and read it back with the clean schema given explicitly."""
    path = run_folder(spark, "partitioned_roundtrip")
    clean = clean_sales(transactions_raw(spark, data_dir))
    write_table(clean, path, partition_by=["category"])
    write_table(clean, path, partition_by=["category"])
    return read_partitioned(spark, path, CLEAN_SALE)


def category_partition_read(spark: SparkSession, data_dir: str, category: str | None = "Electronics") -> DataFrame:
    """One category's clean lines, read from the category-partitioned layer."""
    path = run_folder(spark, "category_partition_read")
    write_table(clean_sales(transactions_raw(spark, data_dir)), path, partition_by=["category"])
    return read_category(spark, path, category, CLEAN_SALE)


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the category ranking as CSV with a header (twice, replacing)
    and read it back."""
    path = run_folder(spark, "csv_export_roundtrip")
    ranking = sales.rank_categories(clean_sales(transactions_raw(spark, data_dir)), "category_revenue")
    export_csv(ranking, path)
    export_csv(ranking, path)
    return read_csv_export(spark, path, RANKING_SCHEMA)


def batch_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job; its rows are the clean layer as written."""
    result = jobs.run_batch(spark, transactions_raw(spark, data_dir), run_folder(spark, "batch_clean_job"))
    return result.clean


def serving_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean layer, then publish the four serving tables from it;
    one row per output with its data line count."""
    root = run_folder(spark, "serving_publish_job")
    jobs.write_clean_layer(spark, transactions_raw(spark, data_dir), root)
    return jobs.publish_kpis(spark, root)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``transactions_raw``, used by the tests.

CATEGORY_PARTITION_READ_SQL = f"SELECT * FROM ({CLEAN_SALES_SQL}) WHERE category = 'Electronics'"

SERVING_PUBLISH_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT 'total_revenue' AS output, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'top_products', CAST(least(10, count(DISTINCT coalesce(product, chr(0)))) AS BIGINT) FROM clean
UNION ALL SELECT 'category_revenue', CAST(count(DISTINCT coalesce(category, chr(0))) AS BIGINT) FROM clean
UNION ALL SELECT 'avg_transaction', CAST(count(DISTINCT customer_id) AS BIGINT) FROM clean"""
