"""The two batch jobs of the sales flow.

``run_batch`` turns raw sales lines into the clean layer (flat and
partitioned by category) and three curated tables; ``publish_kpis`` turns
the clean layer into four serving tables in CSV.  Outputs sit under a
caller-chosen root and replace their earlier versions, so a rerun leaves
the same files.

The clean layer is computed once and written; every other output is
derived from the written layer rather than from the raw input, so the
de-duplication shuffle runs once per job and a lost executor never forces
it to be redone for a later output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import sales
from kassa.operators.cleaning import clean_sales, rejected_rows
from kassa.operators.names import merged_names, with_merged_names
from kassa.schemas import CLEAN_SALE
from kassa.sources.sales_csv import export_csv, read_csv_export
from kassa.sources.tables import read_table, write_table


@dataclass(frozen=True)
class BatchResult:
    """What the batch job produced: the clean layer as written, and the
    row audit."""

    clean: DataFrame
    raw_rows: int
    clean_rows: int

    @property
    def removed_rows(self) -> int:
        return self.raw_rows - self.clean_rows


def clean_path(root: str) -> str:
    return f"{root}/clean/parquet"


def partitioned_path(root: str) -> str:
    return f"{root}/clean/partitioned_by_category"


def write_clean_layer(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Clean ``raw`` and write the flat clean layer; return it as written."""
    write_table(clean_sales(raw), clean_path(root))
    return read_table(spark, clean_path(root), CLEAN_SALE)


def quarantine_path(root: str) -> str:
    return f"{root}/quarantine/rejected_rows"


def write_quarantine(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write every removed raw line with the first rule it breaks to the
    quarantine table, replacing it; return the table as written."""
    write_table(rejected_rows(raw), quarantine_path(root))
    return read_table(spark, quarantine_path(root))


def merged_path(root: str) -> str:
    return f"{root}/clean/merged_names"


def write_merged_names(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write the clean lines under their merged product and category names
    (``clean/merged_names``), and the table of spellings behind them
    (``curated/name_spellings``); return that table as written."""
    clean = write_clean_layer(spark, raw, root)
    write_table(merged_names(clean), f"{root}/curated/name_spellings")
    names = read_table(spark, f"{root}/curated/name_spellings")
    write_table(with_merged_names(clean, names), merged_path(root))
    return names


def run_batch(spark: SparkSession, raw: DataFrame, root: str, quarantine: bool = False) -> BatchResult:
    """Raw sales lines (seven text columns) to the clean and curated layers.

    Writes ``clean/parquet``, ``clean/partitioned_by_category``,
    ``curated/category_revenue``, ``curated/top_products`` (top 5) and
    ``curated/avg_transaction``; with ``quarantine`` also
    ``quarantine/rejected_rows``.
    """
    clean = write_clean_layer(spark, raw, root)
    if quarantine:
        write_quarantine(spark, raw, root)
    write_table(clean, partitioned_path(root), partition_by=["category"])
    write_table(sales.revenue_by_category(clean), f"{root}/curated/category_revenue")
    write_table(sales.top_products(clean, 5), f"{root}/curated/top_products")
    write_table(sales.avg_value_by_customer(clean), f"{root}/curated/avg_transaction")
    # Both counts are cheap: Parquet answers a row count from file footers.
    return BatchResult(clean=clean, raw_rows=raw.count(), clean_rows=clean.count())


SERVING_SCHEMAS = {
    "total_revenue": "total_revenue double",
    "top_products": "product string, total_quantity bigint",
    "category_revenue": "category string, category_revenue double",
    "avg_transaction": "customer_id string, avg_transaction_value double",
}


def serving_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The four serving tables; the two rankings are sorted."""
    return {
        "total_revenue": sales.total_revenue(clean),
        "top_products": sales.top_products(clean, 10),
        "category_revenue": sales.rank_categories(clean, "category_revenue"),
        "avg_transaction": sales.avg_value_by_customer(clean),
    }


def publish_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish the serving tables as CSV with a header from the clean layer
    under ``root``.  Returns one row per output: ``output`` and the number
    of data ``rows`` written, counted from the files."""
    clean = read_table(spark, clean_path(root), CLEAN_SALE)
    counts = []
    for name, table in serving_tables(clean).items():
        path = f"{root}/serving/{name}"
        export_csv(table, path)
        written = read_csv_export(spark, path, SERVING_SCHEMAS[name])
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
