"""Loading sales exports one by one, without cleaning history again.

Each load adds the clean lines that are new to the stored layer and brings the
curated tables up to date from those lines alone. A version record names all
exports loaded so far, so lines and curated tables appear together, readers
never see half a load, and an export that comes again is skipped.

Lines are stored by month of sale: to tell which lines are new, only the months
that occur in the export are read.

One job at a time may load into a root. A load that died is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.money import money_sum
from kassa.operators.cleaning import clean_sales
from kassa.schemas import CLEAN_COLUMNS, CLEAN_SALE, SALE_COLUMNS
from kassa.streaming.publish import latest_version, read_version, record_version, version_parts, version_path

MONTH = "sale_month"
_STORED_LINE = T.StructType([*CLEAN_SALE.fields, T.StructField(MONTH, T.StringType())])

#: Running sums that the curated tables are made of, and their keys.
SUMS = {
    "by_category": ("category", "category string, revenue double"),
    "by_product": ("product", "product string, units long"),
    "by_customer": ("customer_id", "customer_id string, revenue double, lines long"),
}


@dataclass(frozen=True)
class LoadResult:
    """What a load did: the version readers now see, and how many lines it added.
    ``loaded`` is false for an export that was loaded before."""

    version: int
    added_lines: int
    loaded: bool


def _lines_root(root: str) -> str:
    return f"{root}/lines"


def _read_lines(spark: SparkSession, root: str, parts: dict[str, int]) -> DataFrame:
    """The clean lines of the given loads, with their month."""
    if not parts:
        return spark.createDataFrame([], _STORED_LINE)
    folders = [version_path(_lines_root(root), version) for version in sorted(set(parts.values()))]
    return spark.read.schema(_STORED_LINE).option("basePath", _lines_root(root)).parquet(*folders).select(*CLEAN_COLUMNS, MONTH)


def _new_lines(lines: DataFrame, root: str, parts: dict[str, int]) -> DataFrame:
    """Those of ``lines`` that no earlier load has stored."""
    if not parts:
        return lines
    months = [row[MONTH] for row in lines.select(MONTH).distinct().collect()]
    stored = _read_lines(lines.sparkSession, root, parts).where(F.col(MONTH).isin(months))
    same = [lines[c].eqNullSafe(stored[c]) for c in SALE_COLUMNS]
    return lines.join(stored, same, "left_anti")


def _sums(lines: DataFrame) -> dict[str, DataFrame]:
    revenue = money_sum(F.col("total_amount")).alias("revenue")
    return {
        "by_category": lines.groupBy("category").agg(revenue),
        "by_product": lines.groupBy("product").agg(F.sum(F.col("quantity").cast("long")).alias("units")),
        "by_customer": lines.groupBy("customer_id").agg(revenue, F.count("*").alias("lines")),
    }


def _added(before: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Sums of two tables of sums; money is added exactly."""
    values = [c for c in before.columns if c != key]
    return before.unionByName(new).groupBy(key).agg(*((money_sum(F.col(c)) if c == "revenue" else F.sum(c)).alias(c) for c in values))


def load_export(spark: SparkSession, raw: DataFrame, root: str, export: str) -> LoadResult:
    """Add the raw sales lines of one export to the layers under ``root``.

    ``export`` names it, for example by its path; a name that was loaded before
    changes nothing. Lines equal to a stored one in all seven typed values add
    nothing either, whichever export they came in.
    """
    before = latest_version(spark, root)
    parts = version_parts(spark, root, before)
    if export in parts:
        return LoadResult(before, 0, False)
    version = 0 if before is None else before + 1

    lines = clean_sales(raw).withColumn(MONTH, F.date_format("transaction_date", "yyyy-MM")).persist()
    try:
        added = _new_lines(lines, root, parts).hint("rebalance", MONTH)
        added.write.mode("overwrite").partitionBy(MONTH).parquet(version_path(_lines_root(root), version))
    finally:
        lines.unpersist()
    added = _read_lines(spark, root, {export: version})
    for name, new in _sums(added).items():
        key, schema = SUMS[name]
        sums = _added(read_version(spark, f"{root}/{name}", before, schema), new, key)
        sums.write.mode("overwrite").parquet(version_path(f"{root}/{name}", version))
    record_version(spark, root, version, {**parts, export: version})
    return LoadResult(version, added.count(), True)


def read_loaded_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean layer: every distinct clean line loaded so far."""
    return _read_lines(spark, root, version_parts(spark, root, latest_version(spark, root))).drop(MONTH)


def read_curated(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The curated tables over everything loaded so far, all of one version:
    ``category_revenue``, ``top_products`` (5) and ``avg_transaction``."""
    version = latest_version(spark, root)
    sums = {name: read_version(spark, f"{root}/{name}", version, schema) for name, (_, schema) in SUMS.items()}
    by_units = [F.desc("total_quantity"), F.asc_nulls_last("product")]
    return {
        "category_revenue": sums["by_category"].withColumnRenamed("revenue", "total_revenue"),
        "top_products": sums["by_product"].withColumnRenamed("units", "total_quantity").orderBy(*by_units).limit(5),
        "avg_transaction": sums["by_customer"].select("customer_id", (F.col("revenue") / F.col("lines")).alias("avg_transaction_value")),
    }
