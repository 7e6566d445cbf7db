"""Merging of spellings that mean the same product or category.

Names that differ only in case or in white space at their ends split sales
reports.  Each group of such spellings gets the one that most lines use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.operators.cleaning import CLEAN_SALES_SQL

NAME_COLUMNS = ("product", "category")


def _same_name(spelling: Column) -> Column:
    """Equal for spellings that belong together."""
    return F.upper(F.btrim(spelling, F.lit(" \t\r\n")))


def merged_names(sales: DataFrame) -> DataFrame:
    """Per column and distinct spelling: ``merged_name`` and the ``lines`` that use it.

    The merged name is the spelling with the most lines, on a tie the first by
    code point.  Lines are counted by spelling before spellings are compared,
    so a best-selling product is one row by then.
    """
    spellings = (
        sales.unpivot([], list(NAME_COLUMNS), "column_name", "spelling")
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("same", _same_name(F.col("spelling")))
    )
    most_used = spellings.groupBy("column_name", "same").agg(
        F.min(F.struct(-F.col("lines"), F.col("spelling"))).getField("spelling").alias("merged_name")
    )
    return spellings.join(most_used, ["column_name", "same"]).select("column_name", "spelling", "merged_name", "lines")


def with_merged_names(sales: DataFrame, names: DataFrame) -> DataFrame:
    """Every line of ``sales`` under its merged names; nulls stay null.

    Only spellings that change take part in the joins.
    """
    changed = names.where(F.col("spelling") != F.col("merged_name"))
    for name in NAME_COLUMNS:
        of_column = changed.where(F.col("column_name") == name).select(F.col("spelling").alias(name), "merged_name")
        sales = (
            sales.join(of_column, name, "left")
            .withColumn(name, F.coalesce("merged_name", name))
            .select(*sales.columns)
        )
    return sales


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``transactions_raw``, used by the tests.
# DuckDB's upper() leaves ``ß`` as it is.

MERGED_NAMES_SQL = rf"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
spellings AS (
  SELECT column_name, spelling, count(*) AS lines,
         upper(replace(trim(spelling, E' \t\r\n'), 'ß', 'ss')) AS same
  FROM (SELECT 'product' AS column_name, product AS spelling FROM clean_sales
        UNION ALL SELECT 'category', category FROM clean_sales)
  WHERE spelling IS NOT NULL GROUP BY column_name, spelling
)
SELECT column_name, spelling,
       first_value(spelling) OVER (PARTITION BY column_name, same ORDER BY lines DESC, spelling) AS merged_name,
       lines
FROM spellings"""
