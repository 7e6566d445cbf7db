"""Sales CSV exports in, KPI CSV tables out.

Reading binds columns by position with the declared schema: header names
are ignored, a cell that does not parse as its type is null (the line is
kept), short lines are padded with null and extra cells dropped.  Text is
never trimmed.  Quoted cells may hold commas, quotes (doubled) and line
breaks; because of line breaks inside quotes each file is read by one task,
so exports should be split into files of moderate size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kassa.functions.cells import typed_sales
from kassa.schemas import SALE_RAW

# RFC 4180 quoting, and text kept exactly: the writer would otherwise trim
# leading and trailing white space from every cell.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sales_cells(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The seven cells of every line of sales CSV files with a header line, as text."""
    return (
        spark.read.schema(SALE_RAW)
        .options(**CSV_OPTIONS)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(path)
    )


def read_sales_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Typed scan of sales CSV files with a header line. Cells are typed by the
    same rules as everywhere else, not by the CSV reader's."""
    return typed_sales(read_sales_cells(spark, path, multi_line))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line, replacing the target. A sorted
    table keeps its order: its parts' file names follow it."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table written by :func:`export_csv` with ``schema`` (a
    ``StructType`` or DDL text); empty cells are null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", True)
        .option("multiLine", True)
        .csv(path)
    )
