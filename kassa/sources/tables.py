"""Parquet layers of the batch flow.

Writers replace their target (static overwrite: every earlier file and
partition under the path goes, even partitions absent from the new data),
so a rerun on the same input leaves the same output.  Partitioned layers
are read back with an explicit schema: partition values are directory
names, and without the schema Spark would infer ``01`` as the integer 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.schemas import CLEAN_SALE


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing everything there.

    A partitioned write first rebalances the rows by the partition columns:
    each task then writes few directories (no small-file explosion of
    tasks x partitions), and adaptive execution splits the share of a hot
    partition value over several tasks instead of one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet layer, with its stored schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SALE) -> DataFrame:
    """Read a partitioned layer with an explicit schema, columns in the
    schema's order (Spark would put partition columns last)."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_category(
    spark: SparkSession, path: str, category: str | None, schema: T.StructType = CLEAN_SALE
) -> DataFrame:
    """The lines of one category from the category-partitioned clean layer.

    The predicate is on the partition column, so only that partition's
    directory is listed and read (``PartitionFilters`` in the plan).
    """
    df = read_partitioned(spark, path, schema)
    cond: Column = F.col("category").isNull() if category is None else F.col("category") == F.lit(category)
    return df.where(cond)
