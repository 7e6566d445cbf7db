"""Row numbers and running maxima over a sorted table, without a single task
that sees all of it.

The sorted table is written once, so that every row keeps its place. What one
partition hands on to the next is a few numbers per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.session import run_folder

# ``monotonically_increasing_id`` counts rows in its low bits and partitions above them.
_ROW_BITS = 33


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back, so
    that later steps start from the files."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` sorted by ``keys`` with two more columns: ``part``, the partition,
    and ``row``, the number of the row in the whole table, from 0."""
    place = F.monotonically_increasing_id()
    rows = written(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", place), "sorted").withColumn("part", F.shiftright("row", _ROW_BITS))
    sizes = rows.groupBy("part").agg(F.count("*").alias("size"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("part", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("start"))
    inside = F.col("row").bitwiseAND((1 << _ROW_BITS) - 1)
    return rows.join(starts, "part").withColumn("row", F.col("start") + inside).drop("start")


def with_running_max(rows: DataFrame, value: Column, name: str, lane: Column | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` up to and including each row of a
    ``numbered`` table; given ``lane``, among the rows of the same lane."""
    rows = rows.withColumn("_lane", F.lit(0) if lane is None else lane).withColumn("_value", value)
    ahead = Window.partitionBy("_lane").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("part", "_lane").agg(F.max("_value").alias("_most"))
    before = before.select("part", "_lane", F.max("_most").over(ahead).alias("_before"))
    inside = Window.partitionBy("part", "_lane").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(before, ["part", "_lane"]).withColumn(name, F.greatest("_before", F.max("_value").over(inside)))
    return found.drop("_lane", "_value", "_before")
