"""Helpers shared by the corpus operations: intermediate tables in the
cluster's shared folder, and running totals over a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.session import run_folder

#: ``monotonically_increasing_id`` counts rows in its low bits and partitions above them.
_ROW_BITS = 33


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps then start from the files, so a lost executor costs no
    recomputation of what led to them, and a value that depends on how rows
    were partitioned keeps the value it got.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_order(df: DataFrame, keys: Sequence[str | Column], place: str, parts: int | None = None) -> DataFrame:
    """Sort ``df`` globally by ``keys`` (which should tell rows apart, so that
    repeated keys can be split) and note each row's partition and position in
    ``place``. Store the result before reading ``place``. ``parts`` sets the
    number of partitions, otherwise left to Spark."""
    dealt = df.repartitionByRange(parts, *keys) if parts else df.repartitionByRange(*keys)
    ordered = dealt.sortWithinPartitions(*keys)
    return ordered.withColumn(place, F.monotonically_increasing_id())


def running(ordered: DataFrame, place: str, weight: str | None = None) -> DataFrame:
    """Add ``rank`` (0-based global row number) to a stored ``in_order`` table
    and, given ``weight``, ``before``: the sum of that column over all rows
    ahead of this one.

    One small row per partition is summed up in order; rows themselves are
    never gathered in one task.
    """
    part = F.shiftright(F.col(place), _ROW_BITS)
    sums = [F.count("*").alias("_rows")]
    if weight:
        sums.append(F.coalesce(F.sum(weight), F.lit(0)).alias("_weight"))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part.alias("_part")).agg(*sums)
    starts = starts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_first"),
        *([F.coalesce(F.sum("_weight").over(ahead), F.lit(0)).alias("_ahead")] if weight else []),
    )
    # One row per partition of the table: a bounded size.
    out = ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
    out = out.withColumn("rank", F.col("_first") + F.col(place).bitwiseAND((1 << _ROW_BITS) - 1))
    if weight:
        inside = Window.partitionBy("_part").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("before", F.col("_ahead") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return out.drop("_part", "_first", "_ahead", place)
