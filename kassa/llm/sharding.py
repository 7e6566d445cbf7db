"""Shards in Hilbert-curve order of the documents' metadata.

Every chosen property of a document is cut into cells of about equal weight.
The cells of all properties together are a point in a grid, and the points are
sorted along a Hilbert curve, which keeps neighbours of the grid close
together. Runs of that order become shards, so each file covers a small range
of every property, and a filter on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import documents, free_name, in_order, running, stored
from kassa.session import run_folder

BITS = 5  # a property is cut into 2**BITS cells
TASK_BYTES = 16 << 20
_RANK = "rank of the document"


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Where points lie on the Hilbert curve; ``cells`` has a row per point
    and a column per dimension, with values below ``2**bits``.

    From the coarsest bit to the finest, the part of the grid a point lies in
    is turned so that the curve enters it where it left the one before. The
    turned coordinates, in Gray code, are the digits of the position.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        high, below = 1 << bit, (1 << bit) - 1
        for d in range(dims):
            upper = (x[d] & high) != 0
            swap = np.where(upper, 0, (x[0] ^ x[d]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | (x[d] >> bit & 1)
    return index


def _cells(values: DataFrame, name: str, bits: int) -> DataFrame:
    """The cell of every distinct value of a property, by the share of rows
    with smaller values. Null has a place of its own before all values."""
    counts = stored(in_order(values.groupBy(name).agg(F.count("*").alias("rows")), [F.col(name).asc_nulls_first()], "place"), "values")
    total = counts.agg(F.sum("rows")).first()[0] or 1
    middle = (F.col("before") + F.col("rows") / 2) / total
    return running(counts, "place", "rows").select(name, F.floor(middle * 2**bits).cast("int").alias(f"{name}_cell"))


def curve_positions(docs: DataFrame, properties: Sequence[str], curve: str = "curve", bits: int = BITS) -> DataFrame:
    """``docs`` with ``curve``, each row's position on the Hilbert curve over
    ``properties``."""
    out, cells = docs, []
    for number, name in enumerate(properties):
        value, cell = free_name(docs, f"value_{number}"), free_name(docs, f"cell_{number}")
        known = _cells(docs.select(F.col(f"`{name}`").alias("value")), "value", bits).toDF(value, cell)
        out = out.join(known, F.col(f"`{name}`").eqNullSafe(F.col(value)), "left").drop(value)
        cells.append(cell)

    @F.pandas_udf("long")
    def position(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    return out.withColumn(curve, position(F.struct(*cells))).drop(*cells)


def write_shards(docs: DataFrame, path: str, shards: int = 8, properties: Sequence[str] = ("source", "lang", "size_class"), bits: int = BITS, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Write ``docs`` as ``shards`` folders of sorted Parquet files under a new
    ``path`` and return them read back from there, with ``shard`` and ``slot``.

    Row counts of shards differ by one at most; ``slot`` numbers a shard's
    rows from 0 without gaps. ``size_class`` stands for the text's length in
    powers of two. Columns of the input that have one of these three names are
    left out, all others stay. Repeated rows may end up in different shards.

    A task writes about ``task_bytes`` of text, more where texts are long.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot", "size_class")))
    written = docs.columns
    curve, place, copy = (free_name(docs, c) for c in ("curve", "place", "copy"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    docs = docs.withColumn("size_class", F.floor(F.log2(size + 1)).cast("int"))
    keys = [curve, "doc_id"]

    def ordered(docs: DataFrame) -> DataFrame:
        narrow = docs.select("doc_id", *({copy} & set(docs.columns)), *(F.col(f"`{p}`") for p in properties), size.alias("bytes"))
        return stored(in_order(curve_positions(narrow, properties, curve, bits), keys, place), "curve-order")

    order = ordered(docs)
    if not order.groupBy(*keys).count().where("count > 1").isEmpty():
        # Repeated ids: number the rows, so that a cut can fall between them.
        docs = stored(docs.withColumn(copy, F.monotonically_increasing_id()), "numbered-documents")
        keys.append(copy)
        order = ordered(docs)
    rows, total = order.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    # The first row of every shard but the first: a handful of rows.
    starts = sorted({-(-rows * s // shards) for s in range(1, shards)})
    ranked = running(order, place)
    cuts = ranked.where(F.col("rank").isin(starts)).orderBy("rank").select("rank", *keys).collect()
    shard = F.lit(0)
    for cut in cuts:
        # Ids may be missing; they come first.
        after = F.struct(*(F.col(k) for k in keys)) >= F.struct(*(F.lit(cut[k]).cast("long") for k in keys))
        shard = F.when(after, F.lit(cut["rank"] * shards // rows)).otherwise(shard)
    placed = curve_positions(docs, properties, curve, bits).withColumn("shard", shard.cast("int"))
    files = in_order(placed, ["shard", *keys], place, max(1, -(-total // task_bytes))).drop("size_class")
    files.write.partitionBy("shard").parquet(path)

    found = docs.sparkSession.read.schema(files.schema).parquet(path).withColumnRenamed("rank", _RANK)
    found = running(found, place)
    first = F.ceil(F.col("shard") * F.lit(rows) / shards)
    columns = [F.col(_RANK).alias(c) if c == "rank" else F.col(f"`{c}`") for c in written]
    return found.select(*columns, "shard", (F.col("rank") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to 8 shards; one row per document with its place
    and the size and checksum of its text as written."""
    written = write_shards(documents(spark, folder), run_folder(spark, "shards"))
    return written.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
