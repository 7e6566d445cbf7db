"""Exact copies of documents, found through an extendible-hash index.

The index has one entry per distinct hash value: how many documents have it
and the largest id among them. Entries lie in buckets on shared files. A
bucket that grows over its capacity is split by one more bit of the hash,
doubling the directory when needed, so buckets stay small however the hashes
fall. Copies add nothing to a bucket, because they are counted before
entries are written.

Equal hashes are only a reason to look closer. Texts go to the tasks that own
their bucket and hash, and are compared with the text of the largest id there.
Those that differ form a chain and are compared among themselves in the next
pass. A text that has very many copies can be split over several tasks, because
only one copy, the one to compare with, has to be in all of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import documents, stored
from kassa.session import run_folder

CAPACITY = 50_000  # entries of a bucket
DIRECTORY_BITS = 16  # the directory never has more than 2**16 places


def directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every place of the directory.

    ``counts`` holds the entries per place at the finest depth (a power of two
    of places). Starting with one bucket, overfull buckets are split in two
    until all fit or the depth is used up. Buckets are numbered in hash order.
    """
    bucket_start = np.zeros(len(counts), np.int64)
    width = len(counts)
    overfull = np.ones(1, bool)
    while width > 1:
        sums = counts.reshape(-1, width).sum(axis=1)
        overfull &= sums > capacity
        if not overfull.any():
            break
        width //= 2
        overfull = np.repeat(overfull, 2)
        split = np.repeat(overfull, width)
        bucket_start[split] = (np.arange(len(counts)) // width * width)[split]
    return np.unique(bucket_start, return_inverse=True)[1]


def build_index(hashed: DataFrame, path: str, capacity: int = CAPACITY, bits: int = DIRECTORY_BITS) -> tuple[DataFrame, DataFrame]:
    """Write the index of ``hashed`` (``doc_id``, ``hash``) to a new ``path``, one
    folder per bucket, sorted by hash. Returns the index (``hash``, ``copies``,
    ``head``, the largest id, and ``bucket``) and its directory (``place``, the
    first ``bits`` bits of a hash, and ``bucket``)."""
    spark = hashed.sparkSession
    entries = stored(hashed.groupBy("hash").agg(F.count("*").alias("copies"), F.max("doc_id").alias("head")), "hash-entries")
    counts = np.zeros(2**bits, np.int64)
    for row in entries.groupBy(place_of("hash", bits).alias("place")).count().collect():  # at most 2**bits rows
        counts[row["place"]] = row["count"]
    places = spark.createDataFrame(list(enumerate(directory(counts, capacity).tolist())), "place int, bucket int")
    placed = with_bucket(entries, places, bits).repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash")
    placed.write.partitionBy("bucket").parquet(path)
    return spark.read.schema("hash long, copies long, head long, bucket int").parquet(path), places


def place_of(hashed: str, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits).cast("int")


def with_bucket(rows: DataFrame, places: DataFrame, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Look up the bucket of every row's ``hash``. The directory has at most
    ``2**bits`` places, so every task gets all of it."""
    return rows.withColumn("place", place_of("hash", bits)).join(F.broadcast(places), "place").drop("place")


def compare(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``text``, ``sha``, ``hash``, ``bucket``) with the ``head``
    of their hash and its number of ``copies``. ``text`` is left only where it
    differs from the head's."""
    shared = entries.where("copies > 1").select("bucket", F.col("hash").alias("of"), "head", "copies")
    at_head = (F.col("hash") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("head"))
    heads = texts.drop("bucket").join(shared, at_head).groupBy("bucket", "hash", "head", "copies").agg(F.max("text").alias("head_text"))
    # A single join, so that a hash with very many rows can be split.
    met = texts.join(heads, ["bucket", "hash"], "left")
    differs = F.col("head_text").isNotNull() & (F.col("text") != F.col("head_text"))
    return met.select("doc_id", "sha", "hash", "bucket", "head", "copies", F.when(differs, F.col("text")).alias("text"))


def exact_copies(docs: DataFrame, capacity: int = CAPACITY, hash_bits: int = 64) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size`` and ``text_sha256`` of every document.

    Texts are equal if all their bytes are; null counts as empty. ``keep_id``
    is the largest id among equal texts, null if none of them has an id.
    Repeated rows are copies of each other and come back once each.
    ``hash_bits`` can be lowered to make texts collide.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = F.shiftleft(F.xxhash64(text), 64 - hash_bits).alias("hash")
    doc_id = F.col("doc_id").cast("long")
    entries, places = build_index(docs.select(doc_id, hashed), run_folder(docs.sparkSession, "hash-index"), capacity)
    waiting = with_bucket(docs.select(doc_id, text.alias("text"), F.unhex(F.sha2(text, 256)).alias("sha"), hashed), places)
    found = None
    while True:
        compared = stored(compare(waiting, entries), "compared")
        waiting = compared.where("text is not null").select("doc_id", "text", "sha", "hash", "bucket")
        lost = waiting.groupBy(F.col("bucket").alias("in"), F.col("hash").alias("of")).agg(F.count("*").alias("lost"))
        last = waiting.isEmpty()
        same = compared.where("text is null")
        same = same.withColumn("lost", F.lit(0)) if last else same.join(lost, (F.col("bucket") == F.col("in")) & (F.col("hash") == F.col("of")), "left")
        size = F.coalesce(F.col("copies") - F.coalesce("lost", F.lit(0)), F.lit(1)).cast("long")
        keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("head"))
        same = same.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), F.lower(F.hex("sha")).alias("text_sha256"))
        found = same if found is None else found.union(same)
        if last:
            return found
        entries = waiting.groupBy("bucket", "hash").agg(F.count("*").alias("copies"), F.max("doc_id").alias("head"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact_copies(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
