"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``MAX_BITS`` bits. Comparing all pairs is avoided by the pigeonring
principle: with the fingerprint cut into a ring of segments, two linked
fingerprints have a start from which the differences summed up over 1, 2, 3,
... consecutive segments never exceed that share of the allowed bits. The
first segments of such a chain allow no difference at all, so they serve as
the join key; the rest of the chain is checked before the whole distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.components import components
from kassa.llm.tables import documents, stored

SHINGLE = 3
MAX_BITS = 2
SEGMENTS = 8
SEED = 42

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle counts as one shingle; a text
    without words (or null) has the fingerprint 0. A bit is 1 if it is set in
    more than half of the shingles' hashes, repeated shingles included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    # How often each value occurs at each of the 8 byte positions gives the count per bit.
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048)
    ones = values.reshape(8, 256) @ _BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, crowded: int = 64) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per distinct fingerprint: ``node`` and ``bits``.
    A join key shared by more than ``crowded`` fingerprints would give too
    many pairs. There, fingerprints up to two bits apart are connected
    through the values between them instead: each is listed under itself and
    every value one bit away, and those that meet under a value are linked to
    the smallest node there. This gives the same components.
    """
    if 64 % segments or max_bits >= segments or max_bits != 2:
        raise ValueError("max_bits must be 2, and segments a larger divisor of 64")
    width = 64 // segments
    alike = (segments - 1) // max_bits  # chain lengths whose share of the allowed bits is below 1
    turned = prints.select("node", "bits", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("start")).select(
        "node",
        "start",
        F.expr(
            f"case when start = 0 then bits else shiftleft(bits, start * {width})"
            f" | shiftrightunsigned(bits, 64 - start * {width}) end"
        ).alias("ring"),
    )
    turned = turned.withColumn("key", F.shiftrightunsigned("ring", 64 - alike * width))
    sizes = turned.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(turned.join(sizes, ["start", "key"]), "shared-keys")

    few = shared.where(F.col("size") <= crowded)
    one, two = few.alias("one"), few.alias("two")
    differ = F.col("one.ring").bitwiseXOR(F.col("two.ring"))
    chain = F.lit(True)
    for length in range(alike + 1, segments):
        within = F.bit_count(F.shiftrightunsigned(differ, 64 - length * width)) <= length * max_bits // segments
        chain = chain & within
    same_key = (F.col("one.start") == F.col("two.start")) & (F.col("one.key") == F.col("two.key"))
    pairs = one.join(two, same_key & (F.col("one.node") < F.col("two.node")) & chain & (F.bit_count(differ) <= max_bits))
    pairs = pairs.select(F.col("one.node").alias("a"), F.col("two.node").alias("b"))

    # All bits of the key agree, so only the others can differ by one.
    free = 64 - alike * width
    near = F.array(*(F.col("ring").bitwiseXOR(F.lit(1 << bit).cast("long")) for bit in range(free)))
    many = shared.where(F.col("size") > crowded)
    met = many.select("node", "start", F.explode(F.concat(F.array("ring"), near)).alias("between"))
    lowest = met.groupBy("start", "between").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = met.join(lowest, ["start", "between"]).where("node <> a").select("a", F.col("node").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, the document itself included. Equal fingerprints are always
    linked, those of texts without words too. A document without an id takes
    the component of its fingerprint and never names one.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    distinct = stored(distinct, "distinct-fingerprints")
    reached = components(links(distinct.where("node is not null"), max_bits))
    groups = distinct.join(reached, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one
    with the smallest id. Documents without an id are all kept."""
    found = near_duplicates(docs, shingle, max_bits)
    dropped = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
