"""Ranked search for the documents that best match the words of given items.

Documents are first restricted to the words that items ask for. What is left
of a text is a bag: the asked words in it and how often each occurs. Documents
with equal bags and equal length weights have equal scores for every item, so
they form a class that is scored once. Only the classes that win a place are
expanded to their documents, by ascending id.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.tables import documents, stored

#: Items are searched in blocks that ask for about this many distinct words.
BLOCK_TERMS = 50_000
_CELLS = 1 << 22  # numbers in a task's table of words by classes

#: Runs of ASCII letters, digits and any non-ASCII character, in UTF-8.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def terms(text: str | bytes | None) -> list[bytes]:
    """The words of a text in order, with only A-Z put in lower case."""
    text = text.encode() if isinstance(text, str) else text or b""
    return _TERM.findall(text.lower())


def item_blocks(items: DataFrame, most: int = BLOCK_TERMS) -> Iterator[tuple[dict[bytes, int], dict[int | None, list[int]]]]:
    """Items in blocks, each with its words numbered: ``(vocabulary, asked)``,
    where ``asked`` maps an ``item_id`` to the numbers of its words. Rows with
    the same id ask for the words of all of them."""
    merged = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_set(F.col("text").cast("string"))).alias("text"))
    vocabulary, asked = {}, {}
    for row in merged.toLocalIterator():
        asked[row["item_id"]] = [vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(row["text"]))]
        if len(vocabulary) >= most:
            yield vocabulary, asked
            vocabulary, asked = {}, {}
    if vocabulary:
        yield vocabulary, asked


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (words in the whole text) and ``bag``: pairs of word
    number and count, ascending, as unsigned 32-bit integers."""

    def bag(found: list[bytes]) -> bytes:
        pairs = sorted((vocabulary[t], tf) for t, tf in Counter(found).items() if t in vocabulary)
        return np.array(pairs, "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, packed = [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                sizes.append(len(found))
                packed.append(bag(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n", "bag"])

    named = docs.where("doc_id is not null")
    texts = named.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, n long, bag binary")


def document_counts(classes: DataFrame) -> dict[int, int]:
    """How many documents hold each word, for the words of one item block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[int] = Counter()
        for batch in batches:
            for bag, members in zip(batch.column(0), batch.column(1)):
                for term in np.frombuffer(bag.as_py(), "<u4")[::2].tolist():
                    held[term] += members.as_py()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())], ["term", "df"])

    counts = classes.select("bag", "members").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    return {row["term"]: row["df"] for row in counts.collect()}  # at most one row per word of the block


def class_scores(weights: np.ndarray, m: np.ndarray, bags: list[bytes]) -> np.ndarray:
    """What every word (row) adds to the score of every class (column)."""
    pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
    column = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
    term, tf = pairs[:, 0], pairs[:, 1]
    added = np.zeros((len(weights), len(bags)), np.int64)
    added[term, column] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[column]))
    return added


def best_classes(classes: DataFrame, asked: dict[int | None, list[int]], weights: np.ndarray, k: int) -> DataFrame:
    """``item_id``, ``class_id``, ``score`` and ``first`` (smallest document id)
    of the best ``k`` classes of every item, by score and then ``first``. The
    ``k`` best documents are always among their members."""
    names, wanted = list(asked), [np.array(t, np.int64) for t in asked.values()]
    width = max(1, _CELLS // max(1, len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 3), np.int64) for _ in names]  # score, first, class_id
        for whole in batches:
            for at in range(0, len(whole), width):
                batch = whole.slice(at, width)
                ids, first, m = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                added = class_scores(weights, m, batch.column(3).to_pylist())
                for item, numbers in enumerate(wanted):
                    score = added[numbers].sum(axis=0)
                    held = best[item]
                    good = np.flatnonzero(score >= (held[-1, 0] if len(held) == k else 1))
                    if len(good):
                        held = np.concatenate([held, np.column_stack([score[good], first[good], ids[good]])])
                        best[item] = held[np.lexsort((held[:, 1], -held[:, 0]))[:k]]
        rows = np.concatenate(best)
        item_ids = [name for name, held in zip(names, best) for _ in range(len(held))]
        yield pa.RecordBatch.from_arrays([pa.array(item_ids, pa.int64()), *(pa.array(rows[:, i]) for i in range(3))], ["item_id", "score", "first", "class_id"])

    found = classes.select("class_id", "first", "m", "bag").mapInArrow(run, "item_id long, score long, first long, class_id long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "first", "class_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _search_block(docs: DataFrame, vocabulary: dict[bytes, int], asked: dict[int | None, list[int]], k: int) -> DataFrame | None:
    held = stored(bags(docs, vocabulary), "word-bags")
    total = held.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    if not total["words"]:
        return None
    # Rows meet by the hash of their bag; the bags themselves are compared too.
    weighed = held.where(F.length("bag") > 0).select(
        "doc_id", F.xxhash64("bag").alias("hash"), "bag", F.expr(f"10 + (90 * n * {total['docs']}L) div {total['words']}L").alias("m")
    )
    classes = weighed.groupBy("hash", "m", "bag").agg(F.count("*").alias("members"), F.min("doc_id").alias("first"))
    classes = stored(classes.withColumn("class_id", F.monotonically_increasing_id()), "bag-classes")

    df = document_counts(classes)
    rarity = [math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(vocabulary))]
    hits = stored(best_classes(classes, asked, np.array(rarity, np.int64), k), "best-classes")

    winners = classes.join(hits.select("class_id").distinct(), "class_id").select("class_id", "hash", "m", "bag")
    by_id = Window.partitionBy("class_id").orderBy("doc_id")
    members = weighed.join(winners, ["hash", "m", "bag"]).select("class_id", "doc_id")
    members = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = hits.join(members, "class_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents with the highest scores for every item, all with a
    score above 0 if there are fewer: ``item_id``, ``rank`` (from 1),
    ``doc_id``, ``score``. Equal scores rank by ascending ``doc_id``.

    A rare word weighs more than a common one, repeats of a word add less and
    less, and long documents need more of them. All sums are whole numbers, so
    results don't depend on how the corpus is dealt over tasks.

    Texts that are null or have no words match nothing. Documents without an
    id take no part. Repeated rows are documents of their own. Items with
    equal ids are one item that asks for the words of all its rows.
    """
    found = None
    for vocabulary, asked in item_blocks(items, block_terms):
        block = _search_block(docs, vocabulary, asked, k)
        if block is not None:
            found = block if found is None else found.union(block)
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return empty if found is None else found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that best match each benchmark item, to find those
    that may give its text away."""
    return best_documents(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
