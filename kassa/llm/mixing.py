"""Mixing sources to target weights by fitting word budgets.

Each source gets a budget of words. Whole repeats of the source come first.
The rest is a subset-sum problem over document lengths: how many documents of
each exact length to take so that their words add up to what is left. Documents
are counted by length; an even share of every length is taken, rounded up or down by a
seeded draw, and a bounded knapsack fills the small remainder. Which documents
of a length are taken is decided by a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.tables import documents, free_name, in_order, running, stored

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
KNAPSACK = 1 << 16  # the knapsack fits remainders of about this many words, more where texts are longer
_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Share the sum of all sizes by weight: ``source``, ``source_size`` and ``target``.

    ``sizes`` has a row per ``source`` with its ``source_size``. Sources in code
    point order, null last, take ``weights`` in turn. None gets more than
    ``most_repeats`` times its size; what it can't take goes to the others.

    Sources are full in the order of their size for their weight. So there is a
    level, the share per unit of weight, up to which they are full, and running
    sums over that order tell where it lies.
    """
    named = stored(in_order(sizes, [F.col("source").asc_nulls_last()], "place"), "sources")
    cycle = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    named = running(named, "place").select("source", "source_size", cycle.alias("weight"), (F.col("source_size") * float(most_repeats)).alias("most"))
    ordered = named.withColumn("full_at", F.col("most") / F.col("weight"))
    ordered = stored(in_order(ordered, ["full_at", F.col("source").asc_nulls_last()], "place"), "sources-by-room")
    given = running(ordered, "place", "most").withColumnRenamed("before", "given").drop("weight")
    at = running(ordered, "place", "weight").select("rank", "weight", F.col("before").alias("weight_before"))
    total = ordered.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("size"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")).first()
    # The level if exactly the sources before this one are full; the first that isn't full there tells the true one.
    level = (F.lit(total["size"]) - F.col("given")) / (F.lit(total["weight"]) - F.col("weight_before"))
    levels = given.join(at, "rank").withColumn("level", level)
    true_level = levels.where("full_at >= level").orderBy("rank").select("level").first()
    share = F.col("most") if true_level is None else F.least("most", F.col("weight") * true_level["level"])
    return ordered.select("source", "source_size", share.alias("target"))


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int, knapsack: int = KNAPSACK, seed: int = 7) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, so that
    their words come as near below ``budget`` as possible. Long and short
    documents have the same chance."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    draw = np.random.default_rng(seed)
    longest = int(lengths.max())
    order = np.argsort(-lengths, kind="stable")
    # Room for several of the longest texts, so that they can be combined. The
    # table below then takes a few times the memory of the longest text.
    knapsack = max(knapsack, 4 * longest)
    taken = np.zeros(len(lengths), np.int64)
    if budget > knapsack:
        # One draw shifts where the running total of all shares is rounded. By
        # order of length, that moves the sum by one longest text at most.
        share = max(0, budget - max(knapsack // 2, longest)) / total
        ends = np.floor(np.cumsum(counts[order]) * share + draw.random()).astype(np.int64)
        taken[order] = np.diff(ends, prepend=0)
    left = budget - int((lengths * taken).sum())
    # reached_by[s]: the bundle with which the sum s was reached first.
    reached_by = np.full(left + 1, -1, np.int32)
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    bundles: list[tuple[int, int]] = []
    for i in draw.permutation(len(lengths)):
        length, free, size = int(lengths[i]), int(counts[i] - taken[i]), 1
        while free > 0 and length * size <= left and not reached[left]:
            size = min(size, free)
            step = length * size
            if step <= left:
                new = reached[:-step] & ~reached[step:]
                reached_by[step:][new] = len(bundles)
                reached[step:] |= new
                bundles.append((i, size))
            free -= size
            size *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, size = bundles[reached_by[at]]
        taken[i] += size
        at -= int(lengths[i]) * size
    return taken


def mix(docs: DataFrame, source: str = "source", weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """How often each document goes into the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (both of the document's source) and ``times``. Sources in code point order,
    null last, take ``weights`` in turn. Texts that are null or hold no word
    have size 0 and are taken as often as their source is repeated as a whole.
    Repeated rows are documents of their own.
    """
    name = F.col(f"`{source}`").cast("string")
    sized = docs.select(F.col("doc_id").cast("long"), name.alias("source"), _size().alias("size"))
    keys = [F.col("source").asc_nulls_last(), "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    sized = stored(sized, "sizes")
    ordered = stored(in_order(sized, keys, "place"), "mix-order")

    wanted = stored(targets(ordered.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "mix-targets")

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        """The documents to take of every length of one source."""
        source_size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        repeats = min(int(target // source_size), most_repeats) if source_size else 0
        lengths = lengths.sort_values("size")
        some = lengths["size"].to_numpy() > 0
        extra = np.zeros(len(lengths), np.int64)
        if repeats < most_repeats and some.any():
            extra[some] = fill(lengths["size"].to_numpy()[some], lengths["count"].to_numpy()[some], round(target - repeats * source_size), seed=seed)
        return lengths.assign(repeats=repeats, extra=extra)[
            ["source", "size", "first", "source_size", "target", "repeats", "extra"]
        ]

    ranked = running(ordered, "place")
    lengths = ranked.groupBy("source", "size").agg(F.count("*").alias("count"), F.min("rank").alias("first"))
    wanted = wanted.withColumnRenamed("source", "of")
    lengths = lengths.join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    schema = "source string, size long, first long, source_size long, target double, repeats long, extra long"
    plans = stored(lengths.groupBy("source").applyInPandas(plan, schema), "mix-plan").withColumnsRenamed({"source": "of", "size": "length"})
    chosen = ranked.join(plans, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
    times = F.col("repeats") + (F.col("rank") - F.col("first") < F.col("extra")).cast("long")
    return chosen.select("doc_id", "source", "size", "source_size", "target", times.alias("times"))


def _size() -> Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, source: str = "source", **options) -> DataFrame:
    """``docs`` as they go into the mix: left out, once, or repeated.

    Rows that share id, source and length can stand in for each other. What is
    taken of them is dealt out evenly.
    """
    alike = ["doc_id", "source", "size"]
    keys = {c: free_name(docs, f"of_{c}") for c in alike}
    rows, times, number = (free_name(docs, c) for c in ("rows", "times", "number"))
    chosen = mix(docs, source, **options).groupBy(*(F.col(c).alias(keys[c]) for c in alike)).agg(F.count("*").alias(rows), F.sum("times").alias(times))
    chosen = stored(chosen, "mix-times")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    once = chosen.groupBy(keys["doc_id"]).agg(F.sum(rows).alias(rows)).where(F.col(rows) > 1).isEmpty()
    if once:
        out = docs.join(chosen.where(F.col(times) > 0), F.col("doc_id").eqNullSafe(F.col(keys["doc_id"])))
    else:
        here = {"doc_id": F.col("doc_id").cast("long"), "source": F.col(f"`{source}`").cast("string"), "size": _size()}
        named = docs.select(*columns, *(value.alias(f"{keys[c]}_") for c, value in here.items()))
        same = Window.partitionBy(*(f"{keys[c]}_" for c in alike)).orderBy(F.lit(0))
        named = named.withColumn(number, F.row_number().over(same))
        match = [F.col(f"{keys[c]}_").eqNullSafe(F.col(keys[c])) for c in alike]
        left_over = (F.col(number) <= F.col(times) % F.col(rows)).cast("long")
        out = named.join(chosen, match).withColumn(times, F.floor(F.col(times) / F.col(rows)) + left_over).where(F.col(times) > 0)
    return out.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))).alias(times)).select(*columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    chosen = mix(documents(spark, folder))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
