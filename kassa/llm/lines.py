"""Removal of boilerplate lines: lines that many sites share.

How many distinct sites show a line is estimated with one HyperLogLog sketch
per line, merged while aggregating, so a line on millions of pages takes no
more room than a rare one. Where the estimate is too close to the threshold
to be trusted, the sites are counted exactly.

Short lines also occur by chance ("Yes.", a closing bracket), so more sites
have to show them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import documents, free_name, stored

MIN_SITES = 3
MIN_WORDS = 4  # lines of fewer words are short
SHORT_SITES = 10
# Scripts without spaces between words; two of their characters count as a word.
_UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_WORD = rf"(?:[{_UNSPACED}]{{1,2}}+|[^\s{_UNSPACED}]++)"
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_LINE = ["line_1", "line_2"]  # two hashes together name a line


def _lines(docs: DataFrame, site: str, min_words: int) -> DataFrame:
    """Every line that is not empty: where it is, on which site, and whether it
    has fewer than ``min_words`` words."""
    text = F.col("text").cast("string")
    at = docs.select(F.col("doc_id").alias("doc"), F.xxhash64(F.col(site)).alias("site"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    at = at.withColumn("line", F.trim("line", F.lit(_SPACES))).where(F.col("line") != "")
    short = ~F.col("line").rlike(rf"^(?:\s*+{_WORD}){{{min_words}}}")
    return at.select("doc", "pos", "site", short.alias("short"), F.xxhash64("line").alias("line_1"), F.hash("line").alias("line_2"))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES, short_sites: int = SHORT_SITES, precision: int = 12) -> DataFrame:
    """The lines found on at least ``min_sites`` distinct sites (short ones:
    ``short_sites``), and ``home``: the smallest id of a document that has the line."""
    sketches = lines.groupBy(*_LINE).agg(F.hll_sketch_agg("site", precision).alias("sites"), F.min("doc").alias("home"), F.max("short").alias("short"))
    needed = F.when(F.col("short"), short_sites).otherwise(min_sites)
    # Three standard errors of the estimate, and one site at least.
    margin = max(1, math.ceil(3 * 1.04 / math.sqrt(2**precision) * max(min_sites, short_sites)))
    spread = sketches.select(*_LINE, "home", needed.alias("needed"), F.hll_sketch_estimate("sites").alias("sites"))
    spread = stored(spread.where(F.col("sites") >= F.col("needed") - margin), "line-spread")
    unsure = spread.where(F.col("sites") <= F.col("needed") + margin)
    # Distinct first: a line can stand on millions of pages of a few sites.
    pairs = lines.select(*_LINE, "site").distinct()
    counted = pairs.join(unsure.select(*_LINE), _LINE, "left_semi").groupBy(*_LINE).count()
    exact = unsure.join(counted, _LINE).where(F.col("count") >= F.col("needed"))
    sure = spread.where(F.col("sites") > F.col("needed") + margin)
    return sure.select(*_LINE, "home").union(exact.select(*_LINE, "home"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, short_sites: int = SHORT_SITES, removed: str | None = None, length: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``.

    A line (compared without outer white space) is boilerplate if it stands on at
    least ``min_sites`` distinct sites; a missing site counts as one site.
    Lines of fewer than ``min_words`` words need at least ``short_sites``, and
    never fewer than the others. The document with the smallest id that has a
    line keeps it, so nothing disappears from the corpus as a whole, and a page
    that others mirror stays complete. No row is
    dropped: a document that consists of boilerplate ends up with an empty
    text. Null texts and documents without an id stay as they are.

    ``removed`` names a column to add with the number of lines cut out, and
    ``length`` one of ``docs`` that holds the text's length in characters.
    """
    lines = stored(_lines(docs, site, min_words), "lines")
    hits = lines.where("doc is not null").join(boilerplate(lines, min_sites, max(min_sites, short_sites)), _LINE).where("doc <> home")
    cut, doc = free_name(docs, "cut"), free_name(docs, "doc")
    hits = hits.groupBy(F.col("doc").alias(doc)).agg(F.collect_set("pos").alias(cut))
    every = F.split(F.col("text"), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col(cut))
    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n"))
    out = docs.join(hits, F.col("doc_id") == F.col(doc), "left").withColumn("text", text)
    if length:
        out = out.withColumn(length, F.when(F.col(cut).isNull(), F.col(length)).otherwise(F.length("text")))
    extra = [F.coalesce(F.size(F.col(cut)), F.lit(0)).alias(removed)] if removed else []
    return out.select(*(F.col(f"`{c}`") for c in docs.columns), *extra)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate, and how many lines it lost."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    return remove_boilerplate(docs, removed="removed_lines").drop("source")
