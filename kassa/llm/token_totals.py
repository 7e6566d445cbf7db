"""Token totals by source, language and tokenizer, kept up to date by changes.

Counting a corpus again after every update would read all of it. Here each
batch of changes is turned into signed sums: an inserted text adds its tokens,
a deleted one takes them away, and a revised one does both. Since sums add up,
the totals are the sum over all batches.

A batch is written under a name of its own attempt and counts only once its
commit is recorded. If a batch is sent again, or two runs write it at once,
exactly one attempt counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.bpe import SPLIT, parse_ranks

_GROUP = "source string, lang string, tokenizer string"
_DELTAS = f"{_GROUP}, documents long, tokens long, batch string, attempt string"
_COMMITS = "batch string, attempt string"
_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    """One encoding per Python worker and vocabulary."""
    name, lines = ranks.value
    if name not in _encodings:
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=parse_ranks(lines), special_tokens={})
    return _encodings[name]


def signed_sums(changes: DataFrame, ranks: Broadcast, tokenizer: str) -> DataFrame:
    """What a batch of changes adds to the totals.

    ``changes`` has ``sign`` (1 for a text that is now there, -1 for one that is
    gone; a revision is a row of each), ``source``, ``lang`` and ``text``. Null
    texts have no tokens but count as documents; null sources and languages are
    groups of their own; rows without a sign are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            tokens = pa.array((len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(3)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], ["sign", "source", "lang", "tokens"])

    rows = changes.where("sign is not null").select(F.col("sign").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text")))
    counted = rows.mapInArrow(count, "sign long, source string, lang string, tokens long")
    sums = counted.groupBy("source", "lang").agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    return sums.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "documents", "tokens")


class TokenTotals:
    """The totals stored under one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.deltas, self.commits = spark, f"{path}/deltas", f"{path}/commits"
        for table, schema in ((self.deltas, _DELTAS), (self.commits, _COMMITS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(table)

    def _committed(self) -> DataFrame:
        """The one attempt of each batch that counts."""
        return self.spark.read.schema(_COMMITS).parquet(self.commits).groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, sums: DataFrame) -> bool:
        """Add a batch's signed sums; False if the batch was there already."""
        if not self._committed().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        named = sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        named.coalesce(1).write.mode("append").parquet(self.deltas)
        self.spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(self.commits)
        return True

    def read(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` of every
        group that still has documents or tokens."""
        deltas = self.spark.read.schema(_DELTAS).parquet(self.deltas).join(self._committed(), ["batch", "attempt"])
        totals = deltas.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 or tokens <> 0")
