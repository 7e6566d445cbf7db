"""Exact search for the vectors with the highest inner products.

Vectors are scaled to whole numbers and packed into segments: forward indexes
cut into blocks of similar vectors, with the highest and lowest value of every
component (term) in each block. For a query, a block's values give an upper
bound for all scores in it. Blocks are visited in order of these bounds, and
the search of a segment ends when the next bound lies below the k-th best
score so far. No vector that belongs in the answer is ever skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 128
SEGMENT = 32 * BLOCK
QUERIES = 256
_EXACT = 2.0**53  # whole numbers below this are exact in a double


def whole_vectors(vectors: DataFrame, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``terms``: every component times ``scale``, rounded down.
    Vectors that are null or empty, hold a null or non-finite component, or
    have no id take no part."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("terms"))


def _packed(vectors: DataFrame, most: int) -> DataFrame:
    """Rows of up to ``most`` vectors of one length: their ids and terms.
    Similar vectors, by their strongest term, lie next to each other."""

    def pack(ids: list[np.ndarray], terms: list[np.ndarray], dims: int) -> pa.RecordBatch:
        i, t = np.concatenate(ids), np.concatenate(terms)
        strongest = np.abs(t).argmax(axis=1)
        order = np.lexsort((i, -t[np.arange(len(t)), strongest], strongest))
        t = t[order]
        small = np.abs(t).max() < 2**15
        packed = t.astype("<i2" if small else "<i8").tobytes()
        return pa.RecordBatch.from_pydict({"dims": pa.array([dims], pa.int32()), "small": [small], "ids": [i[order].astype("<i8").tobytes()], "terms": [packed]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}
        for batch in batches:
            ids, terms = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            lengths = np.diff(terms.offsets.to_numpy())
            flat = terms.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                for at in range(0, len(rows), most):
                    some = rows[at : at + most]
                    held = waiting.setdefault(dims, ([], []))
                    if sum(map(len, held[0])) + len(some) > most:
                        yield pack(*held, dims)
                        held = waiting[dims] = ([], [])
                    held[0].append(ids[some])
                    held[1].append(flat[starts[some][:, None] + np.arange(dims)])
        for dims, held in waiting.items():
            yield pack(*held, dims)

    return vectors.select("vec_id", "terms").mapInArrow(run, "dims int, small boolean, ids binary, terms binary")


def _unpack(dims: int, small: bool, ids: bytes, terms: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(terms, "<i2" if small else "<i8").reshape(-1, dims)


def search_segment(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, terms: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its position, and the ids and scores of its best
    vectors in the segment. ``floor`` holds a score per query that k other
    vectors are known to reach; it is raised as better ones are found."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(terms).max(initial=0)) * queries.shape[1]
    kind = np.float64 if most < _EXACT else object  # object: Python's unbounded numbers
    queries, terms = queries.astype(kind), terms.astype(kind)
    starts = np.arange(0, len(terms), BLOCK)
    high, low = np.maximum.reduceat(terms, starts, axis=0), np.minimum.reduceat(terms, starts, axis=0)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for q in range(len(queries)):
        best_ids, best = np.empty(0, np.int64), np.empty(0, kind)
        for block in np.argsort(-bounds[q], kind="stable"):
            if bounds[q, block] < floor[q]:
                break
            at = slice(starts[block], starts[block] + BLOCK)
            scores = terms[at] @ queries[q]
            good = (scores >= floor[q]) & (ids[at] != query_ids[q])
            if good.any():
                best_ids, best = np.concatenate([best_ids, ids[at][good]]), np.concatenate([best, scores[good]])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    floor[q] = max(floor[q], best[-1])
        yield q, best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, stripes: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, all
    if there are fewer: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs come from ``whole_vectors``. A query is compared with vectors
    of its own length, but not with the vector that has its own id. Ties go to
    the smaller id. Segments are dealt out over ``stripes`` keys, and the
    packed queries are sent to each.
    """
    segments = _packed(vectors, SEGMENT).withColumn("stripe", (F.monotonically_increasing_id() % stripes + F.spark_partition_id()) % stripes)
    asked = _packed(queries, QUERIES).select(
        "dims",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))).alias("stripe"),
        F.struct("small", "ids", "terms").alias("asked"),
    )
    pairs = segments.join(asked, ["dims", "stripe"]).select("dims", "small", "ids", "terms", "asked.*")
    pairs = pairs.toDF("dims", "small", "ids", "terms", "q_small", "q_ids", "q_terms")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in range(len(batch)):
                dims, small, ids, terms, q_small, q_ids, q_terms = (c[row].as_py() for c in batch.columns)
                if len(floors) > 1000:
                    floors.clear()
                query_ids, asked_terms = _unpack(dims, q_small, q_ids, q_terms)
                floor = floors.setdefault(q_ids, np.full(len(query_ids), -np.inf))
                found = list(search_segment(query_ids, asked_terms, *_unpack(dims, small, ids, terms), k, floor))
                counts = [len(f[1]) for f in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": pa.array(np.repeat(query_ids[[f[0] for f in found]], counts), pa.int64()),
                        "vec_id": pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                        "score": pa.array([int(s) for f in found for s in f[2]], pa.int64()),
                    }
                )

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
