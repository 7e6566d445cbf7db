"""The prefix trie of conversations: which openings are shared, and by how many.

A node is a sequence of turns that at least one conversation starts with. What
the conversations of a node have in common needs to be computed (or kept in a
cache) only once, so the trie shows where shared prompts pay off.

Conversations are sorted by their turns and cut into shards. Each shard builds
the nodes that lie in it alone. The others form the skeleton: they start the
splitters, the conversations at the cuts. All tasks know the skeleton, as the
number of turns that the shards on both sides of each cut share, and give
partial sums for its nodes, which are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.tables import stored

TURN = 16  # bytes that stand for a turn in a path
LIST_BYTES = 1 << 20  # longest list of ids handed on in one piece
_BATCH = 10_000

_PARTS = {
    "node": pa.binary(),  # set for nodes of the skeleton
    "parent": pa.binary(),  # set if the parent belongs to the skeleton
    "parent_conv_id": pa.int64(),
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved": pa.int64(),
    "shard": pa.int64(),
    "piece": pa.int64(),
    "ends": pa.binary(),  # ids that end here, or the digest of all of them
}
_PARTS_SQL = (
    "node binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long,"
    " n_children long, n_leaves long, saved long, shard long, piece long, ends binary"
)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (16 bytes of SHA-256 per turn) and ``lengths`` (the
    texts' lengths in characters). A role is told apart from the text by its
    length. Paths sort like the conversations they stand for."""
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))

    def text(turn: Column, field: str = "text") -> Column:
        return F.coalesce(turn[field], F.lit(""))

    def key(turn: Column) -> Column:
        role = text(turn, "role")
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text(turn)), 256), 1, 2 * TURN)

    return conversations.select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(turns, key), "")).alias("path"),
        F.transform(turns, lambda t: F.length(text(t))).alias("lengths"),
    )


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths have in common at their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """An open node of a shard: the start of the conversation read last."""

    __slots__ = ("ends", "first", "kids", "leaves", "length", "listed", "n", "own", "parent_of", "piece", "saved", "seen", "skeleton", "waiting")

    def __init__(self, length: int, own: bool):
        self.length, self.own, self.skeleton = length, own, not own
        self.n = self.kids = self.leaves = self.saved = self.listed = self.piece = 0
        self.first: int | None = None
        self.parent_of = False
        self.ends: list[str] = []
        self.waiting: list[dict[str, Any]] = []


def shard_nodes(rows: Iterator[tuple[int, bytes, list[int]]], shard: int, before: int, after: int, list_bytes: int = LIST_BYTES) -> Iterator[dict[str, Any]]:
    """The nodes of one sorted shard, and partial sums for those of the skeleton.

    The shard before shares the first ``before`` turns of its last conversation
    with the first one here, the shard after shares ``after`` turns with the
    last one (-1: there is no such shard). Of the shards that a node spans, the
    first counts it as a child and the last one says whether it is a leaf, so
    all sums can simply be added up. The root is always in the skeleton.
    """
    path = b""
    open_nodes = [_Node(0, before < 0)]
    open_nodes[0].skeleton = True

    def name(depth: int) -> bytes:
        return hashlib.sha256(path[: depth * TURN]).digest()[:TURN]

    def part(of: _Node, depth: int, **more: Any) -> dict[str, Any]:
        return dict.fromkeys(_PARTS) | {"depth": depth, "shard": shard, "piece": of.piece, "ends": ",".join(of.ends).encode()} | more

    def close(depth: int, goes_on: bool) -> Iterator[dict[str, Any]]:
        node = open_nodes.pop()
        node.skeleton |= goes_on
        node.leaves += not goes_on and not node.parent_of
        node.saved += (node.n - node.own) * node.length
        above = open_nodes[-1] if open_nodes else None
        row = part(node, depth, conv_id=node.first, n_convs=node.n, n_children=node.kids, n_leaves=node.leaves, saved=node.saved)
        if node.skeleton:
            row["node"] = name(depth)
            yield from (kid | {"parent": row["node"]} for kid in node.waiting)
        else:
            row["ends"] = hashlib.sha256(row["ends"]).digest()
            yield from (kid | {"parent_conv_id": node.first} for kid in node.waiting)
        if above:
            above.n += node.n
            above.leaves += node.leaves
            above.saved += node.saved
            above.first = node.first if above.first is None else min(above.first, node.first)
            if above.skeleton:
                yield row | {"parent": name(depth - 1)}
            else:
                above.waiting.append(row)
        else:
            yield row

    for at, (conv_id, next_path, lengths) in enumerate(rows):
        common = shared_turns(path, next_path)
        while len(open_nodes) > common + 1:
            yield from close(len(open_nodes) - 1, False)
        path = next_path
        for depth in range(common + 1, len(path) // TURN + 1):
            own = at > 0 or depth > before
            open_nodes[-1].parent_of = True
            open_nodes[-1].kids += own
            open_nodes.append(_Node(lengths[depth - 1], own))
        node = open_nodes[-1]
        node.n += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.ends.append(str(conv_id))
        node.listed += len(node.ends[-1]) + 1
        if node.listed > list_bytes:  # too many for one row: handed on in pieces, like a node of the skeleton
            for upper in open_nodes:
                upper.skeleton = True
            depth = len(open_nodes) - 1
            yield part(node, depth, node=name(depth), parent=name(depth - 1) if depth else None, n_convs=0, n_children=0, n_leaves=0, saved=0)
            node.ends, node.listed, node.piece = [], 0, node.piece + 1
    while open_nodes:
        yield from close(len(open_nodes) - 1, len(open_nodes) - 1 <= after)


def _batches(rows: Iterator[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["ends"])
        if len(held) == _BATCH or size > 16 * LIST_BYTES:
            yield pa.RecordBatch.from_pylist(held, pa.schema(_PARTS))
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, pa.schema(_PARTS))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _grouped(rows: Iterator[tuple]) -> Iterator[tuple[Any, Iterator[tuple]]]:
    """Rows with equal first values in a row, without that value."""
    for key, group in groupby(rows, lambda row: row[0]):
        yield key, (row[1:] for row in group)


def prefix_trie(conversations: DataFrame, list_bytes: int = LIST_BYTES) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id`` and
    ``turns``, an array of role and text).

    A node at ``depth`` d is a distinct sequence of first d turns; the root has
    none. It consists of the first d turns of conversation ``conv_id``, the
    smallest id among the ``n_convs`` that start with it. Also returned:
    ``parent_conv_id`` (the parent's ``conv_id``), ``n_children``, ``n_leaves``
    (childless nodes from here down), ``saved`` (characters that needn't be
    processed again from here down if each node is processed once) and ``ends``:
    the SHA-256 digest of the ids of the conversations that end here, ascending
    and joined by commas.

    Lists of ids longer than ``list_bytes`` pass from task to task in pieces.

    Null roles and texts are empty, null ``turns`` are no turns. Rows without
    an id take no part; a repeated id counts as often as it occurs. Without
    conversations there is no root.
    """
    paths = conversation_paths(conversations.where("conv_id is not null"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = stored(ordered.withColumn("shard", F.spark_partition_id()), "sorted-conversations")

    common = F.pandas_udf(lambda a, b: pd.Series([shared_turns(x, y) for x, y in zip(a, b)], dtype="int32"), "int")
    ends = ordered.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    cuts = ends.withColumn("last", F.lag("high").over(Window.orderBy("shard")))  # one row per shard
    turns = {row["shard"]: row["common"] for row in cuts.select("shard", common("last", "low").alias("common")).collect()}
    following = dict(zip(sorted(turns), sorted(turns)[1:]))
    skeleton = {shard: (before, turns.get(following.get(shard), -1)) for shard, before in turns.items()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _grouped(_rows(batches)):
            yield from _batches(shard_nodes(rows, shard, *skeleton[shard], list_bytes))

    dealt = ordered.repartition(max(1, len(skeleton)), "shard").sortWithinPartitions("shard", "path", "conv_id")
    parts = stored(dealt.select("shard", "conv_id", "path", "lengths").mapInArrow(build, _PARTS_SQL), "trie-parts")

    sums = ["n_convs", "n_children", "n_leaves", "saved"]
    joined = parts.where("node is not null")
    totals = joined.groupBy("node").agg(F.first("parent", True).alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in sums))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, rows in _grouped(_rows(batches)):
            ids, comma = hashlib.sha256(), b""
            for *_, piece in rows:
                ids.update(comma + piece)
                comma = b","
            yield pa.RecordBatch.from_pydict({"node": [node], "ends": [ids.digest()]})

    listed = joined.where(F.length("ends") > 0).select("node", "shard", "piece", "ends")
    lists = listed.repartition("node").sortWithinPartitions("node", "shard", "piece").mapInArrow(digests, "node binary, ends binary")
    nobody = F.lit(hashlib.sha256().digest())
    spanning = stored(totals.join(lists, "node", "left").withColumn("ends", F.coalesce("ends", nobody)), "skeleton-nodes")

    found = ["conv_id", "depth", "parent_conv_id", *sums, "ends"]
    inside = parts.where("node is null")
    below = inside.where("parent is not null").drop("parent_conv_id").select("parent", "conv_id", "depth", *sums, "ends")
    below = below.union(spanning.select(below.columns))
    parents = spanning.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inside.where("parent is null").select(found).union(below.join(parents, "parent", "left").select(found))
