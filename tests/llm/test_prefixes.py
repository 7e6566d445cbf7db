import hashlib
import random

import pytest

from kassa.llm import prefixes

ROWS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain(rows):
    """Every node from all conversations that start with it."""
    convs = [(i, tuple((r or "", t or "") for r, t in turns or ())) for i, turns in rows if i is not None]
    members = {}
    for i, turns in convs:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        kids = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(o) > len(other) and o[: len(other)] == other for o in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(map(str, sorted(i for i, turns in convs if turns == node)))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(kids), len(leaves), saved, hashlib.sha256(ends.encode()).digest()))
    return sorted(out, key=str)


def found(spark, rows, **how):
    return sorted((tuple(r[:7]) + (bytes(r[7]),) for r in prefixes.prefix_trie(spark.createDataFrame(rows, ROWS).repartition(3), **how).collect()), key=str)


@pytest.mark.parametrize("list_bytes", [12, prefixes.LIST_BYTES])
@pytest.mark.parametrize("shards", [1, 40])
def test_same_as_grouping_by_every_prefix(spark, shards, list_bytes):
    rng = random.Random(3)
    openings = [[("user", "hello"), ("assistant", "hi")], [("user", "hello"), ("assistant", "hi"), ("user", "ü🙂")], [("system", "be brief")]]
    rows = [(i, rng.choice(openings) + [(rng.choice("ua"), rng.choice("xyz") * 3) for _ in range(rng.randint(0, 4))]) for i in range(-20, 200)]
    rows += [(i, openings[1]) for i in range(1000, 1100)]  # one conversation held by a third
    conf = {"spark.sql.shuffle.partitions": str(shards), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        assert found(spark, rows, list_bytes=list_bytes) == plain(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_odd_rows(spark):
    long = "ab" * 500_000
    rows = [(1, None), (2, []), (3, [(None, None)]), (3, [("", "")]), (4, [("a", "b")]), (5, [("", "ab")]), (None, [("a", "b")]), (6, [("user", long)] * 3), (7, [("user", long)] * 2)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, []) == []
    assert len(found(spark, [(9, None)])) == 1
