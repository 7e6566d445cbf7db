import itertools
import zlib

import numpy as np

from kassa.llm import sharding
from tests.llm.rows import docs, odd


def test_curve_visits_neighbours():
    """Every cell once, and each step goes to a cell next door."""
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dims)))
        index = sharding.hilbert_index(cells, bits)
        assert sorted(index.tolist()) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def check_places(found, rows, shards):
    by_shard = {}
    for r in found.collect():
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(by_shard.get(s, [])) for s in range(shards)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_shards(spark, scratch):
    texts = ["word " * (i % 40) for i in range(203)]
    given = docs(spark, texts, [f"s{i % 5}" if i % 3 else "hot" for i in range(203)], ["en", "de", None] * 67 + ["en", "fr"])
    found = sharding.write_shards(given, f"{scratch}/shards", shards=8)
    check_places(found, 203, 8)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(texts, 1))
    # Of 8 shards times 6 sources, fewer than half meet, so a filter on the
    # source, the language or the length skips most files.
    assert found.select("shard", "source").distinct().count() < 24


def test_few_and_odd_documents(spark, scratch):
    check_places(sharding.write_shards(odd(spark), f"{scratch}/odd", shards=3), 11, 3)
    check_places(sharding.write_shards(docs(spark, ["a", "b"]), f"{scratch}/two", shards=8), 2, 8)
    assert sharding.write_shards(docs(spark, []), f"{scratch}/none").count() == 0


def test_repeated_rows_are_dealt_out(spark, scratch):
    same = docs(spark, ["x"] * 16).selectExpr("1L as doc_id", "text", "lang", "source")
    check_places(sharding.write_shards(same, f"{scratch}/same", shards=8), 16, 8)
    unnamed = same.selectExpr("cast(null as long) as doc_id", "text", "lang", "source").union(same)
    check_places(sharding.write_shards(unnamed, f"{scratch}/unnamed", shards=5), 32, 5)


def test_columns_stay(spark, scratch):
    extra = ("value", "rank", "place", "curve", "copy", "bytes", "a.b", "cell_0")
    given = docs(spark, ["a", "b", None]).selectExpr("*", *(f"doc_id * 10 as `{c}`" for c in extra))
    found = sharding.write_shards(given, f"{scratch}/named", shards=2)
    assert found.columns == [*given.columns, "shard", "slot"]
    assert all(r[c] == r["doc_id"] * 10 for r in found.collect() for c in extra)


def test_long_texts_get_more_tasks(spark, scratch):
    given = docs(spark, ["x" * 5000] * 40)
    found = sharding.write_shards(given, f"{scratch}/long", shards=2, task_bytes=20_000)
    check_places(found, 40, 2)
    assert len(found.inputFiles()) >= 8


def test_size_and_checksum(spark, scratch):
    texts = [None, "", "ü", "long " * 500]
    docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.document_shards(spark, scratch).collect()}
    assert found == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts, 1)}
