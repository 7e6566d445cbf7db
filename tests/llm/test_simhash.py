import random

import xxhash
from pyspark.sql import functions as F

from kassa.llm import simhash
from kassa.llm.components import components
from tests.llm.rows import ODD, docs, odd


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Smallest node reachable from each node."""
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_fingerprint(spark):
    for text in ("A b c D e", "one two", "x", "É é Ü ü ö", "a b c " * 40, *ODD[:9]):
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    native = spark.sql("select xxhash64('a b c') as h").first()["h"] % 2**64
    assert simhash.fingerprint("A b\tC") == native


def test_links_connect_what_is_close(spark):
    rng = random.Random(5)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(12):  # clusters and chains around random centres
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                value ^= 1 << bit
    values = sorted(values)
    close = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 2]
    prints = spark.createDataFrame([(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)], "node long, bits long")
    want = groups(close, range(len(values)))
    for crowded in (64, 1):  # 1: every shared key is connected through the values between
        links = [tuple(r) for r in simhash.links(prints, crowded=crowded).collect()]
        assert groups(links, range(len(values))) == want
        assert crowded == 1 or set(map(frozenset, links)) == set(map(frozenset, close))


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    edges = [*chain, (5, 5), (70, 3), (3, 70), (71, 70), (None, 4), (100, 60)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(11, 61)}, 70: 3, 71: 3, 100: 10}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents(spark):
    found = {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(odd(spark)).collect()}
    assert {i: v[0] for i, v in found.items()} == {i: plain_fingerprint(t) for i, t in enumerate(ODD, 1)}
    assert [found[i][1] for i in range(1, 12)] == [1, 1, 1, 1, 5, 5, 7, 8, 9, 10, 10]
    kept = simhash.keep_one(odd(spark))
    assert kept.columns == odd(spark).columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [1, 5, 7, 8, 9, 10]
    dotted = odd(spark).withColumnRenamed("rank", "a.b")
    assert simhash.keep_one(dotted).columns == dotted.columns
    unnamed = docs(spark, ["a b c d", "a b c d"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.keep_one(unnamed).count() == 2
    assert simhash.near_duplicates(docs(spark, [])).count() == 0
