import collections

import numpy as np
import pytest

from kassa.llm import mixing
from tests.llm.rows import docs, odd


def plain_targets(sizes, most=3):
    """Share by weight; fix whoever gets too much, and share again."""
    weights = [1 + i % 3 for i in range(len(sizes))]
    full = {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        left = sum(sizes) - sum(full.values())
        shares = {i: left * weights[i] / sum(weights[j] for j in rest) for i in rest}
        over = {i: most * sizes[i] for i in rest if shares[i] > most * sizes[i] + 1e-9}
        if not over:
            return [(full | shares)[i] for i in range(len(sizes))]
        full |= over


def test_targets(spark):
    rng = np.random.default_rng(4)
    cases = [[60, 60, 60], [100, 100, 10], [0, 0], [5], [0, 9, 0, 4, 1], *(rng.integers(0, 1000, 30).tolist() for _ in range(2))]
    for sizes in cases:
        names = [f"s{i:03}" for i in range(len(sizes) - 1)] + [None]
        rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long").repartition(4)
        found = {r["source"]: r["target"] for r in mixing.targets(rows).collect()}
        assert [found[n] for n in names] == pytest.approx(plain_targets(sizes))


def test_fill_comes_as_near_as_possible():
    rng = np.random.default_rng(3)
    for _ in range(40):
        lengths = np.unique(rng.integers(1, 60, 5))
        counts = rng.integers(1, 4, len(lengths))
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        budget = int(rng.integers(0, max(sums) + 5))
        taken = mixing.fill(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        got = int((taken * lengths).sum())
        assert got == max(s for s in sums if s <= budget)
    many = mixing.fill(np.arange(1, 500), np.full(499, 1000), 12_345_678)
    assert int((many * np.arange(1, 500)).sum()) == 12_345_678


def test_fill_with_few_very_long_texts():
    def words(lengths, budget):
        return int((mixing.fill(np.array(lengths), np.ones(len(lengths), int), budget) * lengths).sum())

    assert words([80_000, 81_000, 82_000], 90_000) == 82_000
    assert words([100_000, 100_001, 100_002, 150_000], 300_003) == 300_003
    assert words([4_431_301, 4_099_006, 3_785_173, 1_825_943], 9_953_120) == 9_710_122
    assert words([8_000_000, 9_000_000, 30_000_000], 10_000_000) == 9_000_000


def test_fill_gives_short_texts_of_a_rare_length_a_chance():
    for lengths in (np.arange(100, 460), np.arange(100, 2000)):
        budget = int(lengths.sum()) // 2
        runs = [mixing.fill(lengths, np.ones(len(lengths), int), budget, seed=seed) for seed in range(20)]
        assert all(int((taken * lengths).sum()) == budget for taken in runs)
        short = np.mean(runs, axis=0)[: len(lengths) // 3]
        assert 0.3 < short.mean() < 0.7 and (short > 0).mean() > 0.95


def test_mix(spark):
    texts = ["w " * (i % 17 + 1) for i in range(300)]
    sources = [("a", "b", "b", None)[i % 4] for i in range(300)]
    given = docs(spark, texts, sources)
    rows = mixing.mix(given).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1, 301))
    taken = collections.Counter()
    for r in rows:
        assert r["size"] == len(texts[r["doc_id"] - 1].split()) and 0 <= r["times"] <= 3
        taken[r["source"]] += r["size"] * r["times"]
    for r in rows:
        assert abs(taken[r["source"]] - r["target"]) <= 1
    again = mixing.mix(given.repartition(7)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)
    mixed = collections.Counter(r["doc_id"] for r in mixing.mixed_documents(given).collect())
    assert mixed == {r["doc_id"]: r["times"] for r in rows if r["times"]}


def test_odd_documents(spark):
    assert mixing.mix(odd(spark)).count() == 11
    assert mixing.mixed_documents(odd(spark)).columns == odd(spark).columns
    assert mixing.mix(docs(spark, [])).count() == 0
    assert {r["times"] for r in mixing.mix(docs(spark, [None, ""])).collect()} == {0}


def test_repeated_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "d e f", "x"), (None, "g", "y"), (None, "g", "y"), (2, "other", "y")]
    given = spark.createDataFrame(rows, "doc_id long, text string, source string")
    times = collections.Counter()
    for r in mixing.mix(given).collect():
        times[r["doc_id"], r["source"], r["size"]] += r["times"]
    mixed = collections.Counter((r["doc_id"], r["source"], len(r["text"].split())) for r in mixing.mixed_documents(given).collect())
    assert mixed == +times and sum(mixed.values()) > 0
    words = {s: sum(n * size for (_, source, size), n in mixed.items() if source == s) for s in "xy"}
    assert words == {"x": 3, "y": 8}  # of targets 4 and 8
