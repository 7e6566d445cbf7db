import math
import random

import pytest

from kassa.llm import topk


def plain(rows, asked, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in asked:
        if q in whole:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            out += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("stripes", [1, 5])
def test_same_as_comparing_all(spark, stripes):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 960)]  # ties
    rows += [(960, None), (961, []), (962, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (963, [math.nan] * 6), (964, [math.inf] * 6), (965, [1.0, 2.0]), (970, [3.0, 4.0]), (980, [5000.0] * 6)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4))
    found = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), k=5, stripes=stripes)
    assert sorted(map(tuple, found.collect())) == plain(rows, range(0, 1000, 10), 5)


def test_nothing_to_search(spark):
    vectors = topk.whole_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>"))
    assert topk.top_k(vectors, vectors).count() == 0
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
