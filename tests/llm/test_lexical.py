import math
import random
import re
from collections import Counter

import pytest

from kassa.llm import lexical
from tests.llm.rows import ODD, docs, odd

ITEMS = "item_id long, text string"


def words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found]


def plain(texts, items, k=10):
    """Every document scored for every item, one by one."""
    counted = [(i, Counter(words(t))) for i, t in texts if i is not None]
    sizes = {i: c.total() for i, c in enumerate(c for _, c in counted)}
    n_docs, n_words = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for row, (doc, tf) in enumerate(counted):
            score = 0
            for t in set(words(text)) & set(tf):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                m = 10 + 90 * sizes[row] * n_docs // n_words
                score += w * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [1, lexical.BLOCK_TERMS])
def test_same_as_scoring_all(spark, block_terms):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)] + ["Émile", "émile", "日本", "A1"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(300)]
    texts += [texts[5]] * 40 + ["w1 w2"] * 30 + ["w2, W1!"] * 30  # ties beyond the tenth place
    items = [(i, " ".join(rng.choices(vocabulary, k=6))) for i in range(8)] + [(90, "w1 w1 W2"), (91, None), (92, "?!"), (93, "nowhere")]
    found = lexical.best_documents(docs(spark, texts), spark.createDataFrame(items, ITEMS), block_terms=block_terms)
    assert sorted(map(tuple, found.collect())) == plain(list(enumerate(texts, 1)), items)


def test_odd_rows(spark):
    items = [(1, "word5 and7"), (2, "ONE"), (3, "zwölf inst c"), (4, "")]
    found = lexical.best_documents(odd(spark), spark.createDataFrame(items, ITEMS), k=3)
    assert sorted(map(tuple, found.collect())) == plain(list(enumerate(ODD, 1)), items, 3)


def test_repeated_rows_and_items(spark):
    rows = [(7, "red fox"), (7, "red fox"), (None, "red fox"), (8, "blue fox"), (9, "grey wolf")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "blue"), (1, "red"), (None, "wolf")], ITEMS)
    found = sorted(map(str, map(tuple, lexical.best_documents(table, items).collect())))
    assert found == sorted(map(str, plain(rows, [(1, "red blue")]) + plain(rows, [(None, "wolf")])))


def test_nothing_to_search(spark):
    some, items = docs(spark, ["a b"]), spark.createDataFrame([(1, "a")], ITEMS)
    assert lexical.best_documents(some.limit(0), items).count() == 0
    assert lexical.best_documents(some, items.limit(0)).count() == 0
    assert lexical.best_documents(docs(spark, [None, "!"]), items).count() == 0
