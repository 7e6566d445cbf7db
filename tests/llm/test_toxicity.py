import random
import tracemalloc
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from kassa.llm import toxicity
from tests.llm.rows import docs, odd

INSULTS = ["grumbold", "snarfle", "wogglethorp"]  # made up


def corpus(n, rng, change=lambda w: w):
    usual = ["".join(rng.choice("aeioustnrl") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(n):
        words = rng.choices(usual, k=30)
        if i % 5 == 0:
            words[rng.randrange(30)] = change(rng.choice(INSULTS))
        texts.append(" ".join(words[:15]) + ". " + " ".join(words[15:]) + ".")
        toxic.append(int(i % 5 == 0))
    return texts, toxic


def test_recognises_changed_insults(spark):
    rng = random.Random(2)
    texts, toxic = corpus(500, rng)
    labels = spark.createDataFrame([(i + 1, t) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.fit(docs(spark, texts), labels)
    changes = [str, str.upper, lambda w: w[:4] + "x" + w[4:], " ".join, ".".join]
    for change in changes:
        others, truth = corpus(100, random.Random(9), change)
        scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs(spark, others), model).collect()}
        right = sum((scores[i + 1] >= 0.3) == bool(t) for i, t in enumerate(truth))
        assert right >= 95, (change, right)
    kept = toxicity.drop_toxic(docs(spark, texts), labels)
    assert kept.count() == toxic.count(0) and kept.columns == docs(spark, texts).columns
    odd_scores = [r["score"] for r in toxicity.score(odd(spark), model).collect()]
    assert len(odd_scores) == 11 and all(0 <= s < 0.3 for s in odd_scores)


def triples(word):
    """Every three letters in order with their weight, one by one."""
    word = "^" + word
    at = [(i, j, k) for i, j, k in combinations(range(len(word)), 3) if k - i <= toxicity.REACH]
    norm = sum(toxicity.DECAY ** (2 * (k - i)) for i, _, k in at) ** 0.5
    return [(word[i] + word[j] + word[k], toxicity.DECAY ** (k - i) / norm) for i, j, k in at]


def test_kernel_equals_plain_enumeration():
    words, marks = ["grumbold", "grxumbold", "gg", "a", "snarfle", "banana"], ["grumb", "banana", "snarl", "b"]
    found = toxicity.Landmarks(marks).alike(words)
    for i, word in enumerate(words):
        for j, mark in enumerate(marks):
            plain = sum(v * w for s, v in triples(word) for t, w in triples(mark) if s == t) ** toxicity.POWER
            assert abs(found[i, j] - plain) < 1e-5, (word, mark)


def test_bounded_training_keeps_the_same_sentences(spark):
    texts = [". ".join(f"word{i}x{j} plain" for j in range(30)) for i in range(20)]
    sample = docs(spark, texts).selectExpr("doc_id", "text", "doc_id % 2 as toxic")
    marks = toxicity.Landmarks(["word", "plain"])
    every, _ = toxicity._labelled_sentences(sample, marks, np.eye(2), 1_000)
    some, labels = toxicity._labelled_sentences(sample, marks, np.eye(2), 100)
    again, _ = toxicity._labelled_sentences(sample.repartition(7), marks, np.eye(2), 100)
    assert len(every) == 600 and len(some) == len(labels) == 100
    assert sorted(map(tuple, some)) == sorted(map(tuple, again))


def test_training_sentences_reach_the_driver_in_pieces(spark):
    texts = [f"word{i} plain. " * 4_000 for i in range(40)]
    sample = docs(spark, texts, parts=1).selectExpr("doc_id", "text", "doc_id % 2 as toxic")
    described = toxicity._described_sentences(sample, toxicity.Landmarks(["word", "plain"]), np.eye(2))
    pieces = [r["bytes"] for r in described.groupBy(F.spark_partition_id()).agg(F.sum(F.length("x")).alias("bytes")).collect()]
    assert sum(pieces) == 40 * 4_000 * 2 * 2  # every sentence, two numbers of two bytes each
    assert len(pieces) > 4 and max(pieces) < sum(pieces) / 3


def test_without_toxic_labels(spark):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    for given in (docs(spark, ["some text", "more text"]), docs(spark, [])):
        assert toxicity.drop_toxic(given, labels).count() == given.count()


def test_training_rows_are_chosen_without_copying_them_all():
    most, width = 20_000, 160
    keys = np.random.default_rng(1).permutation(3 * most).astype(np.uint32)
    tracemalloc.start()
    chosen = toxicity._Smallest(most, width)
    for start in range(0, len(keys), 1000):
        part = keys[start : start + 1000]
        chosen.add(np.repeat((part % 1000)[:, None], width, axis=1).astype(np.float16), 1.0, part)
    x, y = chosen.rows()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(x[:, 0], keys[keys < most] % 1000) and len(y) == most
    assert peak < 2.5 * x.nbytes
    assert peak < x.nbytes  # the rows themselves are in a file


def test_landmarks_are_chosen_in_little_memory(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)]
    counts = spark.createDataFrame([(w, 40, 0) for w in words] + [("usual", 0, 900)], "word string, toxic long, clean long")
    tracemalloc.start()
    chosen = toxicity.choose_landmarks(counts, 0.3, telling=60, usual=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(chosen) > 50 and "usual" in chosen
    assert peak < 20_000_000
