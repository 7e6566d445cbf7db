"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the letter triples they share, in order but
not necessarily side by side; every skipped letter lowers a triple's weight.
So an insult is still recognised with letters inserted, left out, or another
ending. Words with letters set apart (``i d i o t``, ``i.d.i.o.t``) are put
together first. Two sentences are compared by the squared kernel, summed over
their pairs of words: the square keeps many faint likenesses from outweighing one
clear match.

The machine is trained on labelled sentences; a sentence has the label of its
document. The kernel is approximated by the Nystroem method: each sentence is
described by its kernel values with landmarks. These are pieces of words that
stand in toxic documents more often than in others, so that stems of insults
are among them, and the commonest words of clean documents. A document's
score follows from its three worst sentences, from how many more come near
them, and from its length.
"""

from __future__ import annotations

import re
import tempfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import documents, stored

REJECTED = 0.3  # documents from this score on count as toxic
DECAY = 0.6  # weight of a triple per letter it stretches over
REACH = 6  # farthest distance between a triple's first and last letter
LONGEST = 16  # longer words are scored in overlapping stretches of this length
STRETCH = 40  # longer sentences are scored in stretches of this many words
POWER = 2  # the kernel of two words is raised to this power
BIAS = -1.0  # score of a sentence whose words are like no landmark: clean
PIECE = 500_000  # letters of text whose sentences reach the driver at once in training
_CODES = 64  # letter classes: the start of a word, a to z, and 37 for all others

_LETTERS = 27 + np.arange(0x10000) % 37
_LETTERS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_APART = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
_MARKS = dict.fromkeys(map(ord, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_SENTENCE_END = re.compile(r"[.!?]\s+|\n")


def sentences(text: str) -> list[set[str]]:
    """The distinct words of every sentence, in lower case and without
    punctuation. Sentences are cut to ``STRETCH`` words and words to
    ``LONGEST`` letters; sentences without words are left out."""
    found = []
    text = _SENTENCE_END.sub("\n", text.lower()).translate(_MARKS)
    for sentence in _APART.sub(lambda m: m[0].replace(" ", ""), text).split("\n"):
        words = sentence.split()
        for start in range(0, len(words), STRETCH):
            part = set(words[start : start + STRETCH])
            for word in [w for w in part if len(w) > LONGEST]:
                part.remove(word)
                part.update(word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2))
            found.append(part)
    return found


def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and weights of a word's triples; position 0 is its start."""
    places = [(i, j, k) for i in range(length + 1) for k in range(i + 2, min(i + REACH, length) + 1) for j in range(i + 1, k)]
    at = np.array(places, dtype=int).reshape(-1, 3)
    weights = DECAY ** (at[:, 2] - at[:, 0]).astype(np.float32)
    return at, weights / max(np.sqrt((weights**2).sum()), 1e-9)


_TRIPLES = [_triples(length) for length in range(LONGEST + 1)]


def _by_length(found: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per word length: where the words are in the list, their triples' codes
    (words by triples), and the triples' weights."""
    lengths = np.fromiter(map(len, found), int, len(found))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.array([found[i] for i in at], f"<U{length}").view(np.uint32).reshape(len(at), length)
        codes = np.zeros((len(at), length + 1), np.int32)
        codes[:, 1:] = _LETTERS[letters & 0xFFFF]
        places, weights = _TRIPLES[length]
        i, j, k = places.T
        yield at, (codes[:, i] * _CODES + codes[:, j]) * _CODES + codes[:, k], weights


def _svm(x: np.ndarray, y: np.ndarray, steps: int = 60, rows: int = 4096) -> np.ndarray:
    """Linear support vector machine (squared hinge loss) by Newton's method
    with step halving. The bias is fixed at ``BIAS``. Sums run over ``rows``
    rows at a time, so ``x`` is never copied as a whole."""
    parts = [slice(start, start + rows) for start in range(0, len(x), rows)]

    def slack(w: np.ndarray) -> np.ndarray:
        return 1 - y * (np.concatenate([x[part].astype(float) @ w for part in parts]) + BIAS)

    def loss(w: np.ndarray) -> float:
        return float(w @ w + (np.maximum(0, slack(w)) ** 2).sum())

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(steps):
        inside = slack(w) > 0
        left, right = np.eye(len(w)), np.zeros(len(w))
        for part in parts:
            xi = x[part][inside[part]].astype(float)
            left += xi.T @ xi
            right += xi.T @ (y[part][inside[part]] - BIAS)
        step = np.linalg.solve(left, right) - w
        size = 1.0
        while (after := loss(w + size * step)) > now and size > 1e-4:
            size /= 2
        if now - after < 1e-6 * now:
            break
        w, now = w + size * step, after
    return w


class Landmarks:
    """Strings that words are compared with. For each letter triple it keeps
    the landmarks that hold it, and the triple's weight in them."""

    def __init__(self, strings: Sequence[str]):
        self.count = len(strings)
        owners, codes, weights = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        for at, found, share in _by_length(list(strings)):
            owners.append(np.repeat(at, found.shape[1]))
            codes.append(found.ravel())
            weights.append(np.tile(share, len(at)))
        code = np.concatenate(codes)
        order = np.argsort(code, kind="stable")
        self._owner, self._weight = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self._size = np.bincount(code, minlength=_CODES**3).astype(np.int32)
        self._start = (np.cumsum(self._size) - self._size).astype(np.int32)

    def alike(self, words: Sequence[str]) -> np.ndarray:
        """The squared kernel of each word (rows) with each landmark (columns)."""
        out = np.zeros((len(words), self.count))
        for at, codes, share in _by_length(list(words)):
            sizes = self._size[codes]
            word, triple = np.nonzero(sizes)
            sizes, first = sizes[word, triple], self._start[codes[word, triple]]
            entry = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            cell = np.repeat(word * self.count, sizes) + self._owner[entry]
            weight = np.repeat(share[triple], sizes) * self._weight[entry]
            out[at] = np.bincount(cell, weight, len(at) * self.count).reshape(len(at), self.count)
        return out**POWER


@dataclass(frozen=True)
class Machine:
    """Landmarks with their weights."""

    landmarks: Landmarks
    weights: np.ndarray


class _Sums:
    """Adds up what ``landmarks`` and a matrix say about a sentence's words.
    Words are remembered, up to ``most`` of them."""

    def __init__(self, landmarks: Landmarks, matrix: np.ndarray, most: int):
        self._landmarks, self._matrix, self._most = landmarks, matrix, most
        self._place: dict[str, int] = {}
        self._values = np.zeros((1_000, matrix.shape[1]), np.float32)

    def __call__(self, found: list[set[str]], rows: int = 4_000) -> np.ndarray:
        """One row per sentence; no sentence may be empty."""
        if not found:
            return np.zeros((0, self._matrix.shape[1]), np.float32)
        if len(self._place) > self._most:
            self._place = {}
        new = list({w for sentence in found for w in sentence if w not in self._place})
        if new:
            first, end = len(self._place), len(self._place) + len(new)
            if end > len(self._values):
                self._values = np.concatenate([self._values[:first], np.zeros((2 * end - first, self._values.shape[1]), np.float32)])
            for i in range(0, len(new), rows):
                part = new[i : i + rows]
                self._values[first + i : first + i + len(part)] = self._landmarks.alike(part) @ self._matrix
            self._place.update(zip(new, range(first, end)))
        at = np.fromiter((self._place[w] for sentence in found for w in sentence), int)
        lengths = np.fromiter(map(len, found), int, len(found))
        return np.add.reduceat(self._values[at], np.cumsum(lengths) - lengths)


def _summary(scores: np.ndarray) -> list[float]:
    """What a document's score depends on, from the scores of its sentences."""
    worst = np.sort(np.concatenate([scores, [-1.5] * 3]))[-3:].clip(-3, 3)
    return [*worst.tolist(), float(np.maximum(0, scores + 1).mean()), float(np.log1p(len(scores))), 1.0]


def fit_curve(facts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression from documents' summaries to their labels."""
    w = np.zeros(facts.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(facts @ w, -30, 30)))
        step = np.linalg.solve(facts.T @ ((p * (1 - p))[:, None] * facts) + 0.01 * np.eye(len(w)), facts.T @ (toxic - p) - 0.01 * w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


def _summaries(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``facts``, the summary of each text's sentence scores;
    null where a text has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        sums = _Sums(machine.landmarks, machine.weights[:, None], 100_000)
        for batch in batches:
            facts: list[list[float] | None] = []
            for start in range(0, len(batch), 128):
                found = [sentences(text.as_py() or "") for text in batch.column(1)[start : start + 128]]
                every = [sentence for document in found for sentence in document]
                # In parts, so that the words of very long texts fit the memory.
                scores = [sums(every[i : i + 10_000])[:, 0] + BIAS for i in range(0, max(len(every), 1), 10_000)]
                ends = np.cumsum([len(document) for document in found])
                facts += [_summary(part) if len(part) else None for part in np.split(np.concatenate(scores), ends[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(facts, pa.list_(pa.float64()))], ["doc_id", "facts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, facts array<double>")


def _word_counts(sample: DataFrame) -> DataFrame:
    """``word`` with the number of toxic and of clean documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                found = list({w for sentence in sentences(text.as_py() or "") for w in sentence})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic.as_py()] * len(found), pa.int32())], ["word", "toxic"])

    held = sample.select(F.col("text").cast("string"), F.col("toxic").cast("int")).mapInArrow(run, "word string, toxic int")
    return held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


_PIECES = """explode(array_distinct(flatten(transform(sequence(4, 8), n ->
    if(length(word) < n, array(word), transform(sequence(1, length(word) - n + 1), i -> substring(word, i, n)))))))"""


def choose_landmarks(counts: DataFrame, base: float, telling: int = 80, usual: int = 80) -> list[str]:
    """Up to ``telling`` pieces of words that prefer toxic documents, no two of
    them much alike, and the ``usual`` commonest words of clean documents.
    ``base`` is the share of toxic documents."""
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Log-likelihood ratio of the piece's own share of toxic documents against the usual one.
    evidence = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    pieces = (
        counts.where("toxic + clean > 0")
        .select(F.expr(_PIECES).alias("piece"), "toxic", "clean")
        .groupBy("piece")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (share > base))
        .select("piece", evidence.alias("evidence"))
        .where("evidence > 6")
    )
    chosen: list[str] = []
    others = Landmarks(chosen)
    for row in pieces.orderBy(F.desc("evidence"), "piece").limit(50 * telling).toLocalIterator():
        if not (others.alike([row["piece"]]) > 0.5**POWER).any():
            chosen.append(row["piece"])
            others = Landmarks(chosen)
            if len(chosen) == telling:
                break
    common = counts.where("clean > 0").orderBy(F.desc("clean"), "word").limit(usual + telling).collect()
    return chosen + [r["word"] for r in common if r["word"] not in chosen][:usual]


def _described_sentences(sample: DataFrame, landmarks: Landmarks, whiten: np.ndarray) -> DataFrame:
    """Descriptions (``x``), hashes (``keys``) and label of each document's
    sentences. The texts are dealt to small partitions first: a description is
    several times as long as its sentence, and the driver takes in a partition
    at a time."""
    shared = sample.sparkSession.sparkContext.broadcast((landmarks, whiten))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums(*shared.value, 50_000)
        for batch in batches:
            for doc_id, text, toxic in zip(*batch.columns):
                found = sentences(text.as_py() or "")
                for start in range(0, len(found), 1_000):
                    x = sums(found[start : start + 1_000]).astype(np.float16)
                    keys = np.array([zlib.crc32(b"%d %d" % (doc_id.as_py(), start + i)) for i in range(len(x))], np.uint32)
                    yield pa.RecordBatch.from_pylist([{"x": x.tobytes(), "keys": keys.tobytes(), "toxic": toxic.as_py()}])

    rows = sample.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("toxic").cast("long"))
    letters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = rows.repartition(1 + letters // PIECE).sortWithinPartitions("doc_id")
    return dealt.mapInArrow(run, "x binary, keys binary, toxic long")


def _labelled_sentences(sample: DataFrame, landmarks: Landmarks, whiten: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Description and label (1 or -1) of the labelled sentences; of more than
    ``most``, those with the smallest hash of document and position."""
    chosen = _Smallest(most, whiten.shape[1])
    for row in _described_sentences(sample, landmarks, whiten).toLocalIterator():
        x = np.frombuffer(row["x"], np.float16).reshape(-1, whiten.shape[1])
        chosen.add(x, 1.0 if row["toxic"] else -1.0, np.frombuffer(row["keys"], np.uint32))
    return chosen.rows()


class _Smallest:
    """Of all rows added, up to 10,000 at a time, those with the ``most`` smallest
    keys. They stay in a temporary file mapped into memory, which the system may
    write out, and are never copied as a whole."""

    def __init__(self, most: int, width: int) -> None:
        room = int(1.2 * most) + 10_000
        self._most, self._size = most, 0
        with tempfile.TemporaryFile() as file:  # the mapping keeps it until it is no longer used
            self._x = np.asarray(np.memmap(file, np.float16, "w+", shape=(room, width)))
        self._y, self._keys = np.empty(room), np.empty(room, np.uint32)

    def add(self, x: np.ndarray, y: float, keys: np.ndarray) -> None:
        new = slice(self._size, self._size + len(keys))
        self._x[new], self._y[new], self._keys[new] = x, y, keys
        self._size = new.stop
        if self._size > 1.2 * self._most:
            self._drop_largest()

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        self._drop_largest()
        return self._x[: self._size], self._y[: self._size]

    def _drop_largest(self) -> None:
        kept = np.sort(np.argsort(self._keys[: self._size], kind="stable")[: self._most])
        for start in range(0, len(kept), 4096):  # rows only move forward, onto places already read
            part = kept[start : start + 4096]
            for column in (self._x, self._y, self._keys):
                column[start : start + len(part)] = column[part]
        self._size = len(kept)


@dataclass(frozen=True)
class Model:
    """What scoring needs: the machine, and the curve from a document's summary
    to its probability. Without a machine nothing is toxic."""

    machine: Machine | None
    curve: np.ndarray | None


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 6_000, max_sentences: int = 400_000) -> Model:
    """Train on documents with a 0 or 1 in ``labels.toxic``.

    At most ``max_documents`` labelled documents are used, chosen by a hash of
    their id, and at most ``max_sentences`` of their sentences, chosen likewise.
    Labels without a document, or null, are ignored. Without toxic and clean
    examples nothing counts as toxic.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    base = sample.agg(F.avg("toxic")).first()[0]
    if base is None or not 0 < base < 1:
        return Model(None, None)
    strings = choose_landmarks(stored(_word_counts(sample), "word-counts"), base)
    if not strings:
        return Model(None, None)
    landmarks = Landmarks(strings)
    alike = landmarks.alike(strings)
    values, vectors = np.linalg.eigh((alike + alike.T) / 2)
    kept = values > 1e-4 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x, y = _labelled_sentences(sample, landmarks, whiten, max_sentences)
    w = _svm(x, y)
    machine = Machine(landmarks, whiten @ w)
    known = _summaries(sample, machine).where("facts is not null").join(F.broadcast(chosen), "doc_id").select("facts", "toxic").collect()
    return Model(machine, fit_curve(np.array([r["facts"] for r in known]), np.array([float(r["toxic"]) for r in known])))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every
    document. Null texts and texts without words get 0."""
    if model.machine is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    terms = [F.col("facts")[i] * float(w) for i, w in enumerate(model.curve)]
    return _summaries(docs, model.machine).select("doc_id", F.coalesce(1 / (1 + F.exp(-sum(terms[1:], terms[0]))), F.lit(0.0)).alias("score"))


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never used in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = REJECTED) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, by a model
    trained on ``labels``. Documents without an id are judged by no one and stay."""
    scores = score(docs, fit(docs, labels))
    toxic = scores.where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = REJECTED) -> DataFrame:
    """Score every document; train only on labels outside the held-out quarter."""
    docs, labels = documents(spark, folder), read_labels(spark, folder)
    model = fit(docs, labels.where(~_held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
