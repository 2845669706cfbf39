"""Text quality scores from hashed word n-grams and a logistic model fitted online.

Every word is seen in two ways: as itself and as its shape (case, digits,
trailing signs, and whether it repeats the word before).  Single words and
pairs of neighbours in both views are hashed into a fixed number of buckets.
A text is the sparse vector of its buckets' counts, scaled to length one, and
its score is the squashed dot product with the weights.

The weights come from follow-the-regularised-leader updates: each coordinate
keeps its own learning rate and stays at zero until its gradients outweigh the
absolute penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.llm.columns import stored
from finplan.llm.texts import map_texts, once_per_worker, ship

BITS = 20
TRAINING_ROWS = 12_000
CACHED_WORDS = 500_000

#: How the characters of a word appear in its shape; runs of one class are written once.
_CLASSES = ((re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"9"))
_SIGN_RUN = re.compile(rb"([^Aa9])\1+")


def shape(word: bytes) -> bytes:
    for run, mark in _CLASSES:
        word = run.sub(lambda m, mark=mark: mark * min(2, len(m[0])) if mark == b"A" else mark, word)
    return _SIGN_RUN.sub(rb"\1\1", word)[:12]


class WordCodes(dict):
    """Two 31-bit hashes of a word in one number: without case, and of its shape.  Remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        code = crc32(word.lower()) >> 1 << 31 | crc32(shape(word), 7) >> 1
        if len(self) < CACHED_WORDS:
            self[word] = code
        return code


class Features:
    """Turns texts into sparse vectors."""

    def __init__(self, _: object = None) -> None:
        self.known = WordCodes()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets in rising order and their values, of length one together; no words give no buckets."""
        words = text.encode("utf-8", "surrogatepass").split()
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.float32)
        both = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        word, form = both >> 31, both & 0x7FFFFFFF
        again = np.zeros(len(words), np.int64)
        again[1:] = word[1:] == word[:-1]
        form = form + again * 0x5BD1E995
        grams = np.concatenate([word * 4, form * 4 + 1, word[:-1] * 0x9E3779B1 + word[1:] * 4 + 2,
                                form[:-1] * 0x9E3779B1 + form[1:] * 4 + 3]).astype(np.uint64)
        bucket = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32)
        bucket.sort()
        first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        count = np.diff(np.append(first, len(bucket))).astype(np.float32)
        return bucket[first], count / np.float32(np.sqrt(np.square(count, dtype=np.float64).sum()))


def fit(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, rate: float = 0.5, smooth: float = 1.0,
        absolute: float = 0.02, squared: float = 1e-3) -> np.ndarray:
    """Weights of all buckets, the last one the constant, from (buckets, values, label) rows in the given order.

    The rows are gone through once per pass.  Without rows all weights are zero and every text scores one half.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= absolute, 0.0,
                        -(z[i] - np.sign(z[i]) * absolute) / ((smooth + np.sqrt(n[i])) / rate + squared))

    for _ in range(passes):
        for bucket, value, label in rows:
            i, x = np.append(bucket, 1 << BITS), np.append(value, 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / rate * w
            n[i] += g * g
    return weights(np.arange(len(z)))


class StoredVectors:
    """Labelled sparse vectors in a stored table, read in order a partition at a time whenever they are gone through."""

    def __init__(self, vectors: DataFrame, order: Sequence[str]) -> None:
        self.ordered = vectors.orderBy(*order).select("buckets", "values", "_label_")

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for buckets, values, label in self.ordered.toLocalIterator():
            yield np.frombuffer(buckets, np.int32), np.frombuffer(values, np.float32), label


class Scorer:
    """Scores texts with the weights that are not zero."""

    def __init__(self, used: tuple[np.ndarray, np.ndarray]) -> None:
        self.weights = np.zeros((1 << BITS) + 1, np.float32)
        self.weights[used[0]] = used[1]
        self.features = Features()

    def __call__(self, text: str) -> float:
        bucket, value = self.features(text)
        total = float(self.weights[bucket] @ value + self.weights[-1])
        return float(1 / (1 + np.exp(-max(-30.0, min(30.0, total)))))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text",
          rows: int = TRAINING_ROWS, **options: float) -> np.ndarray:
    """Fit on at most ``rows`` labelled texts, chosen and ordered by a hash of their key.

    Rows with a null label, key or text are left out.  The sparse vectors of the
    chosen texts are stored, and the driver holds one partition of them at a time.
    """
    few = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
           .select(F.col(key), F.col(label).cast("int").alias("_label_"), F.xxhash64(key).alias("_order_"))
           .orderBy("_order_", key, "_label_").limit(rows))
    chosen = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(few), key)

    known = ship(docs, None)

    def start():
        features = once_per_worker(known, Features)
        return lambda texts: [tuple(part.tobytes() for part in features(t)) for t in texts]

    fields = [T.StructField("buckets", T.BinaryType()), T.StructField("values", T.BinaryType())]
    vectors = stored(map_texts(chosen, text, [key, "_order_", "_label_"], fields, start), "vectors")
    return fit(StoredVectors(vectors, ("_order_", key, "_label_", "buckets")), **options)


def quality(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row a ``score`` from 0 to 1.  Null and empty texts score by the constant alone."""
    used = np.flatnonzero(weights).astype(np.int32)
    shipped = ship(docs, (used, weights[used].astype(np.float32)))

    def start():
        score = once_per_worker(shipped, Scorer)
        return lambda texts: [(score(t),) for t in texts]

    return map_texts(docs, text, keep, [T.StructField("score", T.DoubleType())], start)
