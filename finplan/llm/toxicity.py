"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

A linear model over word parts is fitted to labelled texts.  For every labelled
sentence that names a group of people, the group is swapped for others, and the
fit is penalised for each change of score a swap causes.  A neutral mention of
a group that toxic texts often name then no longer counts against a text.

Most weights are held at exactly zero, so the many harmless words of a long
text cannot add up to a high score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.llm.columns import stored
from finplan.llm.texts import map_texts, once_per_worker, ship
from finplan.workers import ship_package

#: Terms for groups of people; the terms of a line can stand for one another in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young", "elderly"),
)

TRAINING_ROWS = 20_000
#: A feature takes part in the fit if so many texts have it and its shares in the two classes differ by so many standard errors.
LEAST_TEXTS = 3
LEAST_Z = 2.5
BUCKETS = 1 << 22
#: Features of all texts that the fit works on at a time.
ENTRIES_AT_ONCE = 1 << 18
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+")
#: Workers remember so many words of so many letters at most.
CACHED_WORDS = 500_000
CACHED_LETTERS = 40


def word_parts(word: str) -> tuple[int, ...]:
    """Hashed features of a lower-case word: itself and its stretches of four and five letters, ends marked."""
    marked = f"<{word}>"
    parts = {marked} | {marked[i:i + n] for n in (4, 5) for i in range(len(marked) - n + 1)}
    return tuple({crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts})


class WordParts(dict):
    """The features of words, remembered up to a bound."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        parts = word_parts(word)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LETTERS:
            self[word] = parts
        return parts

    def of_text(self, text: str) -> set[int]:
        return set().union(*map(self.__getitem__, set(WORD.findall(text.lower()))))


def swaps(text: str, terms: Sequence[Sequence[str]]) -> list[tuple[list[int], list[int]]]:
    """For each sentence and each exchange of a group it names: the features that come and those that go."""
    others = {t: [o for o in line if o != t] for line in terms for t in line}
    out = set()
    for sentence in SENTENCE.split(text.lower()):
        words = set(WORD.findall(sentence))
        for term in words & others.keys():
            rest = set().union(*map(word_parts, words - {term}))
            for other in others[term]:
                come, go = set(word_parts(other)) - rest, set(word_parts(term)) - rest
                out.add((tuple(sorted(come - go)), tuple(sorted(go - come))))
    return [(list(a), list(b)) for a, b in sorted(out)]


@dataclass
class ToxicityModel:
    """Weights of the features that count, and the score of a text without any of them before squashing."""

    bias: float
    weights: dict[int, float] = field(default_factory=dict)



class Scorer:
    """Scores texts with a model; remembers which words carry weight."""

    def __init__(self, model: tuple[float, dict[int, float]]) -> None:
        self.bias, self.weights = model
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str) -> float:
        known, weights, found = self.known, self.weights, set()
        for word in set(WORD.findall(text.lower())):
            parts = known.get(word)
            if parts is None:
                parts = tuple(p for p in word_parts(word) if p in weights)
                if len(known) < CACHED_WORDS and len(word) <= CACHED_LETTERS:
                    known[word] = parts
            if parts:
                found.update(parts)
        total = self.bias + sum(weights[p] for p in sorted(found))
        return float(1 / (1 + np.exp(-max(-30.0, min(30.0, total)))))


class _Rows:
    """Sets of features, one row each, as flat indexes of whole rows that are worked on one after the other."""

    def __init__(self, rows: Iterable[Sequence[int]], column: np.ndarray) -> None:
        """``column`` gives the place of each chosen feature and -1 for the others."""
        self.parts: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        self.columns, self.rows, self.lengths = int(column.max(initial=-1)) + 1, 0, np.zeros(0, np.int64)
        held, amount = [], 0
        for row in rows:
            places = column[np.asarray(row, dtype=np.int64)]
            held.append(places[places >= 0])
            amount += len(held[-1])
            if amount >= ENTRIES_AT_ONCE:
                self._close(held)
                held, amount = [], 0
        self._close(held)

    def _close(self, held: list[np.ndarray]) -> None:
        if held:
            lengths = np.array([len(h) for h in held])
            self.parts.append((self.rows, self.rows + len(held), np.repeat(np.arange(len(held), dtype=np.int32), lengths), np.concatenate(held)))
            self.lengths = np.append(self.lengths, lengths)
            self.rows += len(held)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(np.bincount(at, w[feature], end - first) for first, end, at, feature in self.parts)])

    def back(self, r: np.ndarray) -> np.ndarray:
        out = np.zeros(self.columns)
        for first, end, at, feature in self.parts:
            out += np.bincount(feature, r[first:end][at], self.columns)
        return out


def telling(seen, toxic, positives: int, negatives: int, least_texts: int, least_z: float):
    """Whether a feature takes part in the fit, from the texts and the toxic texts that have it.

    Works on NumPy arrays and on Spark columns alike; both classes must have texts.
    """
    apart = toxic / positives - (seen - toxic) / negatives
    share = seen / (positives + negatives)
    return (seen >= least_texts) & (apart * apart > least_z ** 2 * share * (1 - share) * (1 / positives + 1 / negatives))


def fit(rows: Sequence[tuple[Sequence[int], int, Sequence[tuple[Sequence[int], Sequence[int]]]]],
        swap_penalty: float = 10.0, sparsity: float = 3e-4, least_texts: int = LEAST_TEXTS, least_z: float = LEAST_Z,
        steps: int = 400) -> ToxicityModel:
    """Fit on (features, label, swaps) rows by proximal gradient steps with momentum.

    The loss is the mean log loss, plus ``swap_penalty`` times the mean squared
    change of score over all swaps, plus ``sparsity`` times the sum of absolute
    weights.  Only features in ``least_texts`` texts or more whose shares in the
    two classes differ by ``least_z`` standard errors take part.  With one class
    only (or no rows) the model scores every text with the share of that class.
    """
    labels = np.array([r[1] for r in rows], dtype=float)
    share = float((labels.sum() + 0.5) / (len(labels) + 1))
    bias = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(bias)
    seen, toxic = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for features, label, _ in rows:  # a row holds each feature once
        seen[features] += 1
        if label:
            toxic[features] += 1
    present = np.flatnonzero(seen)
    positives = int(labels.sum())
    chosen = present[telling(seen[present], toxic[present], positives, len(labels) - positives, least_texts, least_z)]
    column = np.full(BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    del seen, toxic, present
    x = _Rows((r[0] for r in rows), column)
    pairs = [s for r in rows for s in r[2]]
    come, go = _Rows((s[0] for s in pairs), column), _Rows((s[1] for s in pairs), column)

    most = x.lengths.max(initial=0) + 1
    curve = 0.25 * _largest(x) / len(labels) + 0.25
    if pairs:
        curve += swap_penalty * 2 * float(np.max(come.lengths + go.lengths, initial=0))
    step = 1 / min(curve, 0.25 * most + (curve if pairs else 0))
    w = seen_w = np.zeros(len(chosen))
    b = seen_b = bias
    for t in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x.times(seen_w) + seen_b, -30, 30))) - labels
        slope = x.back(error) / len(labels)
        if pairs:
            change = come.times(seen_w) - go.times(seen_w)
            slope += 2 * swap_penalty * (come.back(change) - go.back(change)) / len(pairs)
        moved = seen_w - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        new_b = seen_b - step * error.mean()
        ahead = t / (t + 3)
        seen_w, seen_b = new + ahead * (new - w), new_b + ahead * (new_b - b)
        w, b = new, new_b
    return ToxicityModel(float(b), {int(f): float(v) for f, v in zip(chosen, w) if v})


def _largest(x: _Rows) -> float:
    """A bound on the largest eigenvalue of the features' cross products, by power steps from a fixed start."""
    v = np.ones(x.columns)
    size = 1.0
    for _ in range(12):
        v = x.back(x.times(v))
        size = float(np.linalg.norm(v))
        if not size:
            return 1.0
        v /= size
    return 1.2 * size


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text",
          terms: Sequence[Sequence[str]] = IDENTITY_TERMS, rows: int = TRAINING_ROWS,
          least_texts: int = LEAST_TEXTS, least_z: float = LEAST_Z, **options: float) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts, chosen by a hash of their key.

    Rows with a null label, key or text are left out.  Features are
    counted by Spark, and the driver receives those that take part in the fit.
    """
    few = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
           .select(F.col(key), F.col(label).cast("int").alias("_label_"))
           .orderBy(F.xxhash64(key), key, "_label_").limit(rows))
    chosen = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(few), key)

    known = ship(docs, None)

    def start():
        parts = once_per_worker(known, lambda _: WordParts())
        return lambda texts: [(sorted(parts.of_text(t)), [{"come": a, "go": b} for a, b in swaps(t, terms)]) for t in texts]

    ids = T.ArrayType(T.IntegerType())
    swap = T.StructType([T.StructField("come", ids), T.StructField("go", ids)])
    fields = [T.StructField("parts", ids), T.StructField("swaps", T.ArrayType(swap))]
    texts = stored(map_texts(chosen, text, [key, "_label_"], fields, start), "toxicity-features")
    total, positives = texts.agg(F.count("*"), F.coalesce(F.sum("_label_"), F.lit(0))).first()
    wanted = np.zeros(BUCKETS, bool)
    if 0 < positives < total:
        counts = texts.select(F.explode("parts").alias("part"), "_label_").groupBy("part").agg(
            F.count("*").alias("seen"), F.sum("_label_").alias("toxic"))
        told = telling(F.col("seen"), F.col("toxic"), positives, total - positives, least_texts, least_z)
        wanted[counts.where(told).select("part").toArrow()["part"].to_numpy()] = True

    table = _only(texts, wanted).toArrow().sort_by([(key, "ascending"), ("_label_", "ascending")])
    features = [np.asarray(v.values) for v in table["parts"]]
    pairs = [[(s["come"], s["go"]) for s in row] for row in table["swaps"].to_pylist()]
    return fit(list(zip(features, table["_label_"].to_pylist(), pairs)), least_texts=least_texts, least_z=least_z, **options)


def _only(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The rows with their ``parts`` and ``swaps`` cut down to the wanted features."""
    shipped = ship(texts, wanted)
    names = texts.columns

    def run(batches):
        wanted = shipped.value["value"]
        for batch in batches:
            parts = [p[wanted[p]] for p in (np.asarray(v.values, dtype=np.int32) for v in batch.column("parts"))]
            swaps = [[{k: [f for f in s[k] if wanted[f]] for k in ("come", "go")} for s in row] for row in batch.column("swaps").to_pylist()]
            made = {"parts": pa.array(parts, batch.column("parts").type), "swaps": pa.array(swaps, batch.column("swaps").type)}
            yield pa.RecordBatch.from_arrays([made.get(n, batch.column(n)) for n in names], names=names)

    ship_package()
    return texts.mapInArrow(run, texts.schema)


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row a ``score`` from 0 to 1.  Null and empty texts score as texts without any telling word."""
    shipped = ship(docs, (model.bias, model.weights))

    def start():
        score = once_per_worker(shipped, Scorer)
        return lambda texts: [(score(t),) for t in texts]

    return map_texts(docs, text, keep, [T.StructField("score", T.DoubleType())], start)
