"""Benchmark items inside documents, found with a bounded number of edits.

The q-gram lemma: if an item of m characters occurs in a text with at most e
edits, the two share at least m - q + 1 - q * e grams of q characters, all on
at most e + 1 neighbouring diagonals (a gram's position in the text less its
position in the item).  Shared grams are therefore counted in overlapping bands
of diagonals; regions whose count meets the bound are aligned with the item
inside the band, and those within the edit budget are reported.

Items are handled in blocks of bounded size, each sent to all tasks, so the
documents are never shuffled, whatever the size of the benchmark.  Letter case
and the kind of white space do not count as edits.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.llm.texts import map_texts, once_per_worker, ship

Q = 8
EDIT_SHARE = 0.08
BLOCK_CHARS = 4_000_000
TABLE_BITS = 24
_ODD = np.uint64(0x9E3779B97F4A7C15)


def characters(text: str) -> np.ndarray:
    """Code points in lower case with every white space character as a space; positions are those of the text."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes[(codes >= 9) & (codes <= 13) | (codes == 160)] = 32
    return codes


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each position on, by doubling."""
    h = codes * _ODD
    width = 1
    while width < Q:
        if len(h) <= width:
            return h[:0]
        h = (h[:-width] ^ h[:-width] >> np.uint64(31)) * _ODD + h[width:]
        width *= 2
    return (h ^ h >> np.uint64(29)) * _ODD


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits that turn a stretch of the text into the item, with the stretch's start and end.

    Only diagonals from ``low`` to ``high`` are followed.  Edits and starts share
    one number each, edits first.
    """
    begin = max(0, low)
    same = text[begin:max(0, high + len(item))].tobytes().find(item.tobytes())
    if same >= 0 and same % item.itemsize == 0:
        start = begin + same // item.itemsize
        return 0, start, start + len(item)
    one = 1 << 32
    width = high - low + 1
    beyond = len(text)
    place = np.arange(low, high + 1)
    best = np.where((place >= 0) & (place <= beyond), place - low, one * (len(item) + width + 1))
    along = np.arange(width) * one
    for i, c in enumerate(item):
        at = place + i
        inside = (at >= 0) & (at < beyond)
        same = inside & (text[np.clip(at, 0, max(0, beyond - 1))] == c)
        new = np.where(inside, best + np.where(same, 0, one), one * (len(item) + width + 1))
        new[:-1] = np.minimum(new[:-1], best[1:] + one)
        best = np.minimum.accumulate(new - along) + along
        best = np.where((at + 1 >= 0) & (at + 1 <= beyond), best, one * (len(item) + width + 1))
    end = int(np.argmin(best))
    return int(best[end] >> 32), int(best[end] & (one - 1)) + low, end + low + len(item)


class Items:
    """The grams of a block of items, ready for lookup."""

    def __init__(self, told: tuple[list[int], list[str], float]) -> None:
        names, texts, edit_share = told
        self.names = names
        self.codes = [characters(t) for t in texts]
        size = np.array([len(c) for c in self.codes])
        self.budget = np.minimum(np.floor(edit_share * size), np.maximum(size - Q, 0) // Q).astype(np.int64)
        self.least = size - Q + 1 - Q * self.budget
        parts = [grams(c) for c in self.codes]
        every = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.gram = every[order]
        self.item = np.repeat(np.arange(len(parts)), [len(p) for p in parts])[order]
        self.place = np.concatenate([np.arange(len(p)) for p in parts])[order] if parts else np.zeros(0, np.int64)
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[self.gram >> np.uint64(64 - TABLE_BITS)] = True

    def regions(self, hashes: np.ndarray) -> list[tuple[int, int]]:
        """(item, band) pairs whose shared grams meet the item's bound."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - TABLE_BITS)])
        wanted = hashes[at]
        first, last = np.searchsorted(self.gram, wanted), np.searchsorted(self.gram, wanted, "right")
        times = last - first
        if not times.any():
            return []
        hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[hit]
        diagonal = np.repeat(at, times) - self.place[hit]
        width = self.budget[item] + 1
        # Item and band share one number; diagonals before the text's start are moved up to stay positive.
        before = 1 << 24
        keys, count = np.unique(item << 40 | (diagonal + before) // width, return_counts=True)
        after = np.zeros(len(keys), np.int64)
        following = keys[1:] == keys[:-1] + 1
        after[:-1][following] = count[1:][following]
        item, band = keys >> 40, keys & (1 << 40) - 1
        enough = count + after >= self.least[item]
        return [(int(i), int(b * (self.budget[i] + 1)) - before) for i, b in zip(item[enough], band[enough])]

    def __call__(self, text: str) -> list[tuple[int, int, int, int]]:
        """Items found as (item, start, end, edits), overlapping finds of one item reduced to the best."""
        codes = characters(text)
        if len(codes) < Q or not len(self.gram):
            return []
        found: list[tuple[int, int, int, int]] = []
        for i, low in self.regions(grams(codes)):
            budget = int(self.budget[i])
            edits, start, end = align(self.codes[i], codes, low - budget, low + 3 * budget + 1)
            if edits <= budget:
                found.append((i, start, end, edits))
        best: list[tuple[int, int, int, int]] = []
        for f in sorted(found, key=lambda f: (f[0], f[3], f[1])):
            if not any(f[0] == b[0] and f[1] < b[2] and b[1] < f[2] for b in best):
                best.append(f)
        return [(self.names[i], s, e, n) for i, s, e, n in sorted(best, key=lambda b: (b[1], b[0]))]


LEAK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("edits", T.LongType())])


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
          edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``leaks`` to every row: an array of item, start, end (exclusive) and edits, by start.

    An item may differ from the text by ``edit_share`` of its length.  Items that
    are null or shorter than ``Q`` characters are too common to count and never
    found.  Null and empty texts, and an empty benchmark, give empty arrays.
    Repeated items are each found.
    """
    items = benchmark.where(F.length(item_text) >= Q).select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("t"))
    total = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    columns = [c for c in docs.columns if c.lower() != "leaks"]
    out = docs.select(columns)
    parts = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == b).orderBy("id", "t").collect()
        shipped = ship(docs, ([r["id"] for r in rows], [r["t"] for r in rows], edit_share))

        def start(shipped=shipped):
            find = once_per_worker(shipped, Items)
            return lambda texts: [([dict(zip(("item_id", "start", "end", "edits"), f)) for f in find(t)],) for t in texts]

        out = map_texts(out.withColumn("_whole_", F.col(text)), "_whole_", out.columns, [T.StructField(f"_leaks{b}_", T.ArrayType(LEAK))], start)
        parts.append(f"_leaks{b}_")
    every = reduce(lambda a, b: F.concat(a, b), map(F.col, parts))
    by_start = F.array_sort(every, lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1)
                            .when(a["item_id"] < b["item_id"], -1).when(a["item_id"] > b["item_id"], 1).otherwise(0)) if blocks > 1 else every
    return out.select(*columns, by_start.alias("leaks"))
