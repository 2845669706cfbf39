"""Encoding of texts to subword pieces and back, by vectorised merge rounds.

A text is cut where no piece of the vocabulary can cross: before spaces, at line
breaks and between characters that are never neighbours within a piece.  The
symbols of all stretches lie in one flat array.  In every round each stretch
finds the best score among its neighbouring pairs and merges the pairs that have
it, leftmost first; the array is then compacted.  It ends when no stretch has a
pair left.

One merge may create a pair that is due before the next pair of the same round.
A stretch then stops its round at that merge, so the result is always that of
merging one pair at a time.

Characters without a piece are given as their UTF-8 bytes.  Words are remembered
up to a bound; only new ones go through the rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.llm.texts import map_texts, once_per_worker, ship
from finplan.workers import ship_package

SPACE = "▁"
CACHED_WORDS = 600_000
CACHED_LETTERS = 40
_NONE = np.int64(1 << 40)


def read_vocabulary(path: str) -> tuple[list[str], list[float], list[int]]:
    """Texts, scores and types of a piece model's entries; their places are the ids.

    Only byte-pair models that leave characters as they are and fall back to bytes can be used.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    rules, trained = model.normalizer_spec, model.trainer_spec
    if (trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces)):
        raise ValueError(f"{path}: not a plain byte-pair model with byte fallback")
    return [p.piece for p in model.pieces], [p.score for p in model.pieces], [p.type for p in model.pieces]


class Vocabulary:
    """Encodes and decodes with the entries of a piece model."""

    NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

    def __init__(self, entries: tuple[Sequence[str], Sequence[float], Sequence[int]]) -> None:
        texts, scores, types = entries
        self.size = len(texts)
        self.byte = np.zeros(256, np.int64)
        for i, (text, kind) in enumerate(zip(texts, types)):
            if kind == self.BYTE:
                self.byte[int(text[1:-1], 16)] = i
        ids = {text: i for i, (text, kind) in enumerate(zip(texts, types)) if kind == self.NORMAL}
        # Characters that occur in pieces without being one get numbers after the pieces.
        symbols = dict(ids)
        for char in sorted({c for text in ids for c in text} - ids.keys()):
            symbols[char] = self.size + len(symbols) - len(ids)
        # Symbols by code point; other characters are numbers below zero until the merges are done.
        self.symbol = -1 - np.arange(0x110000, dtype=np.int32)
        single = [(ord(s), i) for s, i in symbols.items() if len(s) == 1]
        self.symbol[[c for c, _ in single]] = [i for _, i in single]
        self.char_of = {i: s for s, i in symbols.items() if i >= self.size}

        order = {s: r for r, s in enumerate(sorted({scores[i] for i in ids.values()}, reverse=True))}
        pairs = sorted((symbols[text[:k]] << 32 | symbols[text[k:]], order[scores[i]], i) for text, i in ids.items()
                       for k in range(1, len(text)) if text[:k] in symbols and text[k:] in symbols)
        self.pairs, self.ranks, self.merged = np.array(pairs + [(1 << 62, int(_NONE), 0)], np.int64).T.copy()
        inside = {pair for text in ids for pair in zip(text, text[1:])}
        met = sorted({ord(c) for pair in inside for c in pair})
        self.row = np.zeros(0x110000, np.int32)
        self.row[met] = np.arange(1, len(met) + 1)
        self.within = np.zeros((len(met) + 1, len(met) + 1), bool)
        for a, b in inside:
            self.within[self.row[ord(a)], self.row[ord(b)]] = True

        self.known: dict[str, bytes] = {}
        # A space in a text stands for the mark that pieces have in its place.
        self.symbol[ord(" ")], self.row[ord(" ")] = self.symbol[ord(SPACE)], self.row[ord(SPACE)]
        self.pattern = re.compile(r".+", re.S)
        if all(SPACE not in text[1:] or not text.strip(SPACE) for text in ids) and not any("\n" in text[:-1] + text[1:] for text in ids):
            # A run of spaces is cut after each longest piece if merging a long run gives just those.
            longest = max((len(text) for text in ids if not text.strip(SPACE)), default=1)
            run = np.frombuffer(self.encode_words([" " * (4 * longest)])[0], np.int32)
            cut = f" {{{longest}}}(?= )|" if longest > 1 and len(run) == 4 and len(set(run)) == 1 else ""
            self.pattern = re.compile(rf"{cut} *[^ \n]+| +|\n")

        self.surface = [self._surface(text, kind) for text, kind in zip(texts, types)]
        self.bytes_of = {int(i): b for b, i in enumerate(self.byte)}
        self.first = {i: text[1:].replace(SPACE, " ").encode() for text, i in ids.items() if text.startswith(SPACE)}

    def _surface(self, text: str, kind: int) -> bytes:
        if kind == self.CONTROL:
            return b""
        return " ⁇ ".encode() if kind == self.UNKNOWN else text.replace(SPACE, " ").encode()

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (the smaller, the sooner) and merged symbol of pairs; what is no piece ranks last."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.ranks[at], _NONE), self.merged[at]

    def merge(self, symbol: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all stretches; ``stretch`` numbers them in rising order and is returned alike."""
        place, done = np.arange(len(symbol)), []
        last = np.append(stretch[1:] != stretch[:-1], True)
        inner = np.flatnonzero(~last)
        rank, into = np.full(len(symbol), _NONE), np.zeros(len(symbol), np.int64)
        rank[inner], into[inner] = self._pair(symbol[inner], symbol[inner + 1])
        while len(symbol):
            start = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(start, len(symbol)))
            best = np.repeat(np.minimum.reduceat(rank, start), lengths)
            open_ = best < _NONE
            if not open_.all():
                done.append((place[~open_], symbol[~open_], stretch[~open_]))
                place, symbol, stretch, rank, into, best, last = (v[open_] for v in (place, symbol, stretch, rank, into, best, last))
                if not len(symbol):
                    break
            due = np.flatnonzero(rank == best)
            # Of pairs that overlap in a row, every second one merges.
            row = np.flatnonzero(np.append(True, due[1:] != due[:-1] + 1))
            due = due[(np.arange(len(due)) - np.repeat(row, np.diff(np.append(row, len(due))))) % 2 == 0]
            new = into[due]
            # Pairs that a merge creates with its neighbours, as they are at that time.
            after = np.minimum(due + 2, len(symbol) - 1)
            right = np.where(last[due + 1], _NONE, self._pair(new, symbol[after])[0])
            before = np.maximum(due - 1, 0)
            joined = np.append(False, due[1:] == due[:-1] + 2)
            neighbour = np.where(joined, np.append(0, new[:-1]), symbol[before])
            left = np.where((due == 0) | last[before], _NONE, self._pair(neighbour, new)[0])
            sooner = np.minimum(left, right) <= best[due]
            if sooner.any():
                of = stretch[due]
                first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                earlier = np.cumsum(sooner) - sooner
                keep = earlier == np.repeat(earlier[first], np.diff(np.append(first, len(due))))
                due, new = due[keep], new[keep]
            symbol[due], last[due] = new, last[due + 1]
            left_over = np.ones(len(symbol), bool)
            left_over[due + 1] = False
            place, symbol, stretch, rank, into, last = (v[left_over] for v in (place, symbol, stretch, rank, into, last))
            # Only pairs with a merged symbol are new.
            due = due - np.arange(len(due))
            rank[due] = _NONE
            changed = np.zeros(len(symbol) + 1, bool)
            changed[due] = changed[due - 1] = True
            fresh = np.flatnonzero(changed[:-1] & ~last)
            rank[fresh], into[fresh] = self._pair(symbol[fresh], symbol[fresh + 1])
        if not done:
            return symbol, stretch
        place, symbol, stretch = (np.concatenate(v) for v in zip(*done))
        order = np.argsort(place)
        return symbol[order], stretch[order]

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """The ids of every word, as 32-bit numbers in native order."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(code):
            return [b""] * len(words)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        row = self.row[code]
        apart = ~self.within[row[:-1], row[1:]] | (word[1:] != word[:-1])
        symbol = self.symbol[code].astype(np.int64)
        stretch = np.append(0, np.cumsum(apart))
        first = np.append(0, np.flatnonzero(apart) + 1)
        symbol, stretch = self.merge(symbol, stretch)
        word = word[first][stretch]
        odd = np.flatnonzero((symbol < 0) | (symbol >= self.size))
        if len(odd):
            chars = [chr(-1 - s) if s < 0 else self.char_of[s] for s in symbol[odd].tolist()]
            raw = [np.frombuffer(c.encode("utf-8", "surrogatepass"), np.uint8) for c in chars]
            times = np.ones(len(symbol), np.int64)
            times[odd] = [len(r) for r in raw]
            is_odd = np.zeros(len(symbol), bool)
            is_odd[odd] = True
            symbol, word, is_odd = (np.repeat(v, times) for v in (symbol, word, is_odd))
            symbol[is_odd] = self.byte[np.concatenate(raw)]
        ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        flat = symbol.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of every text."""
        cut = [self.pattern.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = list(set().union(*cut) - self.known.keys())
        self.known.update(zip(new, self.encode_words(new)))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in cut]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in new:
            if len(word) > CACHED_LETTERS:
                self.known.pop(word, None)
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids.  The space put before every text is taken off; bytes that are no UTF-8 become U+FFFD."""
        if not len(ids):
            return ""
        parts = list(map(self.surface.__getitem__, ids))
        start = 0
        while start < len(ids) and not parts[start]:
            start += 1
        if start < len(ids) and ids[start] in self.first:
            parts[start] = self.first[ids[start]]
        if not self.bytes_of.keys().isdisjoint(ids):
            at = 0
            while at < len(ids):
                end = at
                while end < len(ids) and ids[end] in self.bytes_of:
                    end += 1
                if end > at:
                    raw = bytes(self.bytes_of[i] for i in ids[at:end])
                    parts[at:end] = [_valid(raw), *[b""] * (end - at - 1)]
                at = end + 1
        return b"".join(parts).decode("utf-8", "replace")


def _valid(raw: bytes) -> bytes:
    """UTF-8 with every byte that belongs to no character replaced by U+FFFD."""
    out = []
    while raw:
        try:
            raw.decode()
            return b"".join([*out, raw])
        except UnicodeDecodeError as e:
            out += [raw[:e.start], "�".encode()]
            raw = raw[e.start + 1:]
    return b"".join(out)


def encode(docs: DataFrame, model_path: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row the ``keep`` columns and ``ids``, the pieces of its whole text.

    Null and empty texts have no ids.  No marks for begin or end are added, and
    such marks inside a text are ordinary characters.  A kept column named
    ``ids`` is replaced.  Repeated rows are encoded each.
    """
    shipped = ship(docs, read_vocabulary(model_path))

    def start():
        vocabulary = once_per_worker(shipped, Vocabulary)
        return lambda texts: [(ids,) for ids in vocabulary.encode(texts)]

    return map_texts(docs, text, keep, [T.StructField("ids", T.ArrayType(T.IntegerType()))], start)


def decode(rows: DataFrame, model_path: str, ids: str = "ids", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row the ``keep`` columns and ``decoded``, the text of its ids.

    Null ids and empty ones give the empty text; a null among ids is left out.
    A kept column named ``decoded`` is replaced.
    """
    shipped = ship(rows, read_vocabulary(model_path))
    keep = [c for c in keep if c.lower() != "decoded"]
    source = rows.select(*[F.col(f"`{c}`") for c in keep],
                         F.coalesce(F.array_compact(F.col(f"`{ids}`").cast("array<int>")), F.array().cast("array<int>")).alias("_ids_"))

    def run(batches):
        vocabulary = once_per_worker(shipped, Vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [vocabulary.decode(np.asarray(v.values).tolist()) for v in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], pa.array(texts, pa.string())], names=[*keep, "decoded"])

    ship_package()
    return source.mapInArrow(run, T.StructType([source.schema[c] for c in keep] + [T.StructField("decoded", T.StringType())]))
