"""Token counts of texts from a compiled byte-pair vocabulary.

The vocabulary is turned into a deterministic transducer over bytes.  A state
stands for everything a prefix of a word still leaves open: the vocabulary
entries that may yet be completed, each with the token before it.  Every
transition carries the change in the number of tokens, so a word is counted by
walking its bytes.  A token may follow another only if byte-pair merging would
leave that boundary alone, which makes the walk agree with merging by rank.
States are determinised when a text first needs them.

A long text is read in chunks.  What a chunk does to the state it is entered
in is summed up as (open text at its start, tokens in between, open text at
its end); two such maps compose to a third, and composition is associative, so
the maps of a text are folded in pairs like a parallel prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.llm.texts import map_texts, once_per_worker, ship

#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A single space between two other characters always starts a word, whatever surrounds them.
SURE = re.compile(r"(?<=\S) (?=\S)")
CHUNK_CHARS = 1 << 16
#: Memory bounds of a worker; what is forgotten is worked out again when needed.
CACHED_WORDS = 400_000
KEPT_STATES = 300_000
#: A token's length in bytes bounds how far counts within one state lie apart.
MOST_BEHIND = 1 << 12


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, mapped to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _entry(node: int, before: int, behind: int) -> int:
    """A vocabulary entry under way: its trie node, the token before it, and the tokens up to there relative to now."""
    return behind + MOST_BEHIND << 48 | before + 1 << 24 | node


class Transducer:
    """Counts the tokens of words; see the module's description."""

    def __init__(self, vocabulary: dict) -> None:
        table = byte_characters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in vocabulary["model"]["merges"]]
        singles = sorted(table)
        number = {c: i for i, c in enumerate(singles)}
        #: Tokens are numbered in the order merging forms them: bytes first, then one per merge.
        self.halves: list[tuple[int, int] | None] = [None] * len(singles)
        self.joined: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = number[left], number[right]
            number.setdefault(left + right, len(self.halves))
            self.joined[pair] = len(self.halves)
            self.halves.append(pair)
        self.specials = [t["content"] for t in vocabulary.get("added_tokens", [])]
        self.child: dict[int, int] = {}
        self.token: list[int] = [-1]
        self.open: list[bool] = [False]
        for name, n in number.items():
            node = 0
            for c in name:
                key = node << 8 | table[c]
                self.open[node] = True
                if (node := self.child.get(key, 0)) == 0:
                    node = self.child[key] = len(self.token)
                    self.token.append(-1)
                    self.open.append(False)
            self.token[node] = n
        self.pairs: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start over with the one state that every word begins in."""
        start = (_entry(0, -1, 0),)
        self.states: dict[tuple, int] = {start: 0}
        self.inside: list[tuple] = [start]
        self.moves: dict[int, tuple[int, int]] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two adjacent tokens alone.

        Undoes the later formed token step by step; the boundary falls if its
        neighbours at some moment form a pair that merging would take earlier.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        a, b, before, apart = left, right, len(self.halves), True
        while True:
            if self.joined.get((a, b), before) < before:
                apart = False
                break
            if a > b:
                if self.halves[a] is None:
                    break
                before, a = a, self.halves[a][1]
            else:
                if self.halves[b] is None:
                    break
                before, b = b + 1, self.halves[b][0]
        self.pairs[left, right] = apart
        return apart

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        grown, last, change = [], -1, 0
        for entry in self.inside[state]:
            before, behind = (entry >> 24 & 0xFFFFFF) - 1, (entry >> 48) - MOST_BEHIND
            node = self.child.get((entry & 0xFFFFFF) << 8 | byte, 0)
            if not node:
                continue
            t = self.token[node]
            if last < 0 <= t and (before < 0 or self.stay_apart(before, t)):
                last, change = t, behind + 1
            if self.open[node]:
                grown.append((node, before, behind))
        key = (*(_entry(n, p, c - change) for n, p, c in grown), _entry(0, last, 0))
        if key not in self.states:
            self.states[key] = len(self.inside)
            self.inside.append(key)
        self.moves[state << 8 | byte] = made = self.states[key], change
        return made

    def word(self, word: str) -> int:
        if len(self.inside) > KEPT_STATES:
            self.forget()
        state = total = 0
        moves = self.moves
        for byte in word.encode("utf-8", "surrogatepass"):
            state, change = moves.get(state << 8 | byte) or self.move(state, byte)
            total += change
        return total

    def stretch(self, text: str) -> int:
        """Tokens of a text that starts and ends at sure word boundaries."""
        return sum(map(self.word, WORDS.findall(text)))


class Counter:
    """Counts whole texts with one transducer, remembering the words it has walked."""

    def __init__(self, vocabulary: dict) -> None:
        self.transducer = Transducer(vocabulary)
        self.known: dict[str, int] = {}
        names = self.transducer.specials
        self.special = re.compile("|".join(map(re.escape, sorted(names, key=len, reverse=True)))) if names else None

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """A chunk's map: open start, tokens in between, open end; None in the middle if all of it is open."""
        first, *rest = SURE.split(text)
        if not rest:
            return first, None, ""
        last = rest.pop()
        known, total = self.known, 0
        for piece in rest:
            n = known.get(piece)
            if n is None:
                n = self.transducer.stretch(" " + piece)
                if len(known) < CACHED_WORDS:
                    known[piece] = n
            total += n
        return first, total, " " + last

    def compose(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.transducer.stretch(a[2] + b[0]) + b[1], b[2]

    def plain(self, text: str) -> int:
        maps = [self.chunk(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(maps) - len(maps) % 2:]
        if not maps:
            return 0
        start, total, end = maps[0]
        return self.transducer.stretch(start) + (total or 0) + self.transducer.stretch(end)

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as that one token."""
        if self.special is None or not (found := self.special.findall(text)):
            return self.plain(text)
        return len(found) + sum(map(self.plain, self.special.split(text)))


def read_vocabulary(path: str) -> dict:
    """Read a vocabulary file (``.json`` with merges) from a local path or a storage address."""
    where, name = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    with where.open_input_stream(name) as f:
        return json.loads(f.read().decode("utf-8"))


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 1024, text: str = "text",
                 keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``.

    Null and empty texts have no bytes and no tokens.  The driver reads the
    vocabulary once and ships it to the tasks; it does not grow with the data.
    """
    vocabulary = ship(docs, read_vocabulary(vocabulary_path))

    def start():
        counter = once_per_worker(vocabulary, Counter)
        return lambda texts: [(len(t.encode("utf-8", "surrogatepass")), counter.count(t)) for t in texts]

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return map_texts(docs, text, keep, fields, start).withColumn("over_limit", F.col("n_tokens") > limit)
