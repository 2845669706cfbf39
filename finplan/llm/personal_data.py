"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Every kind has a pattern that proposes spans and a validator that drops false
ones: the Luhn sum for payment cards, the remainder modulo 97 for bank account
numbers, value ranges for network addresses and digit counts for telephone
numbers.  A span starts from the score of its kind and gains or loses by the
words in the window around it; spans of the supporting kinds are kept only
when the score reaches a threshold.

All scans are linear in the length of the text, whatever it holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.llm.texts import map_texts

#: Kinds in reporting order.  The first four are always reported when their validator accepts them.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
ALWAYS = ("email", "ip", "card", "phone")
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
MIN_SCORE = 0.6

#: Words that speak for a kind when they stand near a span, and words that speak against any.
FOR = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login", "client"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "payment", "cvv"),
    "phone": ("phone", "tel", "telephone", "mobile", "call", "fax", "cell"),
    "iban": ("iban", "account", "bank", "konto", "transfer", "bic", "swift"),
    "ssn": ("ssn", "social security", "social-security", "taxpayer"),
}
AGAINST = ("example", "version", "isbn", "order", "invoice", "serial", "sample")
CONTEXT_CHARS = 48
GAIN, LOSS = 0.35, 0.2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a string of digits has a Luhn sum divisible by ten."""
    total = sum(map(int, digits[-1::-2]))
    for d in digits[-2::-2]:
        total += 2 * int(d) - 9 * (d > "4")
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number leaves remainder 1 modulo 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign backwards: the part before it always reaches up to the sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Groups of four numbers within each run of dotted numbers, from its left."""
    if text.count(".") < 3:
        return
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        if len(parts) < 4:
            continue
        start = run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                yield start, end
            start = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield m.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """The longest valid account at each place; words in capitals that follow one are not part of it."""
    at = 0
    while m := _IBAN.search(text, at):
        at, found = m.end(), m[0]
        while len(bare := found.replace(" ", "")) >= 15:
            if len(bare) <= 34 and mod97(bare):
                at = m.start() + len(found)
                yield m.start(), at
                break
            found = found.rpartition(" ")[0]


def _ssns(text: str) -> Iterator[tuple[int, int]]:
    for m in _SSN.finditer(text):
        yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails, "ip": _addresses, "card": _cards, "phone": _phones, "iban": _accounts, "ssn": _ssns}


def _words_near(text: str, start: int, end: int) -> str:
    return f" {text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]} ".lower()


_CONTEXT = {k: re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, words)) + r")(?!\w)") for k, words in FOR.items()}
_DOUBT = re.compile(r"(?<!\w)(?:" + "|".join(AGAINST) + r")(?!\w)")


def find_personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """All spans of a text as (kind, start, end, score), by kind in ``KINDS`` order and then by start.

    Positions are code points, the end exclusive.  Spans of one kind do not overlap.
    """
    out = []
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            near = _words_near(text, start, end)
            score = BASE_SCORE[kind]
            score += GAIN if _CONTEXT[kind].search(near) else 0.0
            score -= LOSS if _DOUBT.search(near) else 0.0
            score = round(min(1.0, max(0.0, score)), 2)
            if kind in ALWAYS or score >= MIN_SCORE:
                out.append((kind, start, end, score))
    return out


def mask(text: str, spans: Sequence[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind in square brackets; of overlapping spans the first and longest counts."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])


def personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row the spans of personal data (``found``, an array of kind, start, end and score).

    Null and empty texts give an empty array; repeated rows are each reported.
    """
    def start():
        return lambda texts: [([dict(zip(("kind", "start", "end", "score"), s)) for s in find_personal_data(t)],)
                              for t in texts]

    return map_texts(docs, text, keep, [T.StructField("found", T.ArrayType(SPAN))], start)


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with personal data in their texts masked; other columns and null texts stay as they are."""
    def start():
        return lambda texts: [(mask(t, find_personal_data(t)),) for t in texts]

    was_null = docs.withColumn("_null_", F.col(text).isNull())
    out = map_texts(was_null, text, was_null.columns, [T.StructField(text, T.StringType())], start)
    return out.withColumn(text, F.when(~F.col("_null_"), F.col(text))).select(*docs.columns)


def span_list(found: str = "found", kinds: Sequence[str] = KINDS) -> Column:
    """The spans of the given kinds as text, ``kind:start:end`` joined by commas, in reporting order."""
    wanted = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(found: DataFrame) -> DataFrame:
    """Counts per kind, the hash of the always reported spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ALWAYS), F.sha2(span_list(kinds=ALWAYS), 256).alias("base_sha256"),
                        span_list().alias("spans"))
