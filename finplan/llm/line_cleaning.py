"""Cleaning of texts line by line, before any judgement of the whole text.

Every line is held against three sets of rules: punctuation (a line of prose
ends or is divided by sentence signs and is not made of other signs),
navigation (menus and link rows), and boilerplate (notices that sites repeat).
Failing lines are removed, and a text is rejected when too little of it is
left.  Everything is built from Spark's own functions, and no text leaves its
row.

A null text counts as an empty one: all statistics are zero and it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finplan.llm.columns import SPACES, let
from finplan.llm.texts import WORD

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Notices that sites repeat; a short line that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "we use cookies", "accept cookies", "privacy policy", "terms of use",
    "terms of service", "licensed under", "subscribe to our", "sign up for", "log in", "sign in", "click here",
    "read more", "share this", "follow us", "enable javascript", "lorem ipsum", "©", "(c) copyright",
)
BOILERPLATE_WORDS = 30
LEAST_WORDS = 50
LEAST_KEPT = 0.5
SHORT_LINE = 8


def count_of(text: Column, but: str) -> Column:
    """Characters of a text outside runs of the given class."""
    return F.length(F.regexp_replace(text, but, ""))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are hashed, and hash and position share one number, so that a plain
    sort brings equal windows together.  The longer a text, the fewer bits are
    left to the hash, so the words of windows with equal hashes are compared too.
    """
    def shifted(number: Column, bits: Column) -> Column:
        return F.call_function("shiftright", number, bits)

    def same_words(words: Column, places: Column) -> Column:
        window = F.transform(places, lambda p: F.struct(
            F.slice(words, p.cast("int") + 1, 3).alias("words"), p.alias("place")))
        return let(F.sort_array(window), lambda w: F.transform(F.filter(w, lambda x, at: (
            F.get(w, at + 1)["words"].eqNullSafe(x["words"]) | F.get(w, at - 1)["words"].eqNullSafe(x["words"])
        )), lambda x: x["place"]))

    def covered(words: Column, bits: Column) -> Column:
        window = F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits)
            .bitwiseOR(i.cast("long")))
        again = let(F.sort_array(window), lambda w: F.filter(w, lambda x, at: (
            shifted(F.get(w, at + 1), bits).eqNullSafe(shifted(x, bits))
            | shifted(F.get(w, at - 1), bits).eqNullSafe(shifted(x, bits)))
        ))
        places = F.transform(again, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
        starts = F.sort_array(same_words(words, places))
        none = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(starts, none, lambda a, s: F.struct(
            s.alias("last"), (a["total"] + F.least(F.lit(3).cast("long"), s - a["last"])).alias("total")), lambda a: a["total"])

    bits = F.length(F.bin(F.size(words)))
    return F.when(F.size(words) >= 3, let(bits, lambda b: covered(words, b))).otherwise(F.lit(0).cast("long"))


def statistics(text: Column) -> Column:
    """The text statistics as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        count_of(text, SPACES).cast("long").alias("word_chars"),
        count_of(text, r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    ))


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    def rules(trimmed: Column, words: Column) -> Column:
        letters = F.length(F.regexp_replace(trimmed, r"[^\p{L}\p{N}]+", ""))
        sentence = trimmed.rlike(r"[.!?…:;。！？][\"'”’»)\]]*(\s|$)") | (words >= SHORT_LINE)
        prose = sentence & (letters * 10 >= (F.length(trimmed) - words) * 7)
        links = F.size(F.split(trimmed, r"[|»›•·>]|::| / | - ")) - 1
        navigation = (links >= 2) & (links * 4 >= words)
        notice = (words <= BOILERPLATE_WORDS) & F.lower(trimmed).rlike("|".join(map(_literal, BOILERPLATE)))
        return prose & ~navigation & ~notice

    trimmed = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return let(trimmed, lambda t: (t != "") & rules(t, F.size(F.split(t, SPACES))))


def _literal(phrase: str) -> str:
    return "".join(c if c.isalnum() or c == " " else f"\\{c}" for c in phrase)


def cleaned(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``clean_text``, the text without its failing lines, and ``kept_share``, the share of characters left.

    Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("clean_text", F.array_join(F.filter(F.split(whole, "\n"), good_line), "\n"))
    return out.withColumn("kept_share", F.coalesce(
        F.try_divide(count_of(F.col("clean_text"), SPACES), count_of(whole, SPACES)), F.lit(0.0)))


def judged(docs: DataFrame, text: str = "text", least_kept: float = LEAST_KEPT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``kept``, ``clean_text`` and ``kept_share``.

    A text fails at once with fewer than ``least_words`` words or when more than
    half of its words lie in repeated windows.  Otherwise it is kept when its
    good lines hold ``least_kept`` of its characters.
    """
    told = cleaned(docs, text).withColumn("_told_", statistics(F.coalesce(F.col(text), F.lit(""))))
    told = told.withColumns({s: F.col("_told_")[s] for s in STATISTICS}).drop("_told_")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (told.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= least_kept)))
