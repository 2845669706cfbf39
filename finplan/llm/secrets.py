"""Secrets in texts: known forms of credentials, and strings too random to be language.

Named assignments, access keys and long hexadecimal strings are found by their
form.  Any other unbroken string of 16 characters or more is tested for
randomness if it holds a digit and a letter, or letters of both cases.  Names in
program code often pass for random when they have fewer than 24 characters or
no digit, so such strings must also change between lower case, upper case and
digits as often as keys do.  Below 16 characters too little sets keys apart.  The encoding
is inferred from its characters; then the spread over the encoding's alphabet
(chi-squared), the runs above and below the alphabet's middle, and the serial
correlation of neighbours are each turned into a p-value for "this string is
random".  Strings that the battery rejects are ordinary.  Rejection uses
false-discovery control within groups of equal encoding and similar length, so
that short strings, on which the tests have less power, keep a threshold of
their own.

Everything is built from Spark's own functions.  Positions are code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.columns import let, stored

#: Known forms; of an assignment the value counts, of the others the whole.
FORMS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}+",
}
VALUE = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
LEAST = {"assign": 6, "access": 20, "hex": 24}
KINDS = (*FORMS, "random")

#: Alphabets of the encodings, in the order in which they are tried.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])|(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z]))"
             r"[A-Za-z0-9+/_-]{16,}+={0,2}")
LONG = 24
#: The least changes between lower case, upper case and digits per character, of shorter strings and of long ones without digits.
LEAST_CHANGES = {"short": 0.45, "long": 0.4}
REJECT_SHARE = 0.05


def spans(text: Column, kind: str, form: str) -> Column:
    """All leftmost non-overlapping matches as structs of kind, start, end and value.

    The text is cut into pieces that end with a match each, so the lengths of
    the pieces add up to the positions.
    """
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{form})"), F.lit(0))
    walked = F.aggregate(
        pieces, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("found")),
        lambda a, p: let(F.regexp_extract(p, f"(?:{form})$", 0), lambda m: let(a["at"] + F.length(p), lambda end: F.struct(
            end.alias("at"), F.concat(a["found"], F.array(F.struct(
                F.lit(kind).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")))).alias("found")))),
        lambda a: a["found"])
    return F.when(text.rlike(form), walked).otherwise(empty)


def known_forms(text: Column) -> Column:
    """Credentials of known form, with matches that are too short dropped."""
    def long_enough(s: Column) -> Column:
        value = F.when(s["kind"] == "assign", F.regexp_extract(s["value"], VALUE, 1)).otherwise(s["value"])
        least = F.when(s["kind"] == "assign", LEAST["assign"]).when(s["kind"] == "access", LEAST["access"]).otherwise(LEAST["hex"])
        return F.length(value) >= least

    return F.filter(F.concat(*[spans(text, k, f) for k, f in FORMS.items()]), long_enough)


def upper_tail(z: Column) -> Column:
    """The share of a normal distribution above ``z``, to about seven decimals, by a polynomial in 1 / (1 + p |z|)."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    half = poly * F.exp(-x * x) / 2
    return F.when(z >= 0, half).otherwise(1 - half)


def randomness(value: Column, alphabet: str) -> Column:
    """The smallest p-value of the three tests, times three, for a string over an alphabet."""
    k = len(alphabet)
    middle = F.translate(value, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))

    def p_values(codes: Column, bits: Column, n: Column) -> Column:
        zero = F.lit(0.0)
        squares = F.aggregate(F.transform(F.array(*[F.lit(c) for c in alphabet]), lambda c: F.length(value) - F.length(F.replace(value, c, F.lit("")))),
                              zero, lambda a, c: a + c * c)
        spread = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        ones = F.length(F.replace(bits, F.lit("0"), F.lit("")))
        pairs = 2.0 * ones * (n - ones)
        runs = F.length(F.regexp_replace(F.regexp_replace(bits, "0+", "0"), "1+", "1"))
        runs_off = F.when(pairs == 0, F.lit(40.0)).otherwise(
            F.try_divide(runs - pairs / n - 1, F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))))
        mean = F.aggregate(codes, zero, lambda a, c: a + c) / n
        around = F.transform(codes, lambda c: c - mean)
        serial = let(around, lambda c: F.try_divide(
            F.aggregate(F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c) - 1), lambda a, b: a * b), zero, lambda a, b: a + b),
            F.aggregate(c, zero, lambda a, b: a + b * b)))
        sides = [upper_tail(spread), 2 * upper_tail(F.abs(runs_off)), 2 * upper_tail(F.abs(serial * F.sqrt(n)))]
        return F.least(F.lit(1.0), 3 * F.least(*[F.coalesce(s, F.lit(0.0)) for s in sides]))

    return let(codes, lambda c: let(middle, lambda b: let(F.length(value).cast("double"), lambda n: p_values(c, b, n))))


def long_with_digit(bare: Column) -> Column:
    return (F.length(bare) >= LONG) & bare.rlike("[0-9]")


def changes_like_a_key(bare: Column) -> Column:
    """Whether a string changes between lower case, upper case and digits, signs aside, as often as random ones do."""
    changes = F.regexp_count(F.regexp_replace(bare, "[^A-Za-z0-9]", ""), F.lit("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    least = F.when(F.length(bare) >= LONG, LEAST_CHANGES["long"]).otherwise(LEAST_CHANGES["short"])
    return changes >= least * F.length(bare)


def tested(text: Column) -> Column:
    """Other long unbroken strings with their group (encoding and length doubling) and p-value."""
    def tests(s: Column) -> Column:
        bare = F.translate(F.rtrim(s["value"], F.lit("=")), "-_", "+/")
        encoding = (F.when(F.lower(bare).rlike("^[0-9a-f]+$"), "hex").when(bare.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64"))
        return let(bare, lambda v: let(encoding, lambda e: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.concat_ws(":", e, F.length(F.bin(F.length(v))), F.when(~long_with_digit(v), "changing")).alias("group"),
            F.when(e == "hex", randomness(F.lower(v), ALPHABETS["hex"])).when(e == "base32", randomness(v, ALPHABETS["base32"]))
            .otherwise(randomness(v, ALPHABETS["base64"])).alias("p"))))

    def candidate(s: Column) -> Column:
        return let(F.rtrim(s["value"], F.lit("=")), lambda bare: long_with_digit(bare) | changes_like_a_key(bare))

    return F.transform(F.filter(spans(text, "random", CANDIDATE), candidate), tests)


def rejection_levels(p_values: DataFrame, share: float = REJECT_SHARE) -> dict[str, float]:
    """Per group the largest p-value at which randomness is rejected, by the step-up rule on binned p-values.

    A bin's lower end stands for its values' rank and its upper end for their
    size, so binning never rejects more than the rule allows.  The groups
    (encodings by doublings of length) and bins are few at any scale.
    """
    bins = p_values.groupBy("group", F.greatest(F.lit(-160), F.ceil(10 * F.log10(F.greatest("p", F.lit(1e-16))))).alias("bin")).count()
    all_in = Window.partitionBy("group")
    ranked = bins.withColumn("below", F.sum("count").over(all_in.orderBy("bin"))).withColumn("all", F.sum("count").over(all_in))
    level = F.pow(F.lit(10.0), F.col("bin") / 10)
    found = ranked.where(level <= F.col("below") / F.col("all") * share).groupBy("group").agg(F.max(level).alias("level"))
    return {r["group"]: r["level"] for r in found.collect()}


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", share: float = REJECT_SHARE) -> DataFrame:
    """Per row the secrets found (``found``, an array of kind, start and end, by start and then kind).

    Null and empty texts have none.  A random string that overlaps a known form is not reported again.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    place = "array<struct<kind:string,start:bigint,end:bigint>>"
    first = stored(docs.select(key, F.transform(known_forms(whole), lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(place).alias("known"),
                               tested(whole).alias("tested")), "secrets")
    levels = rejection_levels(first.select(F.explode("tested").alias("t")).select("t.*"), share)
    table = F.create_map(*[F.lit(x) for pair in sorted(levels.items()) for x in pair]) if levels else None

    def ordinary(s: Column) -> Column:
        return s["p"] <= F.coalesce(F.try_element_at(table, s["group"]), F.lit(-1.0)) if levels else F.lit(False)

    def new(s: Column) -> Column:
        return ~ordinary(s) & ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))

    random = F.transform(F.filter("tested", new), lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(place)
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    ordered = F.sort_array(F.transform(F.concat("known", random), lambda s: F.struct(s["start"], rank[s["kind"]], s["end"], s["kind"].alias("kind"))))
    return first.select(key, F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(place).alias("found"))


def digest(found: DataFrame) -> DataFrame:
    """Counts per known form, the hash of those spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(among: tuple[str, ...]) -> Column:
        wanted = F.filter("found", lambda s: s["kind"].isin(*among))
        return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, FORMS), F.sha2(listed(tuple(FORMS)), 256).alias("base_sha256"), listed(KINDS).alias("spans"))
