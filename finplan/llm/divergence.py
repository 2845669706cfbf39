"""How far the sources of a language differ in their use of words.

For every language the terms that enough documents use form its vocabulary.
Each source, and the language as a whole, gives every term a smoothed share in
thousand-millionths.  Two sources differ by the sum of the distances between
their shares.

Most terms are rare, so most sources count few different numbers.  The
vocabulary is therefore put in an order in which terms with equal counts stand
next to each other, and cut into segments.  Within a segment each source is a
short list of runs of one count.  For two sources the run borders are
intersected, and the distance of each piece is multiplied by its length, which
gives the exact sum over all terms without visiting each.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.columns import stored
from finplan.workers import ship_package

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
WHOLE = 1_000_000_000
SMOOTHING = 5
SEGMENT_TERMS = 16_384
#: So many sources are compared with so many others by one task at a time.
BLOCK_SOURCES = 128
COUNTED_AT_ONCE = 400_000
#: Bytes that separate terms: all of ASCII but the letters.
_BREAKS = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalpha()), b" " * 76)


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term its ``uses`` and the number of ``documents`` that have it, counted nearby first.

    Every group also has the empty term, which no text contains, so that a group without terms is not lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict = {}
        documents: dict = {}

        def told():
            for group, counts in uses.items():
                terms, seen = list(counts), documents[group]
                yield pa.RecordBatch.from_arrays([
                    pa.array([group[0]] * len(terms)), pa.array([group[1]] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([counts[t] for t in terms], pa.int64()), pa.array([seen[t] for t in terms], pa.int64())],
                    names=["lang", "source", "term", "uses", "documents"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                langs, sources = part.column(0).to_pylist(), part.column(1).to_pylist()
                for group, text in zip(zip(langs, sources), part.column(2).cast(pa.binary()).to_pylist()):
                    if group not in uses:
                        uses[group], documents[group] = Counter({b"": 0}), Counter({b"": 0})
                    terms = text.translate(_BREAKS).lower().split()
                    uses[group].update(terms)
                    documents[group].update(set(terms))
                if sum(map(len, uses.values())) > COUNTED_AT_ONCE:
                    yield from told()
                    uses, documents = {}, {}
        yield from told()

    ship_package()
    counted = docs.mapInArrow(run, "lang string, source string, term string, uses long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in thousand-millionths, from 1; exact for counts of any size."""
    wide = "decimal(38,0)"
    part = F.lit(WHOLE).cast("decimal(10,0)") * (uses.cast("decimal(19,0)") + F.lit(SMOOTHING).cast("decimal(2,0)"))
    return F.lit(1) + F.call_function("div", part.cast(wide), (F.greatest(total + SMOOTHING * terms, F.lit(1))).cast(wide))


def runs(vocabulary: DataFrame, segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """The run-length columns of all sources that use a term of a segment: ends of runs and their counts.

    ``vocabulary`` has one row per language and term with ``counts``, an array of
    (source, uses).  A row without a source tells each segment's length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, lang, terms, columns = 0, None, 0, {}

        def told():
            ends, uses = [[terms]], [[0]]
            for at, count in columns.values():
                at, count = np.array(at), np.array(count)
                # A column is zero between the terms that the source uses.
                starts = np.concatenate([at, at + 1, [0]])
                values = np.concatenate([count, np.zeros(len(at) + 1, np.int64)])
                order = np.lexsort([np.arange(len(starts)) >= len(at), starts])
                starts, values = starts[order], values[order]
                first = np.append(True, starts[1:] != starts[:-1]) & (starts < terms)
                starts, values = starts[first], values[first]
                change = np.append(True, values[1:] != values[:-1])
                ends.append(np.append(starts[change][1:], terms))
                uses.append(values[change])
            n = len(ends)
            return pa.RecordBatch.from_arrays([
                pa.array([lang] * n), pa.array([part] * n, pa.int32()), pa.array([None, *columns], pa.string()),
                pa.array(ends, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int64()))], names=["lang", "part", "source", "ends", "uses"])

        for batch in batches:
            for own, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != lang or terms == segment_terms:
                    if terms:
                        yield told()
                    part, lang, terms, columns = part + 1, own, 0, {}
                for c in counts:
                    at, count = columns.setdefault(c["source"], ([], []))
                    at.append(terms)
                    count.append(c["uses"])
                terms += 1
        if terms:
            yield told()

    ship_package()
    # Terms of few sources sort next to others that the same sources use equally often.
    few = F.slice("counts", 1, 3)
    ordered = vocabulary.repartitionByRange(F.col("lang"), few).sortWithinPartitions("lang", "counts")
    found = ordered.select("lang", "counts").mapInArrow(run, "lang string, part int, source string, ends array<int>, uses array<long>")
    return found.select("lang", F.struct(F.spark_partition_id().alias("task"), "part").alias("segment"), "source", "ends", "uses")


def distances(columns: DataFrame) -> DataFrame:
    """Sums of distances between the sources of a segment, each pair once.

    ``columns`` has lang, segment, pair of blocks, half (0 or 1; 2 if the pair is one block), source, ends and shares.
    """
    def compare(table: pa.Table) -> pa.Table:
        names, half = table["source"].to_pylist(), table["half"].to_numpy()
        ends = [np.asarray(v.values) for v in table["ends"]]
        shares = [np.asarray(v.values) for v in table["shares"]]
        a, b, value = [], [], []
        for i in range(len(names)):
            for j in (range(i) if half[i] == 2 else np.flatnonzero(half == 1) if half[i] == 0 else ()):
                borders = np.union1d(ends[i], ends[j])
                apart = np.abs(shares[i][np.searchsorted(ends[i], borders)] - shares[j][np.searchsorted(ends[j], borders)])
                # The rows of a group come in any order, but a pair must have the same name in every segment.
                a.append(min(names[i], names[j]))
                b.append(max(names[i], names[j]))
                value.append(int(apart @ np.diff(borders, prepend=0)))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(a), pa.string()), "a": pa.array(a, pa.string()),
                         "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})

    ship_package()
    return (columns.groupBy("lang", "segment", "blocks").applyInArrow(compare, "lang string, a string, b string, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      segment_terms: int = SEGMENT_TERMS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """Per language and source: its distance from every other source, and the terms it favours most.

    Rows with ``part`` ``pair`` name another source of the language in ``item``;
    those with ``term`` name a term that the source uses more than the language
    does, up to ``top_terms``.  ``rank`` counts from the largest ``value``, equal
    ones by ``item``.

    Null texts, languages and sources count as empty ones.  Only A to Z are
    lower-cased.  Repeated rows are documents of their own.  A language whose
    terms are all rare has distances of 0 and no terms; one with a single source
    has no pairs.
    """
    rows = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = stored(term_counts(rows), "term-counts")
    vocabulary = stored(
        counts.where("term != ''").groupBy("lang", "term").agg(
            F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("counts"),
            F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents), "vocabulary")
    used = vocabulary.select("lang", "term", F.col("uses").alias("all_uses"), F.inline("counts"))

    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = stored(counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0, ["total", "terms", "lang_total"]), "groups")

    columns = stored(runs(vocabulary, segment_terms), "runs")
    # Every source takes part in every segment, also where it uses none of the terms, and in one of no terms.
    segments = columns.where("source IS NULL").select("lang", "segment", F.col("ends")[0].alias("length")).unionByName(
        groups.select("lang").distinct().select("lang", F.struct(F.lit(-1).alias("task"), F.lit(0).alias("part")).alias("segment"), F.lit(0).alias("length")))
    sources = groups.groupBy("lang").agg(F.ceil(F.count("*") / block_sources).cast("int").alias("_blocks_"))
    own = F.pmod(F.xxhash64("source"), F.col("_blocks_")).cast("int")
    filled = (groups.join(sources, "lang").withColumn("own", own).join(segments, "lang")
              .join(columns.where("source IS NOT NULL"), ["lang", "segment", "source"], "left"))
    told = filled.select(
        "lang", "segment", "source", "own", "_blocks_", F.coalesce("ends", F.array("length")).alias("ends"),
        F.transform(F.coalesce("uses", F.array(F.lit(0).cast("long"))), lambda u: share(u, F.col("total"), F.col("terms"))).alias("shares"))
    blocks = told.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks_") - 1))).select(
        "lang", "segment", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("blocks"),
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("half"), "source", "ends", "shares")
    apart = stored(distances(blocks), "distances")
    pairs = apart.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionByName(
        apart.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"))

    favoured = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        (share(F.col("uses"), F.col("total"), F.col("terms")) - share(F.col("all_uses"), F.col("lang_total"), F.col("terms"))).alias("value")
    ).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(by_value).alias("rank")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked).unionByName(
        favoured.select("lang", "source", F.lit("term").alias("part"), "item", "value", ranked).where(F.col("rank") <= top_terms))
