"""Distances between sources against a plain count over all terms."""

from __future__ import annotations

import random

import plain
from finplan.llm import divergence


def made_up(seed: int, n: int) -> list[tuple]:
    """Documents of three languages in uneven sources, some columns null."""
    pick = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ka", "Lo", "mé", "中") for b in "aeiou" for c in ("", "n", "st")]
    rows = []
    for i in range(n):
        lang = pick.choice(["en", "en", "de", None])
        source = pick.choice([None, "", "big", "big", "big", f"s{pick.randrange(9)}"])
        text = " ".join(pick.choice(words[: 20 + 40 * (i % 2)]) + pick.choice(["", ",", "7x", "_"]) for _ in range(pick.randrange(30)))
        rows.append((text if i % 17 else None, lang, source))
    return rows + rows[:5] + [("only rare terms here", "xx", "a"), ("more rare terms", "xx", "b"), ("", "yy", "alone"), ("kan " * 50_000, "en", "big")]


def test_distances_equal_a_plain_count(spark):
    rows = made_up(1, 400)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS value", "2 AS rank").repartition(3)
    for options in ({}, {"segment_terms": 7, "block_sources": 3}):
        got = [tuple(r) for r in divergence.source_divergence(docs, least_documents=5, top_terms=9, **options).collect()]
        assert len(got) == len(set(got)) and set(got) == plain.divergence(rows, 5, 9)


def test_distances_do_not_depend_on_the_order_of_rows(spark):
    x, y, z = ("x", [2, 3], [10, 40]), ("y", [3], [30]), ("z", [1, 3], [5, 50])
    orders = [(x, y, z), (z, y, x), (y, x, z)]
    rows = [("en", segment, "0-0", 2, *source) for segment, order in enumerate(orders) for source in order]
    columns = spark.createDataFrame(rows, "lang string, segment int, blocks string, half int, source string, ends array<int>, shares array<long>")
    got = [tuple(r) for r in divergence.distances(columns.coalesce(1)).collect()]
    assert sorted(got) == [("en", "x", "y", 3 * 50), ("en", "x", "z", 3 * 55), ("en", "y", "z", 3 * 65)]


def test_empty_tables_have_no_distances(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
