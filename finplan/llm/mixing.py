"""Mixing of sources to target weights, in blocks of equal size.

The words of all texts are shared out among the sources by weight; a source
gives at most a fixed number of times what it has, and what it cannot give
goes to the others by weight.  Every source gives whole passes first.  What is
left of the targets makes a fixed number of blocks, for which the sources compete
by highest quotients: a source that holds ``k`` blocks bids what it has to give
over ``2 k + 1`` for the next one (Sainte-Lague).  A source with less than a block
left to give takes no part and gives one shorter block.

A source's documents, in seeded order, are cut into shards of many blocks, and the
source's blocks are shared out among these in the same way.  A shard's quota of
blocks is then spread evenly over it from a seeded start.

Sources are reported by name; a null source is one of its own, the last.
Documents without words are never taken.  The same rows and seed give the same
mix, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.columns import let, stored
from finplan.llm.texts import WORD

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20
SHARD_DOCUMENTS = 5_000


def preceding(df: DataFrame, order: Sequence[Column], **sums: Column) -> DataFrame:
    """Add totals over all rows that come before each row in an order without ties; no task holds all rows."""
    ranged = stored(df.repartitionByRange(*order).withColumn("_range_", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy("_range_").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.orderBy("_range_").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranged.groupBy("_range_").agg(*[F.sum(c).alias(n) for n, c in sums.items()]).select(
        "_range_", *[F.coalesce(F.sum(n).over(ranges), F.lit(0)).alias(f"_of_{n}") for n in sums])
    within = ranged.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(n) for n, c in sums.items()])
    return within.join(offsets, "_range_").select(*df.columns, *[(F.col(n) + F.col(f"_of_{n}")).alias(n) for n in sums])


def apportion(parties: DataFrame, name: str, votes: str, seats: Column, within: str | None = None) -> DataFrame:
    """Add ``quota``: the seats each party wins by highest quotients of its votes and 1, 3, 5, ...; ties by name.

    ``within`` names a column whose groups each share out ``seats`` of their own.
    Most seats are certain, so only those near the last quotient that wins are
    ranked, about two for each party.
    """
    groups = [within] if within else []
    totals = parties.groupBy(*groups).agg(F.sum(votes).cast("double").alias("_votes_"), F.count("*").alias("_parties_"))
    totals = totals.withColumnRenamed(within, "_group_") if within else totals
    joined = parties.join(totals, F.col(within).eqNullSafe(F.col("_group_")) if within else F.lit(True)).drop("_group_")

    def at(shift: Column) -> Column:
        return F.coalesce(F.floor(F.try_divide(F.col(votes) * (seats + shift), F.col("_votes_")) + 0.5), F.lit(0))

    bounds = joined.withColumn("_sure_", F.greatest(F.lit(0).cast("long"), at(-F.col("_parties_") / 2) - 1)).withColumn(
        "_most_", at(F.col("_parties_") / 2) + 1)
    bounds = stored(bounds.withColumn("_seats_", seats.cast("long")), "apportionment")
    sure = bounds.groupBy(*groups).agg(F.sum("_sure_").alias("_given_"))
    sure = sure.withColumnRenamed(within, "_group_") if within else sure
    open_ = bounds.where(F.col(votes) > 0).select(*groups, name, "_seats_", F.explode(F.sequence(F.col("_sure_") + 1, F.col("_most_"))).alias("_seat_"), votes)
    order = [(F.col(votes) / (2 * F.col("_seat_") - 1)).desc(), F.col(name).asc_nulls_last(), F.col("_seat_")]
    if within:
        ranked = open_.withColumn("_ahead_", F.row_number().over(Window.partitionBy(within).orderBy(*order)) - 1)
    else:
        ranked = preceding(open_, order, _ahead_=F.lit(1))
    ranked = ranked.join(sure, F.col(within).eqNullSafe(F.col("_group_")) if within else F.lit(True))
    won = ranked.where(F.col("_ahead_") < F.col("_seats_") - F.col("_given_")).groupBy(*groups, name).agg(F.count("*").alias("_won_"))
    won = won.withColumnsRenamed({c: f"_of_{c}" for c in (*groups, name)})
    same = F.lit(True)
    for c in (*groups, name):
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return bounds.join(won, same, "left").select(*parties.columns, (F.col("_sure_") + F.coalesce("_won_", F.lit(0))).alias("quota"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """One row per source with ``source_size`` and ``target``.

    Sources fill up in the order of their limit per weight, so the level at
    which the rest share by weight is found from the sources before each.
    """
    by_name = F.col("source").asc_nulls_last()
    named = preceding(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), [by_name], _place_=F.lit(1))
    sources = named.select("source", "source_size", (F.col("source_size") * most_passes).alias("_limit_"), F.element_at(
        F.array(*map(F.lit, weights)), (F.col("_place_") % len(weights) + 1).cast("int")).cast("double").alias("weight"))
    filled = preceding(sources, [F.col("_limit_") / F.col("weight"), by_name], _full_=F.col("_limit_"), _used_=F.col("weight"))
    filled = stored(filled, "levels")
    size, weight = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (F.lit(size) - F.col("_full_")) / (F.lit(weight) - F.col("_used_"))
    shared = filled.agg(F.max(F.when(level * F.col("weight") <= F.col("_limit_"), level))).first()[0]
    limit = F.col("_limit_").cast("double")
    return filled.select("source", "source_size", (limit if shared is None else F.least(limit, F.lit(shared) * F.col("weight"))).alias("target"))


def source_quotas(targets: DataFrame, block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per source its whole ``passes``, and the number (``quota``) and ``length`` of the blocks it gives besides, out of how many ``shards``."""
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    split = stored(targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "passes")
    competing = split.where(F.col("rest") >= block)
    seats = round((competing.agg(F.sum("rest")).first()[0] or 0) / block)
    large = apportion(competing, "source", "rest", F.lit(seats)).withColumn("length", F.lit(block).cast("long")).withColumn(
        "shards", F.greatest(F.lit(1), F.round(F.col("source_size") / shard_words)).cast("long"))
    small = split.where(F.col("rest") < block).withColumn("quota", (F.col("rest") >= 0.5).cast("long")).withColumn(
        "length", F.greatest(F.lit(1), F.ceil("rest")).cast("long")).withColumn("shards", F.lit(1).cast("long"))
    return large.unionByName(small).drop("rest")


def chosen_words(start: Column, words: Column, quota: Column, blocks: Column, length: Column, seed: Column) -> Column:
    """Words of a document at ``start`` in its shard that lie in the ``quota`` of ``blocks`` selected there.

    Block ``j`` is selected when the running share ``(j * quota + seed) / blocks`` passes a whole number, which
    selects exactly ``quota``.  Words after the last block are left out.
    """
    def before(j: Column) -> Column:
        wide = "decimal(19,0)"  # the product of two counts of blocks may exceed 64 bits
        return F.call_function("div", j.cast(wide) * quota.cast(wide) + F.pmod(seed, blocks), blocks.cast(wide))

    def up_to(at: Column) -> Column:
        at = F.least(at, blocks * length)
        return let(F.floor(at / length), lambda j: let(before(j), lambda done: done * length + (at - j * length) * (before(j + 1) - done)))

    return F.when((words > 0) & (quota > 0), up_to(start + words) - up_to(start)).otherwise(0)


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, key: str = "doc_id", source: str = "source", text: str = "text",
        seed: int = 17, block: int = BLOCK_WORDS, most_passes: int = MOST_PASSES,
        shard_documents: int = SHARD_DOCUMENTS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per document its ``size`` in words, its source's ``source_size`` and ``target``, and ``taken``, the words the mix takes.

    Words taken more than once count each time; no document gives more than
    ``most_passes`` times its size.  Repeated rows are mixed like different ones;
    rows without a key are next to each other in a source's order.
    ``shard_documents`` only bounds how many documents a task numbers at a time.
    """
    counted = docs.select(F.col(key), F.col(source).cast("string").alias("source"),
                          F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(counted, "sizes")
    pieces = max(1, round(sizes.count() / shard_documents))
    plan = stored(source_quotas(source_targets(sizes, weights, most_passes), block, shard_words), "quotas").withColumnRenamed("source", "_source_")

    order = F.xxhash64(F.lit(seed), F.col(key))
    place = F.shiftright(order, 32) + (1 << 31)
    placed = (sizes.withColumn("_order_", order).join(plan, F.col("source").eqNullSafe(F.col("_source_"))).drop("_source_")
              .withColumn("shard", F.shiftright(place * F.col("shards"), 32)).withColumn("_piece_", F.shiftright(place * pieces, 32)))
    streams = stored(placed.groupBy("source", "shard", "_piece_").agg(
        F.sum("size").alias("_size_"), *[F.first(c).alias(c) for c in ("quota", "length")]), "streams")
    earlier = Window.partitionBy("source", "shard").orderBy("_piece_").rowsBetween(Window.unboundedPreceding, -1)
    starts = streams.select(F.col("source").alias("_source_"), F.col("shard").alias("_shard_"), F.col("_piece_").alias("_of_"),
                            F.coalesce(F.sum("_size_").over(earlier), F.lit(0)).alias("_before_"))

    shards = streams.groupBy("source", "shard").agg(F.sum("_size_").alias("_size_"), F.first("quota").alias("_quota_"), F.first("length").alias("length"))
    whole = shards.groupBy(F.col("source").alias("_source_")).agg(F.sum(F.floor(F.col("_size_") / F.col("length"))).alias("_whole_"))
    # A shard's last, shorter block counts only where the source can't do without.
    exact = F.col("_size_") / F.col("length")
    shards = shards.join(whole, F.col("source").eqNullSafe(F.col("_source_"))).withColumn(
        "blocks", F.when(F.col("_whole_") >= F.col("_quota_"), F.floor(exact)).otherwise(F.ceil(exact))).drop("_source_", "_whole_")
    quotas = apportion(shards, "shard", "blocks", F.col("_quota_"), within="source").select(
        F.col("source").alias("_in_"), F.col("shard").alias("_own_"), F.col("quota").alias("_blocks_won_"), "blocks")

    running = (Window.partitionBy("source", "shard", "_piece_").orderBy("_order_", F.col(key), "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = placed.withColumn("_within_", F.sum("size").over(running) - F.col("size"))
    joined = (numbered.join(starts, F.col("source").eqNullSafe(F.col("_source_")) & (F.col("shard") == F.col("_shard_")) & (F.col("_piece_") == F.col("_of_")))
              .join(quotas, F.col("source").eqNullSafe(F.col("_in_")) & (F.col("shard") == F.col("_own_"))))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source"), F.col("shard")), F.lit(1 << 30))
    taken = F.col("passes") * F.col("size") + chosen_words(
        F.col("_before_") + F.col("_within_"), F.col("size"), F.col("_blocks_won_"), F.greatest(F.col("blocks"), F.lit(1)), F.col("length"), start)
    return joined.select(key, "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
