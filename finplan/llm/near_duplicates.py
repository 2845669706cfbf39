"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles, found exactly.

1. Every text becomes a set of hashed shingles.  Texts with equal sets form one
   class, so copies are carried once from here on.
2. Two sets that reach the similarity share a shingle among the first quarter
   of either, in any order common to all, and one more for every further
   shingle that is looked at.  The order puts shingles that many texts share
   last, so few lists of texts with a common shingle are long.
3. The texts of such a list meet in the group of the list's smallest class.
   Lists of one family of near copies mostly share that class, so a family
   forms few groups rather than all its pairs.  As linked sets share several
   lists, each set may leave the groups it shares the fewest lists with.  Large
   groups are cut into blocks, each with a copy of the smallest class.  Sets
   that a block links with it are connected already, so only the others are
   compared across blocks, every two blocks by a task of their own.
4. Within a group, a T-occurrence search in the manner of DivideSkip finds the
   sets with the required overlap: the short inverted lists of a set are
   merged, the longest ones are only probed for the few candidates left.
5. The links that connect a group, at most one per member, are joined to
   components across groups.

A text with fewer words than a shingle has all its words as its one shingle.  A
text without words, or a null one, has an empty set and no links.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.columns import stored
from finplan.llm.texts import once_per_worker, ship
from finplan.workers import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 75
CACHED_WORDS = 400_000
#: Shingles seen this often among ``COUNTED_AT_ONCE`` take part in the count of common ones.
COMMON_IN_CHUNK = 4
COUNTED_AT_ONCE = 2_000_000
#: The order knows the frequency of so many of the most common shingles; the others come first, by hash.
RANKED = 1 << 18
BLOCK_MEMBERS = 2_000
#: Leading shingles go to so many buckets at least, and to more once a bucket would hold more shingles than the second number.
BUCKET_BITS = 12
BUCKET_SHINGLES = 1_000_000
#: Shingles looked at beyond the first quarter, as a share of the set in percent.
FURTHER = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        code = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(self) < CACHED_WORDS:
            self[word] = code
        return code


def shingle_set(text: bytes, known: WordHashes, n: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashed shingles of a text in rising order; letters A to Z count as a to z."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ codes[k:len(codes) - width + k + 1]) * _ODD
        out ^= out >> np.uint64(29)
    return np.unique(out * _MIX)


def class_of(shingles: np.ndarray) -> int:
    """A 63-bit name of a shingle set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little") >> 1


def least_overlap(a: int | np.ndarray, b: int | np.ndarray, similarity: int) -> np.ndarray:
    """The smallest intersection with which sets of these sizes reach the similarity in percent."""
    return -(-similarity * (np.asarray(a) + b) // (100 + similarity))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield from zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist())


def survey(docs: DataFrame, n: int) -> DataFrame:
    """Per text its key, set size and class; and, in rows without a key, counts of shingles that recur nearby."""
    key = docs.columns[0]
    known = ship(docs, None)

    def run(batches):
        hashes = once_per_worker(known, lambda _: WordHashes())
        keys, sizes, classes, held, amount = [], [], [], [], 0

        def told():
            value, count = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, int))
            value, count = value[count >= COMMON_IN_CHUNK].view(np.int64), count[count >= COMMON_IN_CHUNK]
            return pa.RecordBatch.from_arrays([
                pa.array(keys + [None] * len(value), type=key_type),
                pa.array(np.concatenate([np.array(sizes, np.int64), count])),
                pa.array(np.concatenate([np.array(classes, np.int64), value]))], names=[key, "n_shingles", "class"])

        for name, text in _texts(batches):
            s = shingle_set(text, hashes, n)
            keys.append(name)
            sizes.append(len(s))
            classes.append(class_of(s))
            held.append(s)
            amount += len(s)
            if amount >= COUNTED_AT_ONCE or len(keys) >= 100_000:
                yield told()
                keys, sizes, classes, held, amount = [], [], [], [], 0
        yield told()

    key_type = pa.int64()
    return docs.mapInArrow(run, f"`{key}` bigint, n_shingles bigint, class bigint")


def bucket_bits(shingles: int) -> int:
    """How many bits of a shingle's hash name its bucket when the texts have so many shingles."""
    return min(31, max(BUCKET_BITS, (shingles // BUCKET_SHINGLES).bit_length()))


def first_shingles(docs: DataFrame, common: np.ndarray, n: int, similarity: int, bits: int) -> DataFrame:
    """The leading shingles of each class, packed by bucket: the class and the 32 bits of the shingle's hash after the bucket's.

    Different shingles that agree in all these bits only bring more sets together.
    """
    shipped = ship(docs, common)
    known = ship(docs, None)

    def run(batches):
        hashes = once_per_worker(known, lambda _: WordHashes())
        common = shipped.value["value"]
        by_value = np.argsort(common)
        in_order = common[by_value]
        met: set[int] = set()
        held, amount = [], 0

        def packed():
            shingles, classes = np.concatenate([h for h, _ in held]), np.repeat([c for _, c in held], [len(h) for h, _ in held])
            bucket = (shingles >> np.uint64(64 - bits)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            shingles, classes, bucket = (shingles[order] >> np.uint64(32 - bits)).astype(np.uint32), classes[order], bucket[order]
            starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            cuts = list(zip(starts, [*starts[1:], len(bucket)]))
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts]), *(pa.array([v[a:b].tobytes() for a, b in cuts], type=pa.binary()) for v in (shingles, classes))],
                names=["bucket", "shingles", "classes"])

        for _, text in _texts(batches):
            s = shingle_set(text, hashes, n)
            if not len(s) or (name := class_of(s)) in met:
                continue
            if len(met) < 1_000_000:
                met.add(name)
            few = len(s) - -(-similarity * len(s) // 100) + 1 + FURTHER * len(s) // 100
            if len(in_order):
                at = np.minimum(np.searchsorted(in_order, s), len(in_order) - 1)
                rank = np.where(in_order[at] == s, by_value[at] + 1, 0)
                s = s[np.argsort(rank, kind="stable")]
            held.append((s[:few], np.int64(name)))
            amount += len(held[-1][0])
            if amount >= 1_000_000:
                yield packed()
                held, amount = [], 0
        if held:
            yield packed()

    return docs.mapInArrow(run, "bucket int, shingles binary, classes binary")


def shared_lists(packed: DataFrame) -> DataFrame:
    """For every class the smallest classes (``hub``) of the lists it shares with others, and the number of such ``lists``.

    Packed lists arrive bucket by bucket.  Of the lists taken in, only each
    shingle's hub is kept, and only until its bucket ends, so memory grows
    neither with the length of a list nor with the number of buckets.
    """
    def run(batches):
        held, amount = [], 0
        kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)  # shingle, hub, whether the hub is counted

        def flush(kept):
            shingle, name = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            order = np.lexsort([name, shingle])
            shingle, name = shingle[order], name[order]
            new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])])
            shingle, name = np.concatenate([kept[0], shingle[new]]), np.concatenate([kept[1], name[new]])
            counted = np.concatenate([kept[2], np.zeros(len(name) - len(kept[2]), bool)])
            order = np.argsort(shingle, kind="stable")
            shingle, name, counted = shingle[order], name[order], counted[order]
            first = np.concatenate([[True], shingle[1:] != shingle[:-1]])
            at = np.cumsum(first) - 1
            hub = name[first][at]
            others = hub != name
            shared = np.bincount(at, others) > 0
            member = others | (first & shared[at] & ~counted)
            pairs, lists = np.unique(np.column_stack([hub[member], name[member]]), axis=0, return_counts=True)
            out = pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(lists)], names=["hub", "class", "lists"])
            return (shingle[first], name[first], counted[first] | shared), out

        for batch in batches:
            for bucket, shingles, classes in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                own = np.frombuffer(shingles.as_buffer(), np.uint32).astype(np.int64) | bucket << 32
                held.append((own, np.frombuffer(classes.as_buffer(), np.int64)))
                amount += len(own)
                if amount >= 4_000_000:
                    kept, out = flush(kept)
                    unfinished = kept[0] >> 32 == bucket
                    kept = tuple(k[unfinished] for k in kept)
                    held, amount = [], 0
                    yield out
        if held:
            yield flush(kept)[1]

    found = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "hub bigint, class bigint, lists bigint")
    return found.groupBy("hub", "class").agg(F.sum("lists").alias("lists"))


def needed_groups(shared: DataFrame, sizes: DataFrame, similarity: int) -> DataFrame:
    """Leave out each class's groups with the fewest shared lists, as many as no link can depend on.

    Linked sets share one list more than ``FURTHER`` percent of the smaller
    set.  What two sets leave out together stays within that, as their sizes
    differ by the similarity at most.
    """
    free = F.floor((F.col("n_shingles") * FURTHER / 100 - 1) * similarity / (100 + similarity))
    fewest = Window.partitionBy("class").orderBy("lists", F.desc("hub"))
    told = shared.join(sizes, "class").withColumn("_left_", F.sum("lists").over(fewest.rowsBetween(Window.unboundedPreceding, 0)))
    return told.where(F.col("_left_") > F.greatest(free, F.lit(0))).drop("_left_", "lists", "n_shingles")


def search(sets: list[np.ndarray], similarity: int, split: int = 0) -> list[tuple[int, int]]:
    """Links that connect the sets as all their links would, as pairs of positions.

    With ``split``, only links between the first ``split`` sets and the others are sought.
    """
    size = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    _, code = np.unique(every, return_inverse=True)
    order = np.argsort(code, kind="stable")
    lists, owners = code[order], owner[order]
    start = np.searchsorted(lists, np.arange(lists[-1] + 2))
    length = np.diff(start)
    ends = np.concatenate([[0], np.cumsum(size)])
    root = np.arange(len(sets))
    links = []
    for x in range(max(1, split), len(sets)):
        own = code[ends[x]:ends[x + 1]]
        own = own[length[own] > 1]
        least = -(-similarity * size[x] // 100)
        if len(own) < least:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        # The longer half of what the threshold leaves free is probed rather than merged.
        long = int(min(least - 1, max(0, len(own) - 1), least // 2 + 1))
        short, probed = own[:len(own) - long], own[len(own) - long:]
        merged = np.concatenate([owners[start[c]:start[c + 1]] for c in short])
        count = np.bincount(merged, minlength=len(sets))[:split or x]
        left = np.flatnonzero((count >= least - long) & (root[:len(count)] != root[x]))
        if not len(left):
            continue
        count = count[left]
        for c in probed:
            found = owners[start[c]:start[c + 1]]
            at = np.minimum(np.searchsorted(found, left), len(found) - 1)
            count += found[at] == left
        for y in left[count >= least_overlap(size[x], size[left], similarity)]:
            if root[x] != root[y]:
                links.append((x, int(y)))
                root[root == root[x]] = root[y]
    return links


def apart_from(first: int, sets: int, links: list[tuple[int, int]]) -> list[int]:
    """The positions that no chain of links connects with the first one."""
    near: dict[int, list[int]] = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    met, todo = {first}, [first]
    while todo:
        new = [x for x in near.get(todo.pop(), []) if x not in met]
        met.update(new)
        todo += new
    return [x for x in range(sets) if x not in met]


def group_links(members: DataFrame, n: int, similarity: int) -> DataFrame:
    """Search each part of a group for links between the classes ``a`` and ``b``.

    ``members`` has hub, part, half, class and text.  A part is one block of a
    group, or compares two of them, its halves 0 and 1.  Where half is -1, rows
    without ``b`` also name the classes that the part does not connect with the hub.
    """
    known = ship(members, None)

    def run(batches):
        hashes = once_per_worker(known, lambda _: WordHashes())

        def solve(hub, group):
            names, halves, sets = zip(*group)
            split = halves.index(1) if 1 in halves and 0 in halves else 0
            links = search(list(sets), similarity, split) if len(group) > 1 else []
            apart = apart_from(names.index(hub), len(names), links) if halves[0] < 0 else []
            return [(hub, names[a], names[b]) for a, b in links] + [(hub, names[x], None) for x in apart]

        def told(found):
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema=schema)

        key, group = None, []
        for batch in batches:
            out = []
            hubs, parts, halves, names = (batch.column(i).to_pylist() for i in range(4))
            texts = batch.column(4).cast(pa.binary())
            for i, new in enumerate(zip(hubs, parts)):
                if new != key:
                    out += solve(key[0], group) if group else []
                    key, group = new, []
                if group and group[-1][:2] == (names[i], halves[i]):
                    continue  # a repeated row
                s = shingle_set(texts[i].as_py(), hashes, n)
                if class_of(s) == names[i]:  # rows that share a key may hold different texts
                    group.append((names[i], halves[i], s))
            yield told(out)
        if group:
            yield told(solve(key[0], group))

    schema = pa.schema([("hub", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
    ordered = members.repartition("hub", "part").sortWithinPartitions("hub", "part", "half", "class")
    return ordered.select("hub", "part", "half", "class", "text").mapInArrow(run, "hub bigint, a bigint, b bigint")


def block_of(blocks: str) -> Column:
    """The block, from 0, that a class belongs to."""
    return F.pmod(F.xxhash64("class"), F.col(blocks)).cast("int")


def in_blocks(groups: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """Each group's members by block; in groups of several blocks the hub is in every one, and half is -1."""
    blocks = groups.groupBy("hub").agg(F.count("*").alias("members")).where("members > 1").select(
        "hub", F.ceil(F.col("members") / block).cast("int").alias("blocks"))
    own = groups.join(blocks, "hub").where("blocks = 1 or class != hub").withColumn("own", block_of("blocks"))
    hubs = blocks.where("blocks > 1").join(sizes.withColumnRenamed("class", "hub"), "hub").withColumn("class", F.col("hub")).withColumn(
        "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return own.select(*groups.columns, "blocks", "own").unionByName(hubs.select(*groups.columns, "blocks", "own")).select(
        *groups.columns, F.col("own").cast("string").alias("part"), F.when(F.col("blocks") > 1, -1).otherwise(0).alias("half"))


def across_blocks(groups: DataFrame, apart: DataFrame, block: int) -> DataFrame:
    """Members not yet connected with their hub, ``apart``, set against one another and against the rest of their group.

    Both kinds are cut into blocks, numbered through with the first kind in
    front, and a part compares two blocks of which one at least is of that kind.
    """
    told = groups.join(apart.withColumn("apart", F.lit(True)), ["hub", "class"], "left")
    counts = told.groupBy("hub").agg(F.count("apart").alias("_apart_"), F.count("*").alias("_all_")).where("_apart_ > 0").select(
        "hub", F.ceil(F.col("_apart_") / block).cast("int").alias("front"),
        F.ceil((F.col("_all_") - F.col("_apart_")) / block).cast("int").alias("back"))
    own = F.when(F.col("apart"), block_of("front")).otherwise(F.col("front") + block_of("back"))
    last = F.when(F.col("apart"), F.col("front") + F.col("back")).otherwise(F.col("front")) - 1
    return told.join(counts, "hub").select(*groups.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        *groups.columns, F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
        (F.col("own") > F.col("other")).cast("int").alias("half"))


def connected(links: DataFrame) -> DataFrame:
    """Components of a graph as ``node`` and ``root``, its smallest node; nodes without links are left out.

    Alternates two steps until nothing changes: every node passes its larger
    neighbours to its smallest one, then its smaller ones.  Each round is
    written to the shared folder.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    edges, before = stored(tidy(links.toDF("u", "v")), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = tidy(smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")))
        small = smallest(large)
        edges = stored(tidy(small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v")))), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Per row ``n_shingles`` and ``component_id``, the smallest key it is linked with, directly or through others.

    Keys are whole numbers.  Rows with a null key are left out; rows that repeat
    a key are reported each, with the sizes of their own texts.
    """
    ship_package()
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), F.coalesce(text, F.lit("")).alias("text"))
    seen = stored(survey(docs, n), "shingles")
    common = (seen.where(F.col(key).isNull()).groupBy("class").agg(F.sum("n_shingles").alias("count"))
              .orderBy(F.desc("count"), "class").limit(RANKED).toArrow())
    ranked = common["class"].to_numpy()[::-1].astype(np.int64).view(np.uint64)
    named = seen.where(F.col(key).isNotNull())

    one_each = named.where("n_shingles > 0").groupBy("class").agg(F.min(key).alias(key), F.min("n_shingles").alias("n_shingles"))
    bits = bucket_bits(named.agg(F.sum("n_shingles")).first()[0] or 0)
    leading = first_shingles(docs, ranked, n, similarity, bits)
    groups = stored(needed_groups(shared_lists(leading), one_each, similarity), "groups")
    first = stored(group_links(docs.join(in_blocks(groups, one_each.drop("n_shingles"), block), key), n, similarity), "links")
    links, apart = first.where("b is not null"), first.where("b is null").select("hub", F.col("a").alias("class"))
    if not apart.isEmpty():
        links = links.unionByName(group_links(docs.join(across_blocks(groups, apart, block), key), n, similarity))
    components = connected(links.select("a", "b"))

    rooted = named.join(components, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class"))
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min(key).alias("least"))
    return rooted.join(least, "root", "left").select(
        key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col(key)).alias("component_id"))
