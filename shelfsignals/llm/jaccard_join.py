"""Documents whose word shingles overlap by a Jaccard similarity, as an exact set join.

A document can only reach the required overlap T with another if one of its n - T + 1 rarest
shingles is shared, so only these short inverted lists are merged across the cluster. They gather
documents that could link in families, whose whole sets then move once, to a task that runs a
T-occurrence search over them: short lists are merged, the longest ones are probed by binary search
for what the merge leaves within reach (DivideSkip). A task returns the links that connect its
documents, never all their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsignals.llm.common import saved
from shelfsignals.llm.components import components
from shelfsignals.llm.tokens import SPACED, Words, mix, shingles, slices, split_words

#: A shingle is common when it lies in this share of the documents, or in COMMON_LEAST of them.
COMMON_SHARE, COMMON_LEAST = 1e-4, 20
SLICE = 3_000_000
#: Lists with more documents are searched in tasks; up to this length their pairs are joined.
LIST = 128
#: Sets are indexed by their smallest hashes, a tenth of them at 90 percent. So many times that share of all
#: shingles, again the smallest, is counted exactly, so that most indexed shingles are among these.
COUNTED = 1.5
#: Shingles that a task holds of each of the two blocks that it compares.
BLOCK = 2_000_000
#: Most bits of a map of places; a map of so many takes 32 MB.
PLACES = 1 << 28


def _needed(n, percent: int):
    """Smallest overlap of a set of n with any set it links to."""
    return -(-percent * n // 100)


def places_taken(numbers: DataFrame) -> np.ndarray:
    """A map with one bit for each place, set where one of the ``numbers`` (longs, one column) falls.

    It is made in parts of 4 KB across the cluster and never has more than PLACES bits.
    """
    number = F.col(numbers.columns[0])
    places = min(PLACES, 1 << max(15, (16 * numbers.count()).bit_length()))
    place = number.bitwiseAND(F.lit(places - 1))
    # Dealt before they are aggregated: a map of each task's own numbers would be nearly empty.
    parts = (numbers.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(0x7FFF)).alias("bit"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    taken = np.zeros((places >> 15, 1 << 12), dtype=np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        taken[part] = np.frombuffer(bits, np.uint8)
    return taken.reshape(-1)


def may_hold(taken: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers fall on a place taken; true for all that the map was made of, and for few others."""
    place = numbers.astype(np.uint64) & np.uint64(8 * len(taken) - 1)
    return (taken[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _end(percent: int) -> np.uint64:
    """Shingles with hashes below this are counted in full. As signed numbers, these start from 0."""
    return np.uint64(min(COUNTED * (100 - percent) / 100, 0.5) * 2 ** 64)


def repeated_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``shingle, n``: shingles of two or more documents, with their number.

    Those with the smallest hashes are counted in full. Of the others, every task names those that
    occur twice among each SLICE of its own.
    """
    end = _end(percent)

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        some = (counts >= 2) | (values < end)
        return pa.RecordBatch.from_arrays([pa.array(values[some].view(np.int64)), pa.array(counts[some], pa.int64())],
                                          ["shingle", "n"])

    def run(batches):
        held: list[np.ndarray] = []
        for part in slices(batches):
            held.append(shingles(split_words(part.column("text"), SPACED), size).hashes)
            if sum(map(len, held)) > SLICE:
                yield often(held)
                held.clear()
        if held:
            yield often(held)

    counted = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return saved(counted.filter("n > 1"), "repeated")


def common_shingles(docs: DataFrame, size: int, percent: int, repeated: DataFrame | None = None) -> np.ndarray:
    """Hashes of shingles that many documents share, most shared last.

    Shingles counted in full are common from half of LIST documents on, so that however large the
    corpus, lists of indexed shingles stay short.
    The list only sets the order in which shingles are indexed, so the join is exact whatever it holds.
    """
    if repeated is None:
        repeated = repeated_shingles(docs, size, percent)
    least = max(COMMON_LEAST, int(COMMON_SHARE * docs.count()))
    table = repeated.filter(F.col("n") >= F.when(_counted_in_full(percent), min(least, LIST // 2)).otherwise(least)).toArrow()
    order = np.lexsort((table["shingle"].to_numpy(), table["n"].to_numpy()))
    return table["shingle"].to_numpy()[order].view(np.uint64)


def _counted_in_full(percent: int) -> Column:
    return F.col("shingle").between(0, int(_end(percent)) - 1)


def _keys(sets: Words) -> list[bytes | None]:
    """A 128-bit name of every set, equal for equal sets; null for the empty set."""
    out = np.zeros((len(sets.bounds) - 1, 2), dtype=np.uint64)
    some = np.flatnonzero(np.diff(sets.bounds))
    if len(some):
        starts = sets.bounds[:-1][some]
        out[some, 0] = np.add.reduceat(mix(sets.hashes), starts)
        out[some, 1] = np.add.reduceat(mix(sets.hashes + np.uint64(0x5851F42D4C957F2D)), starts)
    there = np.diff(sets.bounds) > 0
    return [row.tobytes() if ok else None for row, ok in zip(out, there)]


def parity_bits(one: np.ndarray) -> bytes:
    """One bit per about one shingle, flipped by every shingle that falls on it.

    Two sets differ in at least as many shingles as their bits do, so most pairs that cannot link
    are told apart without moving the sets.
    """
    width = max(64, 1 << (len(one) - 1).bit_length()) if len(one) else 64
    places = (mix(one) & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=width) & 1).astype(np.uint8)).tobytes()


def differing_bits(x: bytes, y: bytes) -> int:
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(a) > len(b):
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n, key, bits, prefix``: each document's set and its rarest shingles.

    Shingles known to be in no other document link nothing and are left out. They are most of all.
    """
    repeated = repeated_shingles(docs, size, percent)
    common = common_shingles(docs, size, percent, repeated)
    order = np.argsort(common)
    taken = places_taken(repeated.filter(_counted_in_full(percent)).select("shingle"))
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order, taken))
    end = _end(percent)

    def prefix(one: np.ndarray, hot: np.ndarray, rank: np.ndarray) -> np.ndarray:
        n = len(one)
        if 100 * n < percent * (n + 1):  # too small to link with a different set
            return one[:0]
        if len(hot):
            place = np.minimum(np.searchsorted(hot, one), len(hot) - 1)
            is_hot = hot[place] == one
            one = np.concatenate([one[~is_hot], one[is_hot][np.argsort(rank[place[is_hot]])]])
        return one[:n - _needed(n, percent) + 1]

    def run(batches):
        hot, rank, taken = shared.value
        for part in slices(batches):
            sets = shingles(split_words(part.column("text"), SPACED), size)
            rare = [prefix(sets.hashes[a:b], hot, rank) for a, b in zip(sets.bounds[:-1], sets.bounds[1:])]
            rare = [one[(one >= end) | may_hold(taken, one)] for one in rare]
            ends = np.concatenate([[0], np.cumsum([len(r) for r in rare])])
            flat = np.concatenate(rare) if rare else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(sets.bounds), pa.int64()),
                 pa.array(_keys(sets), pa.binary()),
                 pa.array([parity_bits(sets.hashes[a:b]) if len(r) else None
                           for a, b, r in zip(sets.bounds[:-1], sets.bounds[1:], rare)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))],
                ["doc_id", "text_hash", "n", "key", "bits", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"doc_id {kind}, text_hash long, n long, key binary, bits binary, prefix array<long>")


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parity bits do not rule out a link."""
    both = (pairs.join(classes.select(F.col("key").alias("a"), F.col("n").alias("x_n"), F.col("bits").alias("x")), "a")
            .join(classes.select(F.col("key").alias("b"), F.col("n").alias("y_n"), F.col("bits").alias("y")), "b"))

    def run(batches):
        for batch in batches:
            differ = np.array([differing_bits(x, y) for x, y in zip(batch.column("x").to_pylist(),
                                                                    batch.column("y").to_pylist())], dtype=np.int64)
            total = batch.column("x_n").to_numpy() + batch.column("y_n").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * differ <= (100 - percent) * total))

    return both.select("a", "b", "x_n", "y_n", "x", "y").mapInArrow(run, "a binary, b binary")


def _found(one: np.ndarray, wanted: np.ndarray) -> int:
    """How many of the wanted shingles the sorted set holds, by binary search."""
    return int((one[np.minimum(np.searchsorted(one, wanted), len(one) - 1)] == wanted).sum())


def occurrence_links(sets: list[np.ndarray], percent: int, across: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all their links would.

    A T-occurrence search per set: the lists of its shingles are merged but for the longest ones,
    which are probed by binary search for sets that the merge leaves within reach and that are not
    connected yet. With ``across`` only sets with different values there are compared.
    """
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    lengths = np.array([len(s) for s in sets])
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    tokens, numbers = np.unique(flat, return_inverse=True)
    order = np.argsort(numbers, kind="stable")
    postings = owner[order]
    count = np.bincount(numbers, minlength=len(tokens))
    first = np.cumsum(count) - count
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    links = []
    for i in range(len(sets)):
        mine = numbers[bounds[i]:bounds[i + 1]]
        need = _needed(len(mine), percent)
        mine = mine[np.argsort(count[mine], kind="stable")]
        longest = int(need / (0.01 * math.log(1 + count[mine[-1]]) + 1)) if len(mine) else 0
        longest = min(longest, need - 1)
        short, long = mine[:len(mine) - longest], mine[len(mine) - longest:]
        merged = np.concatenate([postings[first[t]:first[t] + count[t]] for t in short])
        seen = np.bincount(merged, minlength=len(sets))
        near = np.flatnonzero(seen >= need - longest)
        near = near[(near < i) & (100 * np.minimum(lengths[near], len(mine))
                                  >= percent * np.maximum(lengths[near], len(mine)))]
        if across is not None:
            near = near[across[near] != across[i]]
        apart = root(i)
        near = near[[root(j) != apart for j in near]] if len(near) else near
        overlap = seen[near]
        if len(near) > len(sets) // 64:  # probing so many sets costs more than merging all lists
            rest = [postings[first[t]:first[t] + count[t]] for t in long]
            if rest:
                overlap = overlap + np.bincount(np.concatenate(rest), minlength=len(sets))[near]
        else:
            wanted = tokens[long]
            overlap = overlap + np.array([_found(sets[j], wanted) for j in near], dtype=np.int64)
        for j in near[100 * overlap >= percent * (len(mine) + lengths[near] - overlap)]:
            if root(i) != root(j):
                parent[root(i)] = root(j)
                links.append((i, int(j)))
    return links


def _searched(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` within each family of classes (``family, key, n, doc_id, text_hash``).

    Small families share a task. A large one is split into blocks that are compared two at a time,
    so a task never holds more than two blocks.
    """
    sizes = saved(families.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"),
                                                 F.sum("n").alias("total")), "families")
    rooms = math.ceil((sizes.filter("blocks = 1").agg(F.sum("total")).first()[0] or 1) / BLOCK)
    room = F.xxhash64("family")
    placed = families.join(sizes, "family").select(
        F.when(F.col("blocks") > 1, room).otherwise(F.pmod(room, F.lit(rooms))).alias("room"), "blocks", "key",
        F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("own"),
        F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
    # Few texts are in a family; the others need not move.
    taken = docs.sparkSession.sparkContext.broadcast(places_taken(families.select("text_hash")))

    @F.pandas_udf("boolean")
    def in_family(text_hash: pd.Series) -> pd.Series:
        return pd.Series(may_hold(taken.value, text_hash.to_numpy()))

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).filter(in_family("text_hash")).join(
        placed, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")))

    def shingled(batches):
        seen = set()  # whole repeated rows meet in one task
        for part in slices(batches):
            new = [k not in seen and not seen.add(k) for k in part.column("key").to_pylist()]
            part = part.filter(pa.array(new, pa.bool_()))
            sets = shingles(split_words(part.column("text"), SPACED), size)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("room", "blocks", "own", "key")),
                 pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()), pa.array(sets.hashes.view(np.int64)))],
                ["room", "blocks", "own", "key", "shingles"])

    members = texts.select("room", "blocks", "own", "key", "text").mapInArrow(
        shingled, "room long, blocks int, own int, key binary, shingles array<long>")
    dealt = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "room", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "key", "shingles")

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, own = table["key"].to_pylist(), table["own"].to_numpy()
        sets = [np.asarray(s.values).view(np.uint64) for s in table["shingles"]]
        across = own if table["i"][0].as_py() != table["j"][0].as_py() else None
        links = occurrence_links(sets, percent, across)
        return pa.table({"a": pa.array([keys[i] for i, _ in links], pa.binary()),
                         "b": pa.array([keys[j] for _, j in links], pa.binary())})

    return dealt.groupBy("room", "i", "j").applyInArrow(search, "a binary, b binary")


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between keys that connect the classes exactly as all links would.

    Classes that could link are first gathered in families: by the pairs of short lists that their
    sizes and parity bits allow, and by long lists as a whole.
    """
    entries = classes.select("key", "n", F.explode("prefix").alias("shingle"))
    lists = entries.groupBy("shingle").agg(F.count("*").alias("members")).filter("members > 1")
    shared = saved(entries.join(lists, "shingle"), "lists")
    short, long = shared.filter(F.col("members") <= LIST), shared.filter(F.col("members") > LIST)
    x, y = short.alias("x"), short.alias("y")
    pairs = saved(x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.key") < F.col("y.key"))
                         & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")))
                  .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct(), "pairs")
    heads = saved(long.groupBy("shingle").agg(F.min("key").alias("head")), "heads")
    stars = long.join(heads, "shingle").select(F.col("key").alias("a"), F.col("head").alias("b"))
    alike = components(_plausible(pairs, classes, percent).union(stars))
    families = saved(classes.select("key", "n", "doc_id", "text_hash").join(
        alike.select(F.col("node").alias("key"), F.col("root").alias("family")), "key"), "alike")
    return _searched(docs, families, size, percent)


def similar_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_hash, n_shingles, component_id, stays``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest doc_id reachable by links. One
    document of each component ``stays``: that with the smallest (doc_id, text_hash); whole
    repeated rows are one document. Null and blank texts have no shingles and link with nothing.
    """
    described = saved(_described(docs, size, percent), "shingled")
    me = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id"), F.col("text_hash"))
    classes = saved(described.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.min(me).alias("best"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.first("bits").alias("bits"), F.first("prefix").alias("prefix")).select(
            "key", "best", "best.doc_id", "best.text_hash", "copies", "n", "bits", "prefix"), "classes")
    linked = saved(components(_links(docs, classes, size, percent)), "components")
    several = (classes.select("key", "best", "copies").join(linked, F.col("key") == F.col("node"), "left")
               .filter("copies > 1 or root is not null").select("key", "best", F.coalesce("root", "key").alias("root")))
    several = saved(several, "members")
    best = several.groupBy("root").agg(F.min("best").alias("first"))
    groups = saved(several.join(best, "root").select(F.col("key").alias("group_key"), "first"), "groups")
    alone = F.col("group_key").isNull()
    return described.join(groups, F.col("key") == F.col("group_key"), "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (me == F.col("first"))).alias("stays"))


def drop_similar(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` with one document of each component of similar ones; columns unchanged."""
    gone = saved(similar_groups(docs, size, percent).filter("not stays").select("doc_id", "text_hash"), "similar")
    same = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & F.xxhash64("d.text").eqNullSafe(F.col("g.text_hash"))
    return docs.alias("d").join(gone.alias("g"), same, "left_anti")
