"""Cross-entropy difference: how much better a target-domain model predicts a text than a background one.

Both are smoothed bigram models over the words of all documents, told apart by 64-bit hashes: the
target model over documents marked as good, the background model over all others, scaled to the
target's size. A document's score is the mean difference of the two losses per word; positive reads
like the target.

No task holds a model. Documents are bundled, each bundle sends its distinct words and word pairs to
where their counts are added up, and gets back the totals of just those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsignals.llm.common import saved
from shelfsignals.llm.tokens import ALNUM, Words, mix, slices, split_words

#: Bytes of text that travel together.
BUNDLE = 8 << 20
#: Bytes of text for each range of keys that is added up at once; larger inputs have more ranges.
RANGE = 1 << 20
PRIOR = 20.0
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _keys(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Even key of each word, odd key of the pair it ends, and whether it has a word before it."""
    own = words.hashes & ~np.uint64(1)
    follows = np.ones(len(own), dtype=bool)
    follows[words.bounds[:-1][words.bounds[:-1] < len(own)]] = False
    return own, mix(np.roll(own, 1) * _ODD + own) | np.uint64(1), follows


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers; bytes of equal weight lie together, as the high ones are mostly zero."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, n * 8, codec="zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def bundle(docs: DataFrame) -> DataFrame:
    """``bundle, doc_ids, size, docs``: documents in compressed bundles, written once so that their numbers last."""
    def run(batches):
        for part in slices(batches, "text", BUNDLE):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema,
                                   options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as out:
                out.write_batch(part)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("doc_id")),
                 pa.array([part.column("text").nbytes], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                ["doc_ids", "size", "docs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    made = docs.select("doc_id", "text").mapInArrow(run, f"doc_ids array<{kind}>, size long, docs binary")
    return saved(made.withColumn("bundle", F.monotonically_increasing_id()), "bundles")


def _opened(table: pa.Table) -> tuple[pa.Array, Words]:
    """The identifiers and words of the documents of one bundle."""
    docs = pa.ipc.open_stream(table["docs"][0].as_buffer()).read_all().combine_chunks()
    return docs["doc_id"].combine_chunks(), split_words(docs["text"].combine_chunks(), ALNUM)


def count_ngrams(bundles: DataFrame, good: DataFrame) -> DataFrame:
    """``bundle, part, n, counts``: totals over all documents for the sorted keys of each bundle.

    ``good`` has the positions (``places``) of the target documents in ``of_bundle``. ``counts`` packs the
    target's totals, then the background's, of the ``n`` keys in one range of keys. ``vocabulary``,
    ``target`` and ``background`` sum up to the distinct words and the words of either side.
    """
    size = bundles.agg(F.sum("size")).first()[0] or 0
    ranges = size // RANGE + 1
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)

    def count(docs: pa.Table, places: pa.Table) -> pa.Table:
        _, words = _opened(docs)
        own, pair, follows = _keys(words)
        chosen = np.zeros(len(words.bounds) - 1, dtype=bool)
        if len(places):
            chosen[places["places"][0].values.to_numpy()] = True
        target = np.repeat(chosen, np.diff(words.bounds))
        keys, at = np.unique(np.concatenate([own, pair[follows]]), return_inverse=True)
        target = np.concatenate([target, target[follows]])
        counts = np.stack([np.bincount(at[side], minlength=len(keys)) for side in (target, ~target)])
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        used = np.flatnonzero(np.diff(cuts))
        spans = [slice(cuts[k], cuts[k + 1]) for k in used]
        return pa.table({
            "part": pa.array(used, pa.int64()), "bundle": pa.array([docs["bundle"][0].as_py()] * len(used), pa.int64()),
            "n": pa.array(np.diff(cuts)[used], pa.int64()),
            "keys": pa.array([_pack(np.diff(keys[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
            "counts": pa.array([_pack(counts[:, s]) for s in spans], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(k, n, np.uint64), dtype=np.uint64)
                               for k, n in zip(table["keys"].to_pylist(), sizes)])
        counts = np.concatenate([_unpack(c, 2 * n, np.int64).reshape(2, n)
                                 for c, n in zip(table["counts"].to_pylist(), sizes)], axis=1)
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.stack([np.bincount(at, side, len(distinct)) for side in counts]).astype(np.int64)
        words = distinct & np.uint64(1) == 0
        ends = np.cumsum(sizes)
        once = np.arange(len(sizes)) == 0
        return pa.table({
            "bundle": table["bundle"], "part": table["part"], "n": table["n"],
            "counts": pa.array([_pack(totals[:, at[end - n:end]]) for end, n in zip(ends, sizes)], pa.binary()),
            "vocabulary": once * words.sum(), "target": once * totals[0, words].sum(),
            "background": once * totals[1, words].sum()})

    counted = (bundles.select("bundle", "docs").groupBy("bundle").cogroup(good.groupBy("of_bundle"))
               .applyInArrow(count, "part long, bundle long, n long, keys binary, counts binary"))
    return counted.groupBy("part").applyInArrow(
        add, "bundle long, part long, n long, counts binary, vocabulary long, target long, background long")


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, score``.

    The target are the documents that a label calls good (quality 1). Texts without words score 0,
    as all texts do without any target or without any background.
    """
    bundles = bundle(docs)
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    placed = (bundles.select("bundle", F.posexplode("doc_ids").alias("place", "doc_id"))
              .join(good, F.col("doc_id") == F.col("good_id")).groupBy(F.col("bundle").alias("of_bundle"))
              .agg(F.collect_list("place").alias("places")))
    counts = saved(count_ngrams(bundles, placed), "ngrams")
    sums = counts.agg(*(F.sum(c).alias(f"all_{c}") for c in ("vocabulary", "target", "background")))
    found = counts.select(F.col("bundle").alias("of_bundle"), "part", "n", "counts").crossJoin(F.broadcast(sums))

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        ids, words = _opened(docs)
        n = np.diff(words.bounds)
        mean = np.zeros(len(n))
        if len(found) and found["all_target"][0].as_py() and found["all_background"][0].as_py():
            found = found.sort_by("part")
            totals = np.concatenate([_unpack(c, 2 * k, np.int64).reshape(2, k) for c, k in zip(
                found["counts"].to_pylist(), found["n"].to_pylist())], axis=1)
            vocabulary, *sizes = (found[f"all_{c}"][0].as_py() for c in ("vocabulary", "target", "background"))
            own, pair, follows = _keys(words)
            _, at = np.unique(np.concatenate([own, pair[follows]]), return_inverse=True)
            own, pair = at[:len(own)], at[len(own):]
            before = own[np.flatnonzero(follows) - 1]
            losses = []
            for count, size in zip(totals, sizes):
                count = count * (sizes[0] / size)
                chance = (count[own] + 0.5) / (sizes[0] + 0.5 * vocabulary)
                chance[follows] = (count[pair] + PRIOR * chance[follows]) / (count[before] + PRIOR)
                losses.append(-np.log(chance))
            sums = np.concatenate([[0.0], np.cumsum(losses[1] - losses[0])])[words.bounds]
            mean = np.diff(sums) / np.maximum(n, 1)
        return pa.table({"doc_id": ids, "n_words": pa.array(n, pa.int64()), "score": pa.array(mean)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (bundles.select("bundle", "docs").groupBy("bundle").cogroup(found.groupBy("of_bundle"))
            .applyInArrow(run, f"doc_id {kind}, n_words long, score double"))
