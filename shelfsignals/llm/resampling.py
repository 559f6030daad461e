"""Importance resampling of documents towards the word statistics of a target collection.

Words and pairs of words are hashed into buckets. A bucket's gain is the logarithm of how much more
often the target uses it than the corpus, a document's weight the mean gain of its features, and the
documents with the highest weight plus seeded Gumbel noise are drawn: a sample without replacement in
proportion to the weights' exponentials.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals.llm.common import saved
from shelfsignals.llm.crc_spans import crc32_spans
from shelfsignals.llm.tokens import ALNUM, slices

#: Bytes of text hashed at a time.
PIECE = 1 << 19
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = ALNUM[_LOWER]


def _next(data: np.ndarray, at: int, in_word: bool) -> int:
    """The first position from ``at`` on that is, or is not, inside a word; else the end."""
    step = 1 << 12
    while at < len(data):
        found = np.flatnonzero(_IN_WORD[data[at:at + step]] == in_word)
        if len(found):
            return at + int(found[0])
        at, step = at + step, step * 2
    return len(data)


def _feature_runs(texts: pa.Array, buckets: int, size: int):
    """Pairs of arrays ``rows, buckets`` that together hold every feature of ``texts`` once.

    Features are all runs of 1 to ``size`` consecutive words, joined by one space. Long texts are
    hashed in pieces cut between words; a run belongs to the piece where it starts.
    """
    # A closing line break keeps the words of neighbouring texts apart and follows every word.
    nothing, line_break = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, line_break)
    bounds = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset:][:len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], dtype=np.uint8)[:bounds[-1]] if len(ended) else np.zeros(0, np.uint8)
    at = 0
    while at < len(data):
        end = ahead = _next(data, at + PIECE, False)
        for _ in range(size - 1):
            ahead = _next(data, _next(data, ahead, True), False)
        text = _LOWER[data[at:ahead + 1]]
        inside = _IN_WORD[text]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        rows = np.searchsorted(bounds, at + starts, "right") - 1
        own = np.searchsorted(starts, end - at)
        # The words alone, each with one space behind it.
        text[ends] = 32
        inside[ends] = True
        words = text[inside]
        places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        for n in range(1, size + 1):
            first = np.arange(min(own, len(starts) - n + 1))
            first = first[rows[first] == rows[first + n - 1]]
            spans = crc32_spans(words, places[first], places[first + n] - 1 - places[first])
            yield rows[first], spans.astype(np.int64) % buckets
        at = end


def feature_counts(docs: DataFrame, buckets: int = 10_000, size: int = 2) -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket that has any."""
    def run(batches):
        counts = np.zeros(buckets, dtype=np.int64)
        for part in slices(batches):
            for _, found in _feature_runs(part.column("text"), buckets, size):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, size: int = 2) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in ``target`` over that in ``docs``, floored.

    Every bucket counts one feature more than it has, so that none is without a share.
    """
    counts = []
    for table in (docs, target):
        dense = np.zeros(buckets, dtype=np.int64)
        # One number per bucket, however large the table.
        for r in feature_counts(table, buckets, size).collect():
            dense[r["bucket"]] = r["n"]
        counts.append(dense)
    s, t = counts
    total_s, total_t = int(s.sum()) + buckets, int(t.sum()) + buckets
    return np.array([math.floor(1000 * math.log((int(b) + 1) * total_s / ((int(a) + 1) * total_t)))
                     for a, b in zip(s, t)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, size: int = 2, key: str = "doc_id") -> DataFrame:
    """``key, n_words, n_features, weight``: the floored mean gain of every document's features, 0 without any."""
    def run(batches):
        for part in slices(batches):
            n = len(part)
            words, features, total = (np.zeros(n, dtype=np.int64) for _ in range(3))
            for k, (rows, found) in enumerate(_feature_runs(part.column("text"), len(gains), size)):
                here = np.bincount(rows, minlength=n)
                features += here
                words += here if k % size == 0 else 0
                total += np.bincount(rows, weights=gains[found], minlength=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                [key, "n_words", "n_features", "weight"])

    schema = T.StructType([docs.schema[key]]).add("n_words", "long").add("n_features", "long").add("weight", "long")
    return docs.select(key, "text").mapInArrow(run, schema)


def noisy_score(weight, key: str, seed: int):
    """``weight`` plus a thousandfold Gumbel number drawn by ``seed`` and ``key``."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weight + F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = 10_000, size: int = 2, key: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, towards ``target``.

    Returns ``key, n_words, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` counts
    the drawn from 1, highest score first, ties by smaller ``key``, and is null for the others. Null
    and empty texts have no features and weight 0. A null key draws its noise as an empty one and ranks
    first among ties. Rows that repeat a key share its noise and are drawn each by itself. An empty
    target draws towards rare words, an empty ``docs`` gives an empty table. Only ``key`` and ``text`` are read.
    """
    gains = bucket_gains(docs, target, buckets, size)
    scored = saved(weigh(docs, gains, size, key).withColumn("score", noisy_score(F.col("weight"), key, seed)),
                   "resampled")
    fit = F.col("n_words") >= min_words
    quota = scored.where(fit).count() * percent // 100
    # Scores are thousandths of logarithms of counts, so there are some ten thousand of them at any scale.
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (scored.where(fit).groupBy("score").agg(F.count("*").alias("n"))
              .select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above")))
    levelled = scored.join(levels, "score", "left")
    reached = F.coalesce(fit & (F.col("above") < quota), F.lit(False))
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(key, "weight", "n_features"))
    ranked = levelled.where(reached).withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    return (ranked.unionByName(levelled.where(~reached).withColumn("rank", F.lit(None).cast("long")))
            .select(key, "n_words", "n_features", "weight", "score", "rank"))
