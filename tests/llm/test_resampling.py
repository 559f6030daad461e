"""Importance resampling and span checksums against plain versions, on invented texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfsignals.llm import resampling
from shelfsignals.llm.crc_spans import crc32_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, score string, above long, n long"


def _texts(n: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts = ["".join(draw.choice("abC Dé.ü \n 1,-") for _ in range(draw.choice([1, 30, 200, 900]))) for _ in range(n)]
    return [None, "", " .,\n", "Ä", "y" * 3000 + " Z " + "é" * 700, *texts, texts[0], texts[0]]


def _features(text, buckets):
    words = WORD.findall((text or "").translate(UPPER))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def _brute(texts, target, buckets, percent, min_words):
    found = [_features(t, buckets) for t in texts]
    s = Counter(b for _, f in found for b in f)
    t = Counter(b for text in target for b in _features(text, buckets)[1])
    total_s, total_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(buckets)]
    rows = []
    for doc, (n, f) in enumerate(found):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        u = (int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((doc, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    fit = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(fit[:percent * len(fit) // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


def test_checksums_of_spans():
    draw = random.Random(3)
    data = draw.randbytes(70_000)
    spans = [(a, min(n, len(data) - a)) for n in (0, 1, 2, 63, 64, 65, 127, 128, 129, 1000, 69_999)
             for a in (0, 1, draw.randrange(60_000))]
    starts, lengths = np.array(spans).T
    assert crc32_spans(np.frombuffer(data, np.uint8), starts, lengths).tolist() == [zlib.crc32(data[a:a + n]) for a, n in spans]


@pytest.mark.parametrize("piece", [1, 100, 1 << 19])
def test_equals_a_plain_version(spark, monkeypatch, piece):
    texts, target = _texts(60, 1), [None, *_texts(5, 2)]
    import pyarrow as pa

    monkeypatch.setattr(resampling, "PIECE", piece)
    runs = Counter(pair for rows, found in resampling._feature_runs(pa.array(texts), 500, 2)
                   for pair in zip(rows.tolist(), found.tolist()))
    assert runs == Counter((row, b) for row, text in enumerate(texts) for b in _features(text, 500)[1])
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resampling.resample(docs, aim, percent=30, min_words=5, buckets=500)
    assert sorted(map(tuple, drawn.collect())) == _brute(texts, target, 500, 30, 5)


def test_empty_tables_and_rows_without_a_key(spark):
    docs = spark.createDataFrame([(None, "a b c", None, None, None), (1, "a b c", None, None, None)], SCHEMA)
    nothing = docs.limit(0)
    assert resampling.resample(nothing, docs).collect() == []
    drawn = resampling.resample(docs, nothing, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2]
