"""Packing: exact round trips of tokens and places, on invented texts with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from shelfsignals.llm import queries
from shelfsignals.llm.packing import Plan, pack, sequences, token_pieces

TEXTS = [None, "", "  \n", "one short text", "one short text", "Ünïcode 😀 <|endoftext|> ÇA", "x" * 9000,
         *(" ".join(random.Random(n).choices("a few words to pack in any order".split(), k=n)) for n in range(1, 400, 13))]


def _check_places(rows, capacity):
    """Every sequence is filled from 0 without gaps and within the capacity; returns how many there are."""
    ends = {}
    for sequence, offset, length in sorted(rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


@pytest.mark.parametrize("capacity", [1, 2, 3, 10, 100, 1024])
def test_plan_places_every_piece(capacity):
    draw = random.Random(capacity)
    for n in (0, 1, 7, 2000):
        lengths = np.array(sorted(draw.randint(1, capacity) for _ in range(n)), dtype=np.int64)
        counts = {int(v): int(c) for v, c in zip(*np.unique(lengths, return_counts=True))}
        number = np.array([i for length in sorted(counts) for i in range(counts[length])], dtype=np.int64)
        plan = Plan(counts, capacity)
        sequence, offset = plan.places(lengths, number)
        used = _check_places(zip(sequence.tolist(), offset.tolist(), lengths.tolist()), capacity)
        assert used == plan.sequences <= -(-11 * -(-int(lengths.sum()) // capacity) // 9) + 1 or 3 * min(counts) > capacity


def test_no_more_than_two_large_pieces_share_a_sequence():
    plan = Plan({60: 3, 40: 2, 35: 2, 20: 4}, 100)
    assert plan.sequences == 5  # twice 60 + 40, then 60 + 35, 35 + 20 + 20 + 20 and the last 20


def test_texts_come_back_from_their_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "a", i, "b") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, row string, size long, sequence_id string").repartition(3)
    packed = pack(token_pieces(docs, capacity=64), 64).cache()
    rows = packed.collect()
    _check_places([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 64)
    store = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(packed).collect()}
    for doc, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert all(r["length"] == 64 for r in own[1:])
        ids = [i for r in own for i in store[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]].tolist()]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_other_columns_pass_through(spark):
    pieces = spark.createDataFrame([(3, "x", None, 9), (3, "x", None, 9), (2, None, 1.5, None)],
                                   "length int, task string, nth double, offset long")
    rows = pack(pieces, 5).collect()
    assert sorted((r["length"], r["task"], r["nth"]) for r in rows) == [(2, None, 1.5), (3, "x", None), (3, "x", None)]
    assert _check_places([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 5) == 2
    assert pack(pieces.limit(0), 5).collect() == []


def test_no_task_needs_two_python_workers_or_sorts_pieces(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    plans = []

    def plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(queries.packing, "pack", lambda pieces: plan(pack(plan(pieces))))
    assert queries.packed_sequences(spark, str(tmp_path)).count() >= len(TEXTS)
    given, placed = plans
    assert "MapInArrow" not in given
    assert "ShuffledHashJoin" in placed and "SortMergeJoin" not in placed
