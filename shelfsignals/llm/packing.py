"""Packing documents into training sequences of fixed capacity, with as little padding as possible.

Which pieces may share a sequence depends on their lengths alone. The packing is therefore planned on
the number of pieces of each length, at most ``capacity`` numbers however large the corpus, and every
task places its own pieces by that plan. Pieces above a third of the capacity come first: no three of
them fit together, so each sequence takes the longest one left and the longest partner that still
fits. Shorter pieces, longest first, then go where they leave the smallest gap.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals.llm.common import saved
from shelfsignals.llm.token_rollup import PATTERN
from shelfsignals.llm.tokens import slices

#: Above the number of pieces of any one length; tells lengths apart in the plan's sorted keys.
RANKS = 1 << 50


def token_pieces(docs: DataFrame, path: str | None = None, capacity: int = 1024, end_id: int = 2,
                 key: str = "doc_id") -> DataFrame:
    """``key, piece, start, length, ids`` of every document, tokenised and closed by ``end_id``.

    ``path`` names a public rank file. ``ids`` holds little-endian unsigned 32-bit token ids. Documents
    of more than ``capacity`` tokens are cut into full pieces behind a first one with the rest; ``start``
    counts the document's tokens before a piece. A null or empty text is ``end_id`` alone, and repeated
    rows are cut each by itself.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())})
        for part in slices(batches):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(part.column("text")):
                tokens = np.append(encoding.encode_to_numpy(text.as_py() or ""), end_id).astype("<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                [key, "piece", "start", "length", "ids"])

    schema = T.StructType([docs.schema[key]]).add("piece", "integer").add("start", "long").add("length", "long")
    return docs.select(key, "text").mapInArrow(run, schema.add("ids", "binary"))


class Plan:
    """Where the pieces of each length go: the ``n``-th of a length, counted from 0, has one place."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._left = dict(counts)
        self._taken = dict.fromkeys(counts, 0)
        # Runs of equally filled sequences by what still fits in: {gap: [(first sequence, how many)]}.
        self._open: dict[int, list[tuple[int, int]]] = {}
        self._gaps: list[int] = []
        self._steps: list[tuple[int, int, int, int]] = []
        large = sorted(length for length in counts if 3 * length > capacity)
        self._match(large)
        for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
            self._fill(length)
        steps = np.array(sorted(self._steps), dtype=np.int64).reshape(-1, 4)
        self.keys, self.first, self.per, self.offset = steps.T.copy()

    def _put(self, length: int, first: int, sequences: int, per: int, gap: int) -> None:
        """The next pieces of ``length`` go into ``sequences`` sequences with ``gap`` left, ``per`` in each."""
        self._steps.append((length * RANKS + self._taken[length], first, per, self.capacity - gap))
        self._taken[length] += sequences * per
        self._left[length] -= sequences * per
        self._offer(gap - per * length, first, sequences)

    def _offer(self, gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in self._open:
                insort(self._gaps, gap)
            self._open.setdefault(gap, []).append((first, sequences))

    def _take(self, gap: int) -> tuple[int, int]:
        runs = self._open[gap]
        run = runs.pop()
        if not runs:
            del self._open[gap]
            self._gaps.remove(gap)
        return run

    def _match(self, large: list[int]) -> None:
        while large:
            length = large[-1]
            n = self._left[length]
            fitting = bisect_left(large, self.capacity - length + 1)
            partner = large[fitting - 1] if fitting else None
            if partner == length:
                pairs, alone = divmod(n, 2)
                for sequences, per in ((pairs, 2), (alone, 1)):
                    if sequences:
                        self._put(length, self.sequences, sequences, per, self.capacity)
                        self.sequences += sequences
            else:
                n = min(n, self._left[partner]) if partner else n
                first, self.sequences = self.sequences, self.sequences + n
                if partner:
                    self._steps.append((length * RANKS + self._taken[length], first, 1, 0))
                    self._taken[length] += n
                    self._left[length] -= n
                    self._put(partner, first, n, 1, self.capacity - length)
                    if not self._left[partner]:
                        large.remove(partner)
                else:
                    self._put(length, first, n, 1, self.capacity)
            if not self._left[length]:
                large.remove(length)

    def _fill(self, length: int) -> None:
        while n := self._left[length]:
            at = bisect_left(self._gaps, length)
            if at < len(self._gaps):
                gap = self._gaps[at]
                first, sequences = self._take(gap)
            else:
                gap, first = self.capacity, self.sequences
                sequences = -(-n // (gap // length))
                self.sequences += sequences
            per = min(gap // length, n)
            used = min(sequences, n // per)
            self._offer(gap, first + used, sequences - used)
            self._put(length, first, used, per, gap)

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces that come as ``number`` among those of their ``length``."""
        key = length * RANKS + number
        step = np.searchsorted(self.keys, key, "right") - 1
        sequence, nth = np.divmod(key - self.keys[step], self.per[step])
        return self.first[step] + sequence, self.offset[step] + nth * length


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence, and its place there without gaps.

    Needs a column ``length`` from 1 to ``capacity``; all others pass through, except that earlier
    ``sequence_id`` and ``offset`` are replaced. Equal rows are separate pieces. An empty table gives
    an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = saved(_numbered(pieces, capacity), "pieces")
    counts = numbered.groupBy("task", "size").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One number for each length up to the capacity, however large the table.
    plan = Plan({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, capacity)

    def place(batches):
        for batch in batches:
            size, nth, before = (batch.column(c).to_numpy() for c in ("size", "nth", "before"))
            sequence, offset = plan.places(size, nth + before)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence), pa.array(offset)],
                                             ["row", "sequence_id", "offset"])

    # The counts are few, so they are hashed: sorting both sides would take buffers in every task.
    placed = numbered.join(before.hint("shuffle_hash"), ["task", "size"]).select("row", "size", "nth", "before").mapInArrow(
        place, T.StructType([numbered.schema["row"]]).add("sequence_id", "long").add("offset", "long"))
    return placed.select("row.*", "sequence_id", "offset")


def _numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """``row, size, task, nth``: every piece with its number among the task's pieces of that size."""
    def number(batches):
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            size = batch.column("size").to_numpy()
            if len(size) and not 1 <= size.min() <= size.max() <= capacity:
                raise ValueError(f"piece lengths must be from 1 to {capacity}")
            order = np.argsort(size, kind="stable")
            runs = size[order]
            starts = np.searchsorted(runs, runs)
            nth = np.empty(len(size), dtype=np.int64)
            nth[order] = np.arange(len(size)) - starts + seen[runs]
            seen += np.bincount(size, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("size"), pa.array(np.full(len(size), task, np.int32)), pa.array(nth)],
                ["row", "size", "task", "nth"])

    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("size"))
    return rows.mapInArrow(number, T.StructType([*rows.schema.fields]).add("task", "integer").add("nth", "long"))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the token ids of every sequence, from packed pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length",
        F.aggregate("parts", F.lit(b""), lambda out, part: F.concat(out, part["ids"])).alias("ids"))
