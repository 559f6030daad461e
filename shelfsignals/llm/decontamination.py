"""Benchmark passages in training text, found through a positional inverted index.

The index is partitioned by document: each task lists the positions of the benchmark's terms in
its own documents, as search engines do per shard, so no posting crosses the network. Every window
of the benchmark starts from its rarest term in the shard; the lists of its other terms, shifted by
their offsets, then narrow the candidate starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfsignals.llm.tokens import ALNUM, slices, split_words

FOUND = ("n_words long, n_hit long, items array<string>, near_items array<string>")


@dataclass
class Phrases:
    """Windows of a block of benchmark items over the block's sorted terms."""

    terms: np.ndarray
    windows: np.ndarray  # term number by window and place, -1 past a short item's end
    owner: np.ndarray
    items: np.ndarray


def _block(ids: list[str | None], texts: list[str | None], width: int) -> Phrases:
    words = split_words(pa.array(texts, pa.string()), ALNUM)
    terms, numbers = np.unique(words.hashes, return_inverse=True)
    rows, owner = [], []
    for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        for start in range(a, max(b - width, a) + 1 if b > a else a):
            row = np.full(width, -1)
            part = numbers[start:min(start + width, b)]
            row[:len(part)] = part
            rows.append(row)
            owner.append(k)
    windows = np.array(rows, dtype=np.int64).reshape(-1, width)
    windows, first = np.unique(np.column_stack([windows, np.array(owner, dtype=np.int64)]), axis=0,
                               return_index=True)
    return Phrases(terms, windows[:, :width], np.array(owner, dtype=np.int64)[first], np.array(ids, dtype=object))


def phrase_blocks(benchmark: DataFrame, width: int = 10, block_chars: int = 20_000_000) -> list[Broadcast]:
    """Broadcast blocks of the benchmark, each with at most ``block_chars`` characters or one item.

    The driver holds one block at a time. Items without words have no windows.
    """
    sc = benchmark.sparkSession.sparkContext
    blocks, ids, texts, size = [], [], [], 0
    for row in benchmark.select(benchmark["item_id"].cast("string"), "text").toLocalIterator():
        if ids and size + len(row[1] or "") > block_chars:
            blocks.append(sc.broadcast(_block(ids, texts, width)))
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    if ids:
        blocks.append(sc.broadcast(_block(ids, texts, width)))
    return blocks


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs ``first .. first + count``: the run each member belongs to, and the members."""
    run = np.repeat(np.arange(len(count)), count)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def _search(numbers: np.ndarray, bounds: np.ndarray, phrases: Phrases, slop: int):
    """Window and start of every exact match, and of near ones, in a shard of documents."""
    at = np.flatnonzero(numbers >= 0)
    order = np.argsort(numbers[at], kind="stable")
    postings = at[order]
    count = np.bincount(numbers[at], minlength=len(phrases.terms) + 1)
    first = np.cumsum(count) - count
    windows = phrases.windows
    often = np.where(windows >= 0, count[windows], np.iinfo(np.int64).max)
    by_rarity = np.argsort(often, axis=1, kind="stable")
    rarest = by_rarity[:, 0]
    live = np.flatnonzero(often[np.arange(len(windows)), rarest] > 0)
    term = windows[live, rarest[live]]
    run, where = _expand(first[term], count[term])
    window = live[run]
    start = postings[where] - rarest[window]
    length = (windows >= 0).sum(axis=1)
    doc = np.searchsorted(bounds, postings[where], side="right") - 1
    inside = (start >= bounds[doc]) & (start + length[window] <= bounds[doc + 1])
    window, start, doc = window[inside], start[inside], doc[inside]
    exact = np.ones(len(window), dtype=bool)
    for rank in range(1, windows.shape[1]):
        place = by_rarity[window, rank]
        wanted = windows[window, place]
        there = start + place
        last = len(numbers) - 1
        same = numbers[np.minimum(there, last)] == wanted
        near = same.copy()
        for shift in range(-slop, slop + 1):
            moved = there + shift
            ok = (moved >= bounds[doc]) & (moved < bounds[doc + 1])
            near |= ok & (numbers[np.clip(moved, 0, last)] == wanted)
        past = wanted < 0
        exact &= same | past
        keep = near | past
        window, start, doc, exact = window[keep], start[keep], doc[keep], exact[keep]
    return window, start, doc, exact, length


def _in_order(items: set[str | None]) -> list[str | None]:
    return sorted(items - {None}) + [None] * (None in items)


def match_documents(column: pa.Array, blocks: list[Phrases], slop: int = 2):
    """Per text: words, words inside exact matches, items matched, items only nearly matched."""
    words = split_words(column, ALNUM)
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items = [set() for _ in range(len(column))]
    near = [set() for _ in range(len(column))]
    for phrases in blocks:
        if not len(phrases.windows) or not len(words.hashes):
            continue
        place = np.minimum(np.searchsorted(phrases.terms, words.hashes), len(phrases.terms) - 1)
        numbers = np.where(phrases.terms[place] == words.hashes, place, -1)
        window, start, doc, exact, length = _search(numbers, words.bounds, phrases, slop)
        np.add.at(edges, start[exact], 1)
        np.add.at(edges, (start + length[window])[exact], -1)
        for found, chosen in ((items, exact), (near, ~exact)):
            pairs = np.unique(np.column_stack([doc[chosen], phrases.owner[window[chosen]]]), axis=0)
            for d, k in pairs:
                found[d].add(phrases.items[k])
    hit = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
    return (np.diff(words.bounds), np.diff(hit[words.bounds]), [_in_order(i) for i in items],
            [_in_order(n - i) for n, i in zip(near, items)])


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_hit, items, near_items``.

    A document word is hit when it lies in an occurrence of ``width`` consecutive words of an item,
    or of a whole shorter item. ``near_items`` have a window whose words all occur within ``slop``
    words of their place, but no exact one. Null texts have no words; repeated rows match alike. Items
    without an id count too: together they are one null at the end of the list.
    """
    blocks = phrase_blocks(benchmark, width)

    def run(batches):
        phrases = [b.value for b in blocks]
        for part in slices(batches):
            n_words, n_hit, items, near = match_documents(part.column("text"), phrases, slop)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items", "near_items"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; columns unchanged."""
    blocks = phrase_blocks(benchmark, width)

    def run(batches):
        phrases = [b.value for b in blocks]
        for part in slices(batches):
            n_hit = match_documents(part.column("text"), phrases, 0)[1]
            yield part.filter(pa.array(n_hit == 0))

    return docs.mapInArrow(run, docs.schema)
