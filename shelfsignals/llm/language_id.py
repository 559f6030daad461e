"""Language identification with unigram piece models, summed over all segmentations.

Every language has a probability for each piece of one public subword vocabulary. The probability
of a word is the sum over all ways to cut it into pieces, computed by the forward algorithm, so no
single tokenisation decides.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals.llm.tokens import slices

WORD = re.compile(r"[^\W\d_]+")
MARK = "▁"
#: Words of more characters are scored one by one with rescaled sums, since their probabilities underflow.
#: Training reads them in parts of this length.
PART = 24
FLOOR = 1e-7
UNKNOWN = "und"


@dataclass
class Model:
    """``probabilities[piece number, language]``; number 0 is no piece, 1 an unknown character."""

    languages: list[str]
    pieces: dict[str, int]
    probabilities: np.ndarray
    longest: int = 1

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)


def read_pieces(path: str | None = None) -> dict[str, int]:
    """Lower-cased pieces of letters of a public sentence-piece vocabulary, numbered from 2."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = sorted({p for i in range(vocabulary.get_piece_size())
                     if (p := vocabulary.id_to_piece(i).lower()).strip(MARK).isalpha() or p == MARK})
    return {p: k + 2 for k, p in enumerate(pieces)}


def _cuts(n: int, longest: int) -> list[tuple[int, int]]:
    return [(i, j) for j in range(1, n + 1) for i in range(max(0, j - longest), j)]


def _numbers(words: list[str], cuts: list[tuple[int, int]], pieces: dict[str, int]) -> np.ndarray:
    get = pieces.get
    flat = np.fromiter((get(w[i:j], 0) for w in words for i, j in cuts), np.int32, len(words) * len(cuts))
    out = flat.reshape(len(words), len(cuts))
    single = np.array([j - i == 1 for i, j in cuts])
    out[:, single] = np.maximum(out[:, single], 1)
    return out


def _forward(numbers: np.ndarray, n: int, cuts: list[tuple[int, int]], probabilities: np.ndarray) -> np.ndarray:
    """Summed probability of every prefix: by length, word and language."""
    alpha = np.zeros((n + 1, len(numbers), probabilities.shape[1]))
    alpha[0] = 1
    for k, (i, j) in enumerate(cuts):
        alpha[j] += alpha[i] * probabilities[numbers[:, k]]
    return alpha


def _long_score(word: str, model: Model) -> np.ndarray:
    """Log-probability of a word of any length: the same sum, rescaled after every character."""
    sums, scale = np.ones((1, len(model.languages))), np.zeros(len(model.languages))
    for j in range(1, len(word) + 1):
        numbers = [model.pieces.get(word[i:j], int(j - i == 1)) for i in range(j - len(sums), j)]
        total = (sums * model.probabilities[numbers]).sum(axis=0)
        sums = np.concatenate([sums[max(0, len(sums) + 1 - model.longest):], total[None]]) / total
        scale += np.log(total)
    return scale


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """Log-probability of each word under every language."""
    out = np.zeros((len(words), len(model.languages)))
    by_length: dict[int, list[int]] = {}
    for k, w in enumerate(words):
        by_length.setdefault(len(w), []).append(k)
    for n, rows in by_length.items():
        if n > PART:
            for k in rows:
                out[k] = _long_score(words[k], model)
            continue
        cuts = _cuts(n, model.longest)
        for at in range(0, len(rows), 5000):
            some = rows[at:at + 5000]
            numbers = _numbers([words[k] for k in some], cuts, model.pieces)
            out[some] = np.log(_forward(numbers, n, cuts, model.probabilities)[n])
    return out


def _words(text: str) -> list[str]:
    return [MARK + w for w in WORD.findall(text.lower())]


def _expected(words: list[str], weights: np.ndarray, model: Model, language: int) -> np.ndarray:
    """Expected uses of each piece over all segmentations (forward and backward sums)."""
    out = np.zeros(len(model.probabilities))
    p = model.probabilities[:, language:language + 1]
    by_length: dict[int, list[int]] = {}
    for k, w in enumerate(words):
        by_length.setdefault(len(w), []).append(k)
    for n, rows in by_length.items():
        cuts = _cuts(n, model.longest)
        for at in range(0, len(rows), 5000):
            some = rows[at:at + 5000]
            numbers = _numbers([words[k] for k in some], cuts, model.pieces)
            alpha = _forward(numbers, n, cuts, p)[:, :, 0]
            beta = np.zeros_like(alpha)
            beta[n] = 1
            for k in range(len(cuts) - 1, -1, -1):
                i, j = cuts[k]
                beta[i] += p[numbers[:, k], 0] * beta[j]
            for k, (i, j) in enumerate(cuts):
                share = alpha[i] * p[numbers[:, k], 0] * beta[j] / alpha[n] * weights[some]
                out += np.bincount(numbers[:, k], share, len(out))
    return out


def train(labelled: DataFrame, pieces: dict[str, int], per_language: int = 400, rounds: int = 2) -> Model:
    """Fit piece probabilities per language from ``text`` and ``lang`` of ``labelled``.

    Uses about ``per_language`` rows of each language, chosen by a hash of the text; the counts
    that reach the driver are bounded by the vocabulary times the languages. Rows with a null
    language or text are not used.
    """
    rows = labelled.select("lang", "text").dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    limits = F.lit(0.0)
    for lang, size in sizes.items():
        limits = F.when(F.col("lang") == lang, min(1.0, per_language / size)).otherwise(limits)
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limits * (1 << 20))
    n = max(pieces.values(), default=1) + 1
    lengths = np.ones(n)
    for p, k in pieces.items():
        lengths[k] = len(p)
    start = np.where(np.arange(n) > 1, 0.05 ** lengths, 0.0)
    start[1] = FLOOR
    model = Model(languages, pieces, np.repeat(start[:, None], len(languages), axis=1))
    for _ in range(rounds if languages else 0):
        shared = labelled.sparkSession.sparkContext.broadcast(model)
        total = np.zeros((n, len(languages)))
        for r in _piece_counts(chosen, shared).collect():
            total[r["piece"], r["language"]] = r["uses"]
        total[:2] = 0
        smooth = total + np.where(np.arange(n) > 1, 0.1, 0.0)[:, None]
        fitted = smooth / smooth.sum(axis=0)
        fitted[1] = FLOOR
        model = Model(languages, pieces, fitted)
    return model


def _piece_counts(chosen: DataFrame, shared) -> DataFrame:
    def run(batches):
        model = shared.value
        counts: list[dict[str, int]] = [{} for _ in model.languages]
        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                own = counts[model.languages.index(lang)]
                for w in _words(text):
                    for part in (w[i:i + PART] for i in range(0, len(w), PART)):
                        own[part] = own.get(part, 0) + 1
        for k, own in enumerate(counts):
            uses = _expected(list(own), np.fromiter(own.values(), float, len(own)), model, k)
            some = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), k), pa.int32()), pa.array(some, pa.int32()), pa.array(uses[some])],
                ["language", "piece", "uses"])

    counted = chosen.mapInArrow(run, "language int, piece int, uses double")
    return counted.groupBy("language", "piece").agg(F.sum("uses").alias("uses"))


class Scorer:
    """Scores texts word by word; keeps the scores of words seen before, up to a bound."""

    def __init__(self, model: Model, words: int = 300_000):
        self.model, self.most = model, words
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known, self.scores, new = {}, self.scores[:0], list(words)
        for k, w in enumerate(new, len(self.known)):
            self.known[w] = k
        self.scores = np.concatenate([self.scores, word_scores(new, self.model)])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        parts = [_words(t) if t else [] for t in texts]
        names, scores = [], []
        for at in range(0, len(parts), 200):
            some = parts[at:at + 200]
            self._learn({w for words in some for w in words})
            for words in some:
                if not self.model.languages or not any(c.isalpha() for w in words for c in w):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = self.scores[[self.known[w] for w in words]].sum(axis=0)
                best = int(total.argmax())
                names.append(self.model.languages[best])
                scores.append(1 / sum(math.exp(max(x - total[best], -700.0)) for x in total))
        return names, scores


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (posterior, 0 to 1) from the whole text alone.

    Texts that are null or hold no letter get ``und`` and 0, as do all texts where nothing was
    learned. Columns of those two names are replaced.
    """
    rest = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = Scorer(shared.value)
        for part in slices(batches):
            names, scores = scorer.predict(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             [*part.schema.names, "lang_pred", "score"])

    return rest.mapInArrow(run, T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()),
                                              T.StructField("score", T.DoubleType())]))
