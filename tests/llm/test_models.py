"""The language and secret models on strings that plain rules get wrong, and benchmark items without an id."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsignals.llm import decontamination, language_id, secret_scan

ORDINARY = ["------------", "============", "2024-01-15/2024-02-15", "0800-123-4567", "user_id_2024_backup",
            "iso-8859-1-text", "src/main/java/com/example", "MAX_BUFFER_SIZE"]


def _sum_of_cuts(word: str, model: language_id.Model) -> np.ndarray:
    """Probability of a word by its first piece and the rest of the word, for every possible first piece."""
    sums = {len(word): np.ones(len(model.languages))}
    for i in range(len(word) - 1, -1, -1):
        sums[i] = sum(model.probabilities[model.pieces.get(word[i:j], int(j == i + 1))] * sums[j]
                      for j in range(i + 1, len(word) + 1))
    return sums[0]


def test_forward_sum_uses_pieces_of_any_length():
    rng = random.Random(4)
    pieces = sorted({"".join(rng.choices("ab", k=n)) for n in (1, 2, 3, 5, 9, 13, 17) for _ in range(6)})
    probabilities = np.random.default_rng(1).uniform(0.01, 0.2, (len(pieces) + 2, 3))
    probabilities[:2] = [[0.0], [1e-7]]
    model = language_id.Model(["x", "y", "z"], {p: k + 2 for k, p in enumerate(pieces)}, probabilities)
    words = ["".join(rng.choices("abc", [9, 9, 1], k=n)) for n in (*range(1, 40), 60)] + [pieces[-1], max(pieces, key=len)]
    want = [np.log(_sum_of_cuts(w, model)) for w in words]
    assert np.allclose(language_id.word_scores(words, model), want)
    assert np.isfinite(language_id.word_scores(["c" * 3000], model)).all()


def test_every_letter_piece_of_the_vocabulary_is_read():
    assert max(map(len, language_id.read_pieces())) > 8


def test_ordinary_strings_are_no_secrets(spark):
    # Prose and random strings made up for this test.
    rng = random.Random(8)
    words = ["report", "station", "user", "index", "example", "buffer", "maximal", "backup", "text", "main", "source",
             "international", "size", "common", "java", "identity", "iso", "12", "2024", "7"]
    prose = [(k, " ".join(rng.choices(words, k=60)) + f' token="{"".join(rng.choices(string.hexdigits, k=24))}"')
             for k in range(300)]
    ratios = secret_scan.train_ratios(spark.createDataFrame(prose, "doc_id long, text string"))
    letters = string.ascii_letters + string.digits
    strings = ORDINARY + ["".join(rng.choices(letters, k=16 + k % 17)) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(strings)), "doc_id long, text string")
    found = {r["doc_id"] for r in secret_scan.scan_secrets(docs, ratios, "doc_id").where(F.size("spans") > 0).collect()}
    assert [s for k, s in enumerate(ORDINARY) if k in found] == []
    assert len(found) >= 180


@pytest.mark.parametrize("name", [None, "b"])
def test_items_without_an_id_count(spark, name):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"say {passage} again"), (2, "nothing here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(name, passage), ("a", passage)], "item_id string, text string")
    found = decontamination.find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["items"]) for r in found] == [(10, ["a", name]), (0, [])]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [2]
