"""A training corpus from raw documents: language, exact copies, near copies, benchmarks, mixture.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps, which is written as Parquet and
read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsignals.llm import decontamination, exact_dedup, jaccard_join, language_id, mixing, queries
from shelfsignals.llm.common import saved
from shelfsignals.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the learned languages, with that language in ``lang``."""
    found = language_id.identify(docs, queries.train_language_model(docs))
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(
        *[F.col("lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of five-word-shingle near copies (similarity 0.8 or more)."""
    return jaccard_join.drop_similar(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mixture reads, with ``n_epochs`` and ``n_taken`` tokens."""
    mixed = mixing.mix(queries.mixture_docs(docs), queries.MIX_SHARE, queries.MIX_WEIGHTS)
    return mixed.filter("n_taken > 0")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
