"""The corpus operators applied to the tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsignals.llm import (decontamination, exact_dedup, jaccard_join, language_id, licences, lm_scoring,
                              mixing, packing, resampling, secret_scan, token_rollup, wrappers)
from shelfsignals.llm.common import saved, whole_text
from shelfsignals.session import new_run_dir
from shelfsignals.sources.tables import read_table

#: Share of all tokens that the mixture asks for, and target weights; other values weigh 1.
MIX_SHARE = 0.6
MIX_WEIGHTS = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0}}
#: Documents with at least so many words count as the long-form domain.
LONG_FORM = 500


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licences.scan_licences(read_table(spark, root, "documents"), "doc_id")
    base = F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("templates.label"))), ",").alias("labels"), "score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.duplicate_groups(read_table(spark, root, "documents"))


def train_language_model(docs: DataFrame) -> language_id.Model:
    """Piece models from the labelled documents outside the held-out quarter."""
    return language_id.train(docs.filter(~_held_out()), language_id.read_pieces())


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = train_language_model(docs)
    return language_id.identify(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")


def mixture_docs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``domain`` (long or short form)."""
    counted = docs.withColumn("n_tokens", F.regexp_count(whole_text(), F.lit(r"\S+")).cast("long"))
    return counted.withColumn("domain", F.when(F.col("n_tokens") >= LONG_FORM, "long").otherwise("short"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often, and with how many tokens, the mixture reads each document."""
    docs = mixture_docs(read_table(spark, root, "documents")).drop("text", "n_chars")
    return mixing.mix(saved(docs, "counted"), MIX_SHARE, MIX_WEIGHTS)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages that every document holds."""
    found = decontamination.find_contamination(read_table(spark, root, "documents"),
                                               read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking strings of every document."""
    docs = read_table(spark, root, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.train_ratios(docs), "doc_id")

    def count(kind: str):
        number = secret_scan.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS[:-1]),
                        F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return (jaccard_join.similar_groups(read_table(spark, root, "documents"))
            .select("doc_id", "n_shingles", "component_id"))


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document reads like those labelled as good."""
    return lm_scoring.score(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals by source, language and tokenizer after the documents are committed as a batch."""
    store = new_run_dir(spark, "token-rollup")
    counted = token_rollup.count_tokens(read_table(spark, root, "documents"))
    token_rollup.commit(store, "documents", token_rollup.changes(counted))
    return token_rollup.totals(spark, store)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"))
    # The ids are compared by checksum here, so the packing moves no tokens. Stored first, the pieces are
    # numbered by the Python workers that cut them; in one step each task would hold two workers at once.
    return packing.pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "tokens")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn towards the wording of the benchmark."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
