"""Exact duplicates found by comparing recipes of content-defined chunks.

A text without its white space is cut where its own characters say so, each chunk is named by the
SHA-256 of its content, and the ordered list of names is the text's recipe. Two texts are equal
when their recipes are, so only recipes are compared and moved, never the long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsignals.llm.common import saved, whole_text

#: A chunk ends after the first capital, digit or caseless letter past its smallest size, or at
#: its largest size.
CHUNK = r"(?s).{1023,16382}?[\p{Lu}\p{N}\p{Lo}]|.{1,16383}"


def _normalised() -> Column:
    return F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", "")


def _chunks(plain: Column) -> Column:
    return F.regexp_extract_all(plain, F.lit(CHUNK), F.lit(0))


def _recipe(plain: Column) -> Column:
    return F.transform(_chunks(plain), lambda c: F.unhex(F.sha2(c, 256)))


def chunk_store(docs: DataFrame) -> DataFrame:
    """Every distinct chunk once: ``chunk_id``, ``content`` and ``uses``.

    With the recipes this restores every text without its white space.
    """
    chunks = docs.select(F.explode(_chunks(_normalised())).alias("content"))
    return (chunks.groupBy("content").agg(F.count("*").alias("uses"))
            .select(F.unhex(F.sha2("content", 256)).alias("chunk_id"), "content", "uses"))


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_points`` (code points of the text), ``text_sha256`` and ``recipe``."""
    plain = docs.select("doc_id", F.char_length(whole_text()).cast("long").alias("n_points"),
                        _normalised().alias("plain"))
    return plain.select("doc_id", "n_points", F.sha2("plain", 256).alias("text_sha256"),
                        _recipe(F.col("plain")).alias("recipe"))


def _preference(n_points: Column) -> Column:
    """Largest for the row that stays: most code points, then smallest non-null doc_id."""
    return F.struct(n_points, F.col("doc_id").isNotNull(), -F.col("doc_id"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Null texts count as empty, and all empty texts are equal. Rows that repeat the kept row's
    doc_id and length are the same document and all carry ``kept``. A group of any size only
    costs one row per task before the shuffle; the join back reads a stored table, so a hot
    group's rows are split over tasks.
    """
    listed = saved(recipes(docs), "recipes")
    groups = (listed.groupBy("recipe", "text_sha256")
              .agg(F.count("*").alias("group_size"),
                   F.max(_preference(F.col("n_points"))).alias("best"))
              .filter("group_size > 1"))
    groups = saved(groups.select(F.col("text_sha256").alias("sha"), "group_size",
                                 F.col("best.n_points").alias("best_points"),
                                 (-F.col("best.col3")).alias("best_id")), "copies")
    single = F.col("sha").isNull()
    same = F.col("doc_id").eqNullSafe(F.col("best_id")) & (F.col("n_points") == F.col("best_points"))
    return (listed.drop("recipe").join(groups, F.col("text_sha256") == F.col("sha"), "left")
            .select("doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (single | same).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one whole row of each group of equal texts, columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row.alias("row"), _recipe(_normalised()).alias("recipe"),
                        _preference(F.char_length(whole_text())).alias("rank"))
    return keyed.groupBy("recipe").agg(F.max_by("row", "rank").alias("row")).select("row.*")
