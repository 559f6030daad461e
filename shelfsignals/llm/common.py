"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsignals.session import new_run_dir

#: Runs of ASCII letters, digits and all non-ASCII characters, for text lower-cased in A-Z.
ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so no other character changes or grows."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage, survives lost executors, and gives later joins real sizes and fresh
    exchanges, which adaptive execution can split where one key holds much of the rows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
