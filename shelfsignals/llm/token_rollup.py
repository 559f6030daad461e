"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes adds what it inserts, takes off what it deletes and corrects what it revises.
Each batch is committed once: its rows lie in a folder of their own, and an entry in the commit log,
which only one writer can create, makes them count. A batch sent again changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsignals.llm.tokens import slices
from shelfsignals.sources.tables import path_exists

KEYS = ("source", "lang", "tokenizer")
#: The split pattern that the public byte-level rank files go with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHANGES = "source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` per row; ``path`` names a public rank file.

    The tokenizer's version is the file's name. Null and empty texts have no tokens.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    version = os.path.splitext(os.path.basename(path))[0]

    def run(batches):
        import tiktoken

        encoding = tiktoken.Encoding(version, pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())})
        for part in slices(batches):
            counts = [len(encoding.encode_ordinary(t)) if t else 0 for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "source", "lang")),
                 pa.array([version] * len(part)), pa.array(counts, pa.int64())],
                ["doc_id", "source", "lang", "tokenizer", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        run, f"doc_id {kind}, source string, lang string, tokenizer string, tokens long")


def changes(counted: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Signed totals per source, language and tokenizer that lead from ``previous`` to ``counted``.

    New documents add, missing ones subtract, and a revised count, source or language moves what
    it had. Unchanged documents cancel out.
    """
    signed = counted.select(*KEYS, F.lit(1).alias("docs"), "tokens")
    if previous is not None:
        signed = signed.union(previous.select(*KEYS, F.lit(-1), -F.col("tokens")))
    return (signed.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .filter("docs <> 0 or tokens <> 0"))


def _file(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def commit(store: str, batch: str, signed: DataFrame) -> bool:
    """Add a batch to the rollup in ``store``; False if that batch was committed before.

    The rows are written first. Creating the log entry, which fails where there is one, is the
    commit, so a writer that dies earlier leaves nothing that counts.
    """
    spark = signed.sparkSession
    if path_exists(spark, f"{store}/log/{batch}"):
        return False
    rows = f"{batch}-{uuid.uuid4().hex}"
    signed.write.parquet(f"{store}/rows/{rows}")
    files, entry = _file(spark, f"{store}/log/{batch}")
    try:
        out = files.create(entry, False)
    except Exception as error:
        if files.exists(entry):
            return False
        raise error
    out.write(bytearray(rows.encode()))
    out.close()
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, docs, tokens`` over all committed batches."""
    if not path_exists(spark, f"{store}/log"):
        return spark.createDataFrame([], CHANGES)
    committed = [r.value for r in spark.read.text(f"{store}/log").collect()]
    rows = spark.read.schema(CHANGES).parquet(*[f"{store}/rows/{c}" for c in committed])
    return (rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .filter("docs <> 0 or tokens <> 0"))
