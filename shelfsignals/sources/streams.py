"""Streaming readers of the engine's tables.

A file stream source watches a folder. A table stored as one file is
watched through its parent folder with a glob filter on its name; a table
stored as a folder of files is watched directly. Every stream reads with
the table's declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfsignals import schemas
from shelfsignals.session import apply_result_conf
from shelfsignals.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    apply_result_conf(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
