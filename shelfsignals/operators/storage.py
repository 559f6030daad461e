"""Merges into the warehouse's partitioned Parquet tables, without a table format.

A merge never overwrites the path it reads. It:

1. stores the change and lists the cells (dates and key buckets) it touches, of which there are at most
   as many as calendar days times buckets, however large the data;
2. reads only those cells of the table (partition pruning) and stores their new content;
3. replaces the cells by that content with a dynamic partition overwrite.

A crash before step 3 leaves the table untouched. A merge that is given a ``token`` keeps its new content
under that name until step 3 is through: repeated with the same token after a crash inside step 3, it
takes that content and finishes the step.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsignals.operators.history import version_order
from shelfsignals.sources.tables import path_exists, read_or_empty
from shelfsignals.sources.warehouse import (BUCKET, CELL, DATE_PART, Warehouse, on_dates, with_date_part,
                                            write_partitioned)

MergePolicy = Callable[[DataFrame, DataFrame], DataFrame]


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run made."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def distinct_dates(df: DataFrame) -> list:
    """Distinct partition dates of ``df`` (at most one per calendar day)."""
    return sorted(r[0] for r in df.select(DATE_PART).distinct().collect() if r[0] is not None)


def touched_cells(rows: DataFrame) -> list[tuple]:
    """Date and bucket of every cell in which ``rows`` lie."""
    return sorted(tuple(r) for r in rows.select(*CELL).distinct().collect() if r[0] is not None)


def cell_marks(wh: Warehouse, cells: Iterable[tuple]) -> DataFrame:
    """The row of nulls that keeps each of ``cells`` in place."""
    return wh.spark.createDataFrame(list(cells), f"{DATE_PART} date, {BUCKET} int")


def replace_cells(wh: Warehouse, table: str, rows: DataFrame, cells: Iterable[tuple],
                  compression: str | None = None) -> None:
    """Make ``rows``, which carry the partition columns, the whole content of ``cells``."""
    cells = list(cells)
    if not cells:
        return
    write_partitioned(rows.unionByName(cell_marks(wh, cells), allowMissingColumns=True), wh.path(table), part=CELL,
                      dynamic=True, compression=compression, lookup=wh.LOOKUPS.get(table))
    wh.hold(table, cells)


def overlay_dates(wh: Warehouse, table: str, rows: DataFrame, dates: list) -> None:
    """Write ``dates`` of ``table`` as its input rows with ``rows`` on top, matched by key.

    Only the input table is read, never what an earlier call wrote, so a call that is repeated
    after a crash at any point ends with the same content. Everything is dealt by cell once: that
    serves the search for current versions, the match by key and the write.
    """
    if not dates:
        return
    cells = wh.cells_of(dates)
    stored = wh.versions_on(table, dates)
    both = (stored.withColumn("_new", F.lit(False))
            .unionByName(wh.with_cells(rows, table).select(*stored.columns, F.lit(True).alias("_new")))
            .unionByName(cell_marks(wh, cells).withColumn("_new", F.lit(True)), allowMissingColumns=True))
    versioned = table == "history"
    order = [F.col("_new").desc(), *(version_order(stored.drop(*CELL)) if versioned else [])]
    of_key = Window.partitionBy(*CELL, *wh.TABLE_KEYS[table]).orderBy(*order)
    kept = ~F.col("_replaced") & (F.col("_rank") == 1) if versioned else ~F.col("_replaced")
    content = (both.repartition(*CELL)
               .withColumns({"_replaced": F.first("_new").over(of_key), "_rank": F.row_number().over(of_key)})
               .where(F.col("_new") | kept).drop("_new", "_replaced", "_rank"))
    write_partitioned(content, wh.path(table), part=CELL, dynamic=True, lookup=wh.LOOKUPS.get(table), dealt=True)
    wh.hold(table, cells)


def kept_until_done(wh: Warehouse, name: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, Callable]:
    """The rows of ``build()``, stored under ``name``, and a function that removes them when all is done.

    If an earlier run stored them and did not get to the end, they are taken as they are. Steps that change
    what ``build`` reads can so be repeated after a crash. What an earlier run stored is left in place.
    """
    path = wh.path(f"_merges/{name}")
    found = path_exists(wh.spark, f"{path}/_SUCCESS")
    if not found:
        build().write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path), lambda: None if found else delete_path(wh.spark, path)


def merge_into(wh: Warehouse, table: str, updates: DataFrame, policy: MergePolicy,
               compression: str | None = None, token: str | None = None, stored: bool = False) -> list[tuple]:
    """Apply ``policy(existing, updates)`` to the cells that ``updates`` touch; returns those cells.

    Updates that are plain rows of files this merge leaves alone are ``stored`` already and not stored again.
    """
    changes = wh.staging_path(f"{table}-updates")

    def merged() -> DataFrame:
        rows = wh.with_cells(updates, table)
        if not stored:
            rows.write.mode("overwrite").parquet(changes)
        staged = rows if stored else read_or_empty(wh.spark, changes, rows.schema)
        cells = touched_cells(staged)
        existing = wh.read(table, keep_partition=True).where(
            # The same dates as a time range, which input tables without date folders can push down.
            on_dates(wh.TIME_COLUMNS[table], sorted({day for day, _ in cells})) & wh.in_cells(cells))
        return policy(existing, staged).unionByName(cell_marks(wh, cells), allowMissingColumns=True)

    content, done = kept_until_done(wh, f"{table}-{token or uuid.uuid4().hex[:12]}", merged)
    cells = touched_cells(content)
    replace_cells(wh, table, content.where(F.col(wh.TIME_COLUMNS[table]).isNotNull()), cells, compression)
    delete_path(wh.spark, changes)
    done()
    return cells


def land_rows(wh: Warehouse, table: str, rows: DataFrame, ts: str, epoch: str) -> list:
    """Store arriving ``rows`` by the date of ``ts`` and by ``epoch``; returns their dates.

    Landing an epoch again replaces what it stored before.
    """
    rows = with_date_part(rows, ts).withColumn("epoch", F.lit(epoch))
    staging = wh.staging_path(table)
    rows.write.mode("overwrite").parquet(staging)
    staged = read_or_empty(wh.spark, staging, rows.schema)
    dates = distinct_dates(staged)
    write_partitioned(staged, wh.path(table), part=[DATE_PART, "epoch"], dynamic=True)
    delete_path(wh.spark, staging)
    return dates


def replace_keys(key) -> MergePolicy:
    """Rows of ``updates`` replace every existing row with the same key."""
    def policy(existing: DataFrame, updates: DataFrame) -> DataFrame:
        kept = existing.join(updates.select(*key).distinct(), list(key), "left_anti")
        return kept.unionByName(updates.select(*existing.columns))
    return policy


def insert_missing(key) -> MergePolicy:
    """Rows of ``updates`` whose key is absent are added; existing rows win."""
    def policy(existing: DataFrame, updates: DataFrame) -> DataFrame:
        new = updates.join(existing.select(*key).distinct(), list(key), "left_anti")
        return existing.unionByName(new.select(*existing.columns))
    return policy


def delete_keys(key) -> MergePolicy:
    """Existing rows whose key is in ``updates`` are removed."""
    def policy(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates.select(*key).distinct(), list(key), "left_anti")
    return policy
