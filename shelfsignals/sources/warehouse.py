"""The engine's own storage: date-partitioned Parquet tables under one root.

Layout under a warehouse root:

* ``history/observed_date=YYYY-MM-DD/key_bucket=N`` -- current history, one row per key.
* ``prices/observed_date=.../key_bucket=N`` -- the hot price tier.
* ``cold/observed_date=.../key_bucket=N``   -- the cold archive, gzip-compressed.
* ``quarantine/batch_id=...``           -- rejected landed rows, one folder per batch.
* ``errors/batch_id=...``               -- structurally invalid responses.
* ``feeds/<feed>/year=YYYY/month=MM/day=DD`` -- delivered signal feeds.
* ``_staging/...``                      -- scratch of a running merge.
* ``_inputs/<table>``                   -- input rows that nightly jobs keep (:meth:`Warehouse.keep_input`).

The three keyed tables are rewritten one *cell* at a time: the rows of one date whose key falls into one
of ``buckets`` hash buckets. A late delivery of a few rows so rewrites a few buckets of their dates, not
the dates (see ``shelfsignals.operators.storage``). Jobs that start from plain input tables name them
with :meth:`Warehouse.import_tables`; a cell stays in the input table until a merge first rewrites it, so
nothing is copied that no merge touches.

A rewritten cell holds one row of nulls besides its data, which readers skip. It keeps an emptied cell in
place, so that the input's rows do not come back and no folder has to be removed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals import schemas
from shelfsignals.operators.history import current_history
from shelfsignals.session import new_run_dir
from shelfsignals.sources.tables import path_exists, read_or_empty, read_table
from shelfsignals.sources.tiers import dedupe_cold

DATE_PART = "observed_date"
BUCKET = "key_bucket"
CELL = [DATE_PART, BUCKET]


def on_dates(ts: str, dates: list):
    """Rows whose ``ts`` falls on one of ``dates``.

    One time-range test over the span of ``dates`` is pushed down to the
    Parquet scan (row groups outside it are skipped); the exact set test on
    the date runs on what is left.
    """
    if not dates:
        return F.lit(False)
    low = dt.datetime.combine(min(dates), dt.time())
    high = dt.datetime.combine(max(dates), dt.time()) + dt.timedelta(days=1)
    span = ((F.col(ts) >= F.lit(low.isoformat(sep=" ")).cast("timestamp"))
            & (F.col(ts) < F.lit(high.isoformat(sep=" ")).cast("timestamp")))
    return span & F.to_date(F.col(ts)).isin(list(dates))


def with_date_part(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(DATE_PART, F.to_date(F.col(ts)))


def partitioned_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(DATE_PART, T.DateType(), True)])


class Warehouse:
    """Paths and readers of one warehouse root.

    ``buckets`` is the number of key buckets per date. It must stay the same for all runs on one root;
    choose it so that one date's rows divided by it fit a task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._inputs: dict[str, DataFrame] = {}
        self._versions: dict[str, DataFrame] = {}
        self._held: dict[str, set] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A new, empty warehouse under the shared scratch root."""
        return cls(spark, new_run_dir(spark, job))

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, job: str) -> "Warehouse":
        """The lasting warehouse at ``path``, or a new one for this run if no path is given."""
        return cls(spark, path) if path else cls.fresh(spark, job)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    # Readers -------------------------------------------------------------
    TABLE_SCHEMAS = {"history": schemas.HISTORY, "prices": schemas.PRICES, "cold": schemas.PRICES}
    TABLE_KEYS = {"history": schemas.HISTORY_KEY, "prices": schemas.PRICES_KEY, "cold": schemas.PRICES_KEY}
    TIME_COLUMNS = {"history": "observed_at", "prices": "timestamp", "cold": "timestamp"}
    #: Order of a table's rows within a cell, and the column whose values its files list in Bloom filters.
    LOOKUPS = {"history": ("effective_at", "product_id")}

    def with_cells(self, df: DataFrame, table: str) -> DataFrame:
        """Add the partition columns of a keyed ``table``: the date and the key's bucket."""
        bucket = F.pmod(F.xxhash64(*self.TABLE_KEYS[table]), F.lit(self.buckets)).cast("int")
        return with_date_part(df, self.TIME_COLUMNS[table]).withColumn(BUCKET, bucket)

    def in_cells(self, cells: Iterable[tuple]) -> Column:
        """Whether a row with partition columns lies in one of ``cells``."""
        epoch = dt.date(1970, 1, 1)
        codes = sorted((day - epoch).days * self.buckets + bucket for day, bucket in cells)
        return F.coalesce((F.unix_date(DATE_PART) * self.buckets + F.col(BUCKET)).isin(codes), F.lit(False))

    def cells_of(self, dates: Iterable) -> list[tuple]:
        return [(day, bucket) for day in dates for bucket in range(self.buckets)]

    def written(self, table: str) -> DataFrame:
        """Rows of a keyed table that this warehouse holds itself, with the partition columns."""
        df = read_or_empty(self.spark, self.path(table), self._stored_schema(table))
        df = df.where(F.col(self.TIME_COLUMNS[table]).isNotNull())
        return df.where(self.in_cells(self._held[table])) if table in self._inputs else df

    def read(self, table: str, keep_partition: bool = False) -> DataFrame:
        """Rows of a keyed table; empty with its schema if absent."""
        if table not in self._inputs:
            df = self.written(table)
        elif self._held[table]:
            df = self.written(table).unionByName(self._inputs[table].where(~self.in_cells(self._held[table])))
        else:
            df = self._inputs[table]
        return df if keep_partition else df.drop(*CELL)

    def input_on(self, table: str, dates: list) -> DataFrame:
        """Rows of the input table behind ``table`` on ``dates``, as they were before any merge."""
        return self._inputs[table].where(on_dates(self.TIME_COLUMNS[table], dates))

    def versions_on(self, table: str, dates: list) -> DataFrame:
        """:meth:`input_on`, for history with all versions of each key if they are still to be told apart."""
        rows = self._versions.get(table, self._inputs[table])
        return rows.where(on_dates(self.TIME_COLUMNS[table], dates))

    def hold(self, table: str, cells: Iterable[tuple]) -> None:
        """Read ``cells`` of ``table`` from this warehouse from now on, no longer from its input."""
        self._held.setdefault(table, set()).update(cells)

    def history(self) -> DataFrame:
        return self.read("history")

    def hot(self) -> DataFrame:
        return self.read("prices")

    def cold(self) -> DataFrame:
        return self.read("cold")

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("quarantine"), schemas.QUARANTINE)

    def errors(self) -> DataFrame:
        schema = T.StructType(list(schemas.ERRORS.fields)
                              + [T.StructField("batch_id", T.StringType(), True)])
        return read_or_empty(self.spark, self.path("errors"), schema)

    def feed_root(self, feed: str) -> str:
        return self.path(os.path.join("feeds", feed))

    # Inputs --------------------------------------------------------------
    def import_tables(self, source_root: str, names, unfinished: Iterable = ()) -> "Warehouse":
        """Start tables from the input tables under ``source_root``, without copying them.

        ``history`` is read as current history (latest version per key), ``prices`` as the hot
        tier and ``cold_prices`` as the archive with one row per key. Cells stored in
        this warehouse take the place of the input's, but for those on the dates ``unfinished``, left by
        a batch that was cut off.
        """
        layouts = {"history": ("history", current_history), "prices": ("prices", None),
                   "cold_prices": ("cold", lambda df: dedupe_cold(df, list(schemas.PRICES_KEY)))}
        for name in names:
            if name not in layouts:
                raise ValueError(f"no warehouse layout for table {name!r}")
            target, clean = layouts[name]
            df = read_table(self.spark, source_root, name)
            self._held[target] = {cell for cell in self.stored_cells(target) if cell[0] not in set(unfinished)}
            self._inputs[target] = self.with_cells(clean(df) if clean else df, target)
            if target == "history":
                self._versions[target] = self.with_cells(df, target)
        return self

    def keep_input(self, table: str) -> "Warehouse":
        """Store the rows that ``table`` starts from, once for all runs on this warehouse, and read them from there.

        For jobs that read them again and again, where finding the current versions anew would cost a sort each time.
        """
        path, rows = self.path(f"_inputs/{table}"), self._inputs[table]
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)
        self._inputs[table] = self.spark.read.schema(rows.schema).parquet(path)
        self._versions.pop(table, None)
        return self

    def _stored_schema(self, table: str) -> T.StructType:
        return partitioned_schema(self.TABLE_SCHEMAS[table]).add(BUCKET, "integer")

    def stored_cells(self, table: str) -> list[tuple]:
        """Date and bucket of every partition of ``table`` in this warehouse."""
        if not path_exists(self.spark, self.path(table)):
            return []
        stored = self.spark.read.schema(self._stored_schema(table)).parquet(self.path(table))
        return [tuple(r) for r in stored.select(*CELL).distinct().collect()]


def write_partitioned(df: DataFrame, path: str, compression: str | None = None,
                      mode: str = "overwrite", part=DATE_PART, dynamic: bool = False,
                      lookup: tuple[str, str] | None = None, dealt: bool = False) -> None:
    """Write ``df`` partitioned by ``part``.

    The rebalance hint clusters rows by partition value so each date gets few
    files, while adaptive execution splits an oversized date across tasks and
    merges small ones. Rows that are ``dealt`` by partition already stay where they are.

    ``lookup`` names a column to sort each partition by and one to build Bloom filters on. Row groups then
    span short ranges of the first, and readers skip those that hold none of the wanted values of the second.
    """
    parts = [part] if isinstance(part, str) else list(part)
    rows = df if dealt else df.hint("rebalance", *parts)
    if lookup:
        rows = rows.sortWithinPartitions(*parts, lookup[0])
    writer = rows.write.mode(mode).partitionBy(*parts)
    if lookup:
        writer = writer.option(f"parquet.bloom.filter.enabled#{lookup[1]}", "true").option(
            "parquet.bloom.filter.adaptive.enabled", "true")
    if dynamic:
        # Replace only the partitions present in ``df``.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
