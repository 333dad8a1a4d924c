"""Stored tables as Parquet folders, with safe replacement, upserts and appends.

`SnapshotTable` keeps each refresh in its own folder, `version=<stamp>-full` for a complete table or
`version=<stamp>-merge` for rows that replace rows of the same key. A folder counts only once its
write committed, so readers never see a half-written table and a failed refresh leaves the previous
version current. `AppendTable` stores each loaded batch in its own `batch=<stamp>` folder, written by
one job, so a batch is either wholly present or absent.

What is known about a folder is written before the folder itself, so it is there whenever the folder
counts: which batches of its source table a version covers (`covers/`), and which days of earlier batches
a batch replaces (`days/`). The last day of a batch is noted after it (`last_day/`) and looked up in the batch
when the note is missing. A job that updates one table from another compares the two, and so finds what
a stopped run left undone.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.operators.joins import without_keys
from skymart.sources import fs


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of landed tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stamp() -> str:
    """A folder suffix that sorts in creation order and is unique."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def conform(df: DataFrame, schema: T.StructType, defaults: bool = True) -> DataFrame:
    """Select `schema`'s columns by name, cast to its types; with `defaults`, NULL becomes ''/0/epoch/[]."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if defaults:
            c = F.coalesce(c, _default(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def clustered(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on `key`, so that files hold sorted key ranges, one after another.

    Ranges are also cut within a key, by a hash of the row, so a key with very many rows is spread over several
    files that follow each other.
    """
    within = F.xxhash64(*(F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, T.MapType)))
    order = [F.col(key), within]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(key)


#: In a merge version, true for a key whose row is to go.
REMOVED = "__removed"


def _write_record(spark: SparkSession, path: str, values: Iterable, kind: str) -> None:
    spark.createDataFrame([(value,) for value in values], f"value {kind}").coalesce(1).write.parquet(path)


def _read_records(spark: SparkSession, paths: Iterable[str], kind: str) -> list:
    """The values of all records that exist."""
    found = [path for path in paths if fs.exists(spark, path)]
    return [r[0] for r in spark.read.schema(f"value {kind}").parquet(*found).collect()] if found else []


class _Folders:
    """What both kinds of table know about the folders that hold their rows."""

    prefix: str

    def __init__(self, location: str):
        self.location = location.rstrip("/")
        self._written: list[str] = []

    def stored_folders(self, spark: SparkSession) -> list[str]:
        """Every folder under the table's location that holds rows, also outdated and half-written ones."""
        return [f"{self.location}/{n}" for n in fs.child_folders(spark, self.location) if n.startswith(self.prefix)]

    def delete_written(self, spark: SparkSession) -> None:
        """Deletes the folders that this object itself has written. Those of earlier runs are never touched."""
        while self._written:
            fs.delete(spark, self._written.pop())


class SnapshotTable(_Folders):
    """A table replaced whole, or merged by key, one committed version folder at a time."""

    prefix = "version="

    def _versions(self, spark: SparkSession) -> list[str]:
        names = [n for n in fs.child_folders(spark, self.location) if n.startswith("version=")]
        return [n for n in names if fs.is_complete(spark, f"{self.location}/{n}")]

    def exists(self, spark: SparkSession) -> bool:
        return any(n.endswith("-full") for n in self._versions(spark))

    def _write(self, kind: str, df: DataFrame, sort_key: str | None, covers: Iterable[str]) -> str:
        out, name, batches = clustered(df, sort_key) if sort_key else df, f"version={stamp()}-{kind}", sorted(covers)
        if batches:
            _write_record(df.sparkSession, f"{self.location}/covers/{name}", batches, "string")
        self._written.append(f"{self.location}/{name}")
        out.write.mode("errorifexists").parquet(self._written[-1])
        return self._written[-1]

    def replace(self, df: DataFrame, sort_key: str | None = None, covers: Iterable[str] = ()) -> str:
        """Write `df` as the new complete version; the old one stays current until this commits.

        `covers` names the batches of the table's source that went into `df`.
        """
        return self._write("full", df, sort_key, covers)

    def merge(self, rows: DataFrame, sort_key: str | None = None, covers: Iterable[str] = ()) -> str:
        """Write `rows` as a merge version: each replaces the current row of its key, or is added.

        A row whose column `REMOVED` is true only removes the row of its key. Only the given rows are written;
        rows of other keys are left as they are. `covers` names the source batches that the table covers now,
        besides those it covered before.
        """
        return self._write("merge", rows, sort_key, covers)

    def _current(self, spark: SparkSession) -> list[str]:
        """The latest complete version and the merges after it."""
        versions = self._versions(spark)
        fulls = [i for i, n in enumerate(versions) if n.endswith("-full")]
        if not fulls:
            raise FileNotFoundError(f"no committed version of {self.location}")
        return versions[fulls[-1] :]

    def covered(self, spark: SparkSession) -> set[str]:
        """The batches of the source table that the current rows take into account."""
        return set(_read_records(spark, [f"{self.location}/covers/{n}" for n in self._current(spark)], "string"))

    def read(self, spark: SparkSession, key: Sequence[str] | None = None) -> DataFrame:
        """The current table: the latest complete version, with later merge versions applied by `key`.

        The merges are read in one scan and reduced to the newest row of each key. Rows of the complete version
        stay unless a merge has their key. Most of those are told by a small note of the merged keys, however many
        these are, and are not shuffled.
        """
        current = [f"{self.location}/{name}" for name in self._current(spark)]
        table = spark.read.parquet(current[0])
        if len(current) == 1:
            return table
        if not key:
            raise ValueError("reading a merged table needs its key")
        layout = T.StructType([*table.schema.fields, T.StructField(REMOVED, T.BooleanType())])
        rows = spark.read.schema(layout).option("basePath", self.location).parquet(*current[1:])
        newest = F.max_by(F.struct(*table.columns, REMOVED), "version").alias("row")
        merged = rows.groupBy(*key).agg(newest).where(~F.coalesce(F.col("row")[REMOVED], F.lit(False)))
        untouched = without_keys(table, rows, key)
        return untouched.union(merged.select(*(F.col("row")[c].alias(c) for c in table.columns)))

    def compact(self, spark: SparkSession, key: Sequence[str], most_merges: int = 0) -> None:
        """Write the current table as a complete version when more than `most_merges` merges lie over the last one."""
        versions = self._versions(spark)
        merges = next((n for n, name in enumerate(reversed(versions)) if name.endswith("-full")), 0)
        if merges > most_merges:
            self.replace(self.read(spark, key), covers=self.covered(spark))


def in_days(column: str, days: Sequence[dt.date]) -> Column:
    """True when the column is one of `days`; false, not NULL, for a missing date."""
    return F.coalesce(F.col(column).isin(list(days)), F.lit(False))


class AppendTable(_Folders):
    """A table that grows by batches; `seeds` are earlier read-only locations that belong to it."""

    prefix = "batch="

    def __init__(self, location: str, schema: T.StructType, seeds: Iterable[str] = ()):
        super().__init__(location)
        self.schema = schema
        self.seeds = tuple(seeds)

    def batches(self, spark: SparkSession) -> list[str]:
        names = [n for n in fs.child_folders(spark, self.location) if n.startswith("batch=")]
        return [n for n in names if fs.is_complete(spark, f"{self.location}/{n}")]

    def read_batches(self, spark: SparkSession, batches: Sequence[str]) -> DataFrame:
        """The rows of the given batches, in one scan."""
        if not batches:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.location}/{batch}" for batch in batches]
        return spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def read(self, spark: SparkSession, before: str | None = None) -> DataFrame:
        """Every stored row: the seeds, then all committed batches, without days that a later batch replaced.

        With `before`, the rows as they were when that batch was written.
        """
        parts = [conform(spark.read.parquet(s), self.schema, defaults=False) for s in self.seeds]
        batches = [batch for batch in self.batches(spark) if before is None or batch < before]
        waiting: list[str] = []
        for batch in batches:
            days = self.replaced_days(spark, batch)
            if days:
                parts += [self.read_batches(spark, waiting)] if waiting else []
                parts, waiting = [part.where(~in_days("date", days)) for part in parts], []
            waiting.append(batch)
        if waiting or not parts:
            parts.append(self.read_batches(spark, waiting))
        return reduce(DataFrame.unionByName, parts)

    def replaced_days(self, spark: SparkSession, batch: str) -> list[dt.date]:
        """The days of which `batch` holds all rows, in place of those stored before."""
        return _read_records(spark, [f"{self.location}/days/{batch}"], "date")

    def last_day(self, spark: SparkSession, column: str = "date") -> dt.date | None:
        """The greatest date stored, None for an empty table.

        Batches whose last day was noted when they were written are not read, and neither are the seeds after
        the first time. Only when the last day was replaced later is the whole column read.
        """
        batches = self.batches(spark)
        noted = set(fs.child_folders(spark, f"{self.location}/last_day"))
        parts = [(batch, self.read_batches(spark, [batch])) for batch in batches if batch not in noted]
        if self.seeds and "seeds" not in noted:
            parts.append(("seeds", reduce(DataFrame.unionByName, [spark.read.parquet(s).select(column) for s in self.seeds])))
        for name, rows in parts:
            self._note_last_day(spark, name, rows.agg(F.max(column)).first()[0])
        days = _read_records(spark, [f"{self.location}/last_day/{name}" for name in ("seeds", *batches)], "date")
        last = max((day for day in days if day), default=None)
        if last and any(last in self.replaced_days(spark, batch) for batch in batches):
            return self.read(spark).agg(F.max(column)).first()[0]
        return last

    def _note_last_day(self, spark: SparkSession, name: str, day: dt.date | None) -> None:
        _write_record(spark, f"{self.location}/last_day/{name}", [day], "date")

    def read_batch(self, spark: SparkSession, batch: str) -> DataFrame:
        return self.read_batches(spark, [batch])

    def append(
        self,
        df: DataFrame,
        sort_key: str | None = None,
        batch: str | None = None,
        replaces: Sequence[dt.date] = (),
        day_column: str | None = None,
    ) -> str:
        """Write `df` as one new batch in a single job and return the batch folder name.

        Earlier rows dated on the days that it `replaces` no longer count once it is committed. The last day in
        `day_column` is found while the rows are written, and noted for `last_day`.
        """
        name = f"batch={batch or stamp()}"
        if replaces:
            _write_record(df.sparkSession, f"{self.location}/days/{name}", replaces, "date")
        out = df.sortWithinPartitions(sort_key) if sort_key else df
        if fs.exists(df.sparkSession, f"{self.location}/{name}"):
            raise FileExistsError(f"{self.location}/{name}")
        self._written.append(f"{self.location}/{name}")
        seen = Observation()
        out = out.observe(seen, F.max(day_column).alias("last")) if day_column else out
        out.write.mode("errorifexists").parquet(self._written[-1])
        if day_column:
            self._note_last_day(df.sparkSession, name, seen.get["last"])
        return name

    def append_once(self, df: DataFrame, batch: str, sort_key: str | None = None) -> None:
        """Append `df` as `batch`, unless an earlier attempt has committed it.

        Each attempt writes to a folder of its own, so one that was cut short stands in nobody's way: its
        folder never commits and is never read.
        """
        if not any(name.startswith(f"batch={batch}.") for name in self.batches(df.sparkSession)):
            self.append(df, sort_key, f"{batch}.{stamp()}")
