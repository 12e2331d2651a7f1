"""Tables kept in day folders, whose changes appear whole by one rename.

A store is a folder with one or more named tables. Every write goes to a fresh folder, split by day. A small list says
which folders make up each day of each table; it also holds marks, such as the load days taken in so far. A change
ends by renaming its new list into place, so readers see all of it or nothing, and a job that stops earlier leaves the
store as it was. Folders that a later list no longer names stay on disk, so running queries can finish reading them::

    store/_versions/00000007            the newest list
    store/report/write=3f2a/date=2026-10-05/part-...parquet
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks import files

_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class StoreConflict(RuntimeError):
    """Another job changed the store in the meantime; nothing of this change has appeared."""


def _folder(day: dt.date | None) -> str:
    return day.isoformat() if day else _NO_DAY


def _day(folder: str) -> dt.date | None:
    return None if folder == _NO_DAY else dt.date.fromisoformat(folder)


class Snapshot:
    """One state of a store: the folders of each table's days, and the marks."""

    def __init__(self, spark: SparkSession, path: str, version: int, folders: dict, marks: Iterable[str]):
        self.spark, self.path, self.version = spark, path.rstrip("/"), version
        self.folders: dict[str, dict[str, list[str]]] = folders
        self.marks = set(marks)

    def days(self, table: str) -> set[dt.date | None]:
        """The days for which the table has rows; None stands for rows without a day."""
        return {_day(one) for one in self.folders.get(table, {})}

    def read(self, table: str, schema: T.StructType, day: str, days: Iterable[dt.date | None] | None = None) -> DataFrame:
        """The table's rows, of all days or of some, in ``schema`` order. ``day`` names the column they are split by."""
        stored = self.folders.get(table, {})
        chosen = stored if days is None else {_folder(one) for one in days} & stored.keys()
        paths = [f"{self.path}/{table}/write={write}/{day}={one}" for one in sorted(chosen) for write in stored[one]]
        return self._read(table, schema, day, paths)

    def _read(self, table: str, schema: T.StructType, day: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        split = T.StructType([*(field for field in schema.fields if field.name != day), schema[day]])
        reader = self.spark.read.schema(split).option("basePath", f"{self.path}/{table}")
        return reader.parquet(*paths).select(*schema.names)


class Change(Snapshot):
    """A snapshot that takes in new rows; its own reads see them at once, others after it is published."""

    def __init__(self, spark: SparkSession, path: str, version: int, folders: dict, marks: Iterable[str]):
        super().__init__(spark, path, version, copy.deepcopy(folders), marks)
        self._before = folders

    def changed_days(self, table: str) -> set[dt.date | None]:
        """The days whose rows this change has added to, replaced or removed, known without reading any."""
        before, now = self._before.get(table, {}), self.folders.get(table, {})
        return {_day(one) for one in before.keys() | now.keys() if before.get(one) != now.get(one)}

    def _write(self, table: str, rows: DataFrame, day: str) -> tuple[str, list[str]]:
        write = uuid.uuid4().hex[:16]
        target = f"{self.path}/{table}/write={write}"
        rows.hint("rebalance", F.col(day)).write.partitionBy(day).parquet(target)
        names = files.list_names(self.spark, target)
        return write, [name.removeprefix(f"{day}=") for name in names if name.startswith(f"{day}=")]

    def add(self, table: str, rows: DataFrame, day: str) -> DataFrame:
        """Add rows to their days; returns them as written."""
        write, written = self._write(table, rows, day)
        for one in written:
            self.folders.setdefault(table, {}).setdefault(one, []).append(write)
        paths = [f"{self.path}/{table}/write={write}/{day}={one}" for one in written]
        return self._read(table, rows.schema, day, paths)

    def replace(self, table: str, rows: DataFrame, day: str, covered: Iterable[dt.date | None] = ()) -> DataFrame:
        """Put rows in place of all rows of their days; ``covered`` days without new rows end up empty."""
        write, written = self._write(table, rows, day)
        stored = self.folders.setdefault(table, {})
        for one in map(_folder, covered):
            stored.pop(one, None)
        stored.update({one: [write] for one in written})
        return self._read(table, rows.schema, day, [f"{self.path}/{table}/write={write}/{day}={one}" for one in written])


def latest(spark: SparkSession, path: str) -> Snapshot:
    """The store's newest state; a folder that does not exist is an empty store."""
    names = files.list_names(spark, f"{path.rstrip('/')}/_versions")
    version = max((int(name) for name in names if name.isdigit()), default=0)
    if not version:
        return Snapshot(spark, path, 0, {}, ())
    content = json.loads(files.read_text(spark, f"{path.rstrip('/')}/_versions/{version:08d}"))
    return Snapshot(spark, path, version, content["folders"], content["marks"])


@contextmanager
def change(spark: SparkSession, path: str) -> Iterator[Change]:
    """Collect changes to any of the store's tables and publish them together at the end, if nothing fails."""
    base = latest(spark, path)
    pending = Change(spark, path, base.version, base.folders, base.marks)
    yield pending
    publish(pending)


def publish(pending: Change) -> None:
    versions = f"{pending.path}/_versions"
    target = f"{versions}/{pending.version + 1:08d}"
    staged = f"{versions}/_staged-{uuid.uuid4().hex}"
    content = {"folders": pending.folders, "marks": sorted(pending.marks)}
    files.write_text(pending.spark, staged, json.dumps(content, indent=1))
    if files.exists(pending.spark, target):
        raise StoreConflict(f"{pending.path} has changed since this job read it")
    files.rename(pending.spark, staged, target)
