"""Whole versions of store and archive, published together, to read from and to go back to.

``<root>/data`` holds written data that never changes, and ``<root>/versions/v=<number>`` lists what makes up a version: one folder
for each store table, and one for each day of the archive. A version exists once its list is complete, so all its tables appear at
the same moment, and a reader sees one version whole. Days of the archive whose files haven't changed since the version before are listed
again, not copied. Copies are written in files of even size, however many small ones the appends left.

A version expires by a marker beside the lists. Its storage is freed where this object wrote it; data of earlier runs is never
deleted here but named by ``unused``, for whoever cleans the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.plans.archive import in_days
from verdant.session import use_utc
from verdant.sinks.store import _fs, path_exists, remembered_ids, store_lock
from verdant.sources.store import read_archive, read_table, table_path

FILE_BYTES = 256 << 20
PARTS = list(schemas.PARTITION_COLUMNS)
ARCHIVE = "archived_reading"
#: ``files`` tells whether a day of the archive has changed; ``last_id`` is the largest id that the store ever removed.
LISTED = "table_name string, closes date, path string, year int, month int, day int, files string, last_id bigint"


def _file_count(size) -> F.Column:
    return F.greatest(F.ceil(size / F.lit(FILE_BYTES)), F.lit(1)).cast("int")


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Path and length of the data files of a table, with its partition columns; no file is opened."""
    return spark.read.format("binaryFile").load(path).drop("content", "modificationTime")


class StoreVersions:
    """The versions kept under ``root``, a folder of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _numbers(self, folder: str) -> set[int]:
        fs, path = _fs(self.spark, f"{self.root}/{folder}")
        return {int(s.getPath().getName().removeprefix("v=")) for s in fs.listStatus(path)} if fs.exists(path) else set()

    def numbers(self) -> list[int]:
        """Versions that can be read, oldest first."""
        return sorted(n for n in self._numbers("versions") - self._numbers("expired") if path_exists(self.spark, f"{self._list(n)}/_SUCCESS"))

    def _list(self, version: int) -> str:
        return f"{self.root}/versions/v={version}"

    def listed(self, version: int) -> DataFrame:
        """What makes up a version: a row per store table and per day of the archive."""
        return self.spark.read.schema(LISTED).parquet(self._list(version))

    def publish(self, store_root: str, archive_root: str, closes: dt.date | None = None) -> int:
        """Keep store and archive as they are now as the next version; ``closes`` is the day it stands for. Returns its number."""
        with store_lock(self.spark, store_root):
            rows = [self._copy_table(store_root, name, closes) for name in schemas.STORE_TABLES] + self._copy_days(archive_root, closes)
            version = max(self._numbers("versions"), default=-1) + 1
            self.spark.createDataFrame(rows, LISTED).coalesce(1).write.parquet(self._list(version))
        return version

    def _copy_table(self, store_root: str, name: str, closes: dt.date | None) -> tuple:
        count = stored_files(self.spark, table_path(store_root, name)).agg(_file_count(F.coalesce(F.sum("length"), F.lit(0)))).first()[0]
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        read_table(self.spark, store_root, name).coalesce(count).write.parquet(path)
        self._written.add(path)
        last_id = remembered_ids(self.spark, store_root, name).agg(F.max("id")).first()[0]
        return name, closes, path, None, None, None, None, last_id

    def _copy_days(self, archive_root: str, closes: dt.date | None) -> list[tuple]:
        """List every day of the archive; copy those whose files differ from the newest version's."""
        names = F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", "path", "length"))), "\n")
        days = stored_files(self.spark, table_path(archive_root, ARCHIVE)).groupBy(*PARTS).agg(
            F.sha2(names, 256).alias("files"), _file_count(F.sum("length")).alias("_count")).collect()
        known = {}
        if self.numbers():
            known = {tuple(r[c] for c in (*PARTS, "files")): r.path for r in self.listed(self.numbers()[-1]).where(F.col("table_name") == ARCHIVE).collect()}
        changed = [d for d in days if tuple(d)[:4] not in known]
        folder = f"{self.root}/data/{ARCHIVE}/write={uuid.uuid4().hex}"
        if changed:
            counts = self.spark.createDataFrame([(d.year, d.month, d.day, d["_count"]) for d in changed], "year int, month int, day int, _count int")
            rows = read_archive(self.spark, archive_root).where(in_days(counts)).join(F.broadcast(counts), PARTS)  # One row a day.
            slot = F.pmod(F.xxhash64("id"), F.col("_count"))
            spread = rows.repartition(sum(d["_count"] for d in changed), *PARTS, slot).select(*schemas.ARCHIVED_READING.fieldNames())
            spread.write.partitionBy(*PARTS).parquet(folder)
        listed = []
        for d in days:
            path = known.get(tuple(d)[:4])
            if path is None:
                path = f"{folder}/year={d.year}/month={d.month}/day={d.day}"
                self._written.add(path)
            listed.append((ARCHIVE, closes, path, d.year, d.month, d.day, d.files, None))
        return listed

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as the given version has it (default: the newest)."""
        version = self.numbers()[-1] if version is None else version
        if version not in self.numbers():
            raise ValueError(f"version {version} has expired or never existed")
        paths = [r.path for r in self.listed(version).where(F.col("table_name") == name).select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], schemas.SCHEMAS[name])
        reader = self.spark.read.schema(schemas.SCHEMAS[name])
        if name == ARCHIVE:
            reader = reader.option("basePath", f"{self.root}/data/{ARCHIVE}")
        return reader.parquet(*paths).select(*schemas.SCHEMAS[name].fieldNames())

    def restore(self, version: int, store_root: str, archive_root: str) -> None:
        """Write the tables of a version to a new store and archive, from which the jobs go on as they did then.

        Both folders must be new: what went wrong stays where it is until someone has looked at it.
        """
        for name in schemas.STORE_TABLES:
            self.read(name, version).write.parquet(table_path(store_root, name))
        for name, last_id in self.listed(version).where("last_id IS NOT NULL").select("table_name", "last_id").collect():
            self.spark.createDataFrame([(last_id,)], "id bigint").write.parquet(f"{store_root.rstrip('/')}/_last_ids/{name}")
        self.read(ARCHIVE, version).write.partitionBy(*PARTS).parquet(table_path(archive_root, ARCHIVE))

    def expire(self, keep: int = 2) -> None:
        """Keep the newest ``keep`` versions readable; free what this object wrote and none of them uses."""
        if keep < 1:
            raise ValueError("at least one version must stay")
        old = self.numbers()[:-keep]
        for version in old:
            fs, marker = _fs(self.spark, f"{self.root}/expired/v={version}")
            fs.createNewFile(marker)
        for path in self._written & {r.path for r in self.unused().collect()}:
            fs, folder = _fs(self.spark, path)
            fs.delete(folder, True)
            self._written.discard(path)

    def unused(self) -> DataFrame:
        """Folders (``path``) that only expired versions list."""
        gone = self._numbers("versions") & self._numbers("expired")
        paths = {n: self.listed(n).select("path") for n in [*gone, *self.numbers()]}
        empty = self.spark.createDataFrame([], "path string")
        old, kept = (reduce(DataFrame.union, [paths[n] for n in some], empty) for some in (gone, self.numbers()))
        return old.distinct().join(kept, "path", "left_anti")

    def report(self) -> DataFrame:
        """Per kept version and table: ``version, table_name, day`` that it closes, and its ``rows`` as read back."""
        lines = []
        for version in self.numbers():
            closes = self.listed(version).agg(F.max("closes").alias("day"))
            for name in (*schemas.STORE_TABLES, ARCHIVE):
                rows = self.read(name, version).agg(F.count(F.lit(1)).alias("rows"))
                lines.append(closes.crossJoin(rows).select(F.lit(version).cast("long").alias("version"), F.lit(name).alias("table_name"), "day", "rows"))
        return reduce(DataFrame.unionByName, lines)
