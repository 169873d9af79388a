"""Writing store and archive tables safely.

- ``append_table``: add rows to a table folder; Spark's commit protocol makes
  the append all-or-nothing, so a retried job never sees half an append.
- ``replace_table``: write a complete new version next to the table and
  swap it in with two renames, so readers see the old or the new version,
  never a partly written one. The old version is kept beside it.
- ``overwrite_partitions``: replace only the ``year/month/day`` partitions
  present in the data (dynamic partition overwrite).
- ``store_lock``: one writer at a time; others wait.
- ``remember_last_id``: ids of removed rows are never given out again.
"""

from __future__ import annotations

import contextlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.sources.store import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows to ``<root>/<name>.parquet`` (a folder of part files)."""
    df.write.mode("append").parquet(table_path(root, name))


def create_empty_store(spark: SparkSession, root: str) -> str:
    """Typed, empty versions of the seven hot-store tables under ``root``."""
    for name in schemas.STORE_TABLES:
        spark.createDataFrame([], schemas.SCHEMAS[name]).write.mode("errorifexists").parquet(table_path(root, name))
    return root


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table folder at ``path`` with the rows of ``df``.

    The new version is written to a sibling folder first; only after that
    write has committed are the folders swapped. Returns the folder where
    the previous version was kept (or ``""`` when there was none).
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    staged = f"{path}.__staged-{tag}"
    df.write.mode("errorifexists").parquet(staged)
    kept = ""
    if path_exists(spark, path):
        kept = f"{path}.__replaced-{tag}"
        rename(spark, path, kept)
    rename(spark, staged, path)
    return kept


def overwrite_partitions(df: DataFrame, path: str, columns=schemas.PARTITION_COLUMNS) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for; keep the rest."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def recover_table(spark: SparkSession, path: str) -> None:
    """Finish a replacement that stopped between its two renames.

    The table is then missing, and its complete new version lies beside it.
    """
    if path_exists(spark, path):
        return
    fs, p = _fs(spark, path)
    if not fs.exists(p.getParent()):
        return
    prefix = f"{p.getName()}.__staged-"
    staged = [
        (s.getModificationTime(), s.getPath().toString())
        for s in fs.listStatus(p.getParent())
        if s.getPath().getName().startswith(prefix) and path_exists(spark, f"{s.getPath().toString()}/_SUCCESS")
    ]
    if staged:
        rename(spark, max(staged)[1], path)


def remember_last_id(df: DataFrame, root: str, name: str) -> None:
    """Keep the largest ``id`` of ``df`` beside the store, so that no later row of the table gets it again."""
    last = df.agg(F.max("id").cast("long").alias("id")).where("id IS NOT NULL")
    last.write.mode("append").parquet(f"{root.rstrip('/')}/_last_ids/{name}")


def remembered_ids(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The ids kept by ``remember_last_id``; empty when no row was ever removed."""
    path = f"{root.rstrip('/')}/_last_ids/{name}"
    if path_exists(spark, path):
        return spark.read.schema("id bigint").parquet(path)
    return spark.createDataFrame([], "id bigint")


def _last_marker(fs, folder, name: str) -> tuple[int, float]:
    """Number of the newest lock marker (-1: none), and when it was made."""
    found = [(-1, 0.0)]
    if fs.exists(folder):
        for status in fs.listStatus(folder):
            start, _, number = status.getPath().getName().rpartition("-")
            if start == name and number.isdigit():
                found.append((int(number), status.getModificationTime() / 1000))
    return max(found)


@contextlib.contextmanager
def store_lock(spark: SparkSession, root: str, name: str = "writer", wait_seconds: float = 900,
               expires_seconds: float = 6 * 3600):
    """Let only one writer change the store at a time while the block runs.

    A second writer (a purge during an ingest, say) waits up to ``wait_seconds`` and then fails. The holder is whoever made the
    marker with the highest number under ``<root>/_locks``; a marker older than ``expires_seconds`` was left by a job that died, and
    the next writer takes the number after it.
    """
    fs, folder = _fs(spark, f"{root.rstrip('/')}/_locks")
    deadline = time.monotonic() + wait_seconds
    while True:
        number, made = _last_marker(fs, folder, name)
        if number < 0 or time.time() - made > expires_seconds:
            _, marker = _fs(spark, f"{root.rstrip('/')}/_locks/{name}-{number + 1:06d}")
            if fs.createNewFile(marker):
                break
        if time.monotonic() > deadline:
            raise TimeoutError(f"store is locked by another job: {folder.toString()}/{name}-{number:06d}")
        time.sleep(min(1.0, max(wait_seconds, 0.01)))
    try:
        yield marker.toString()
    finally:
        fs.delete(marker, False)
