"""The nightly archive: closed days to day-partitioned Parquet, then the purge.

Writes replace whole ``year/month/day`` partitions and nothing else
(dynamic partition overwrite). A day is always rebuilt from the union of
what the archive already holds for it and the hot rows of that day, one
row per id with the hot row winning, and that union is staged before the
partition is replaced, so re-archiving a day after a purge loses nothing
and a rerun changes nothing. The purge deletes only hot rows the archive
holds, strictly older than the archive's high-water mark.
"""

from __future__ import annotations

import argparse
import logging
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.functions import date_parts
from verdant.operators.archive import archive_high_water
from verdant.operators.summary import daily_summary
from verdant.plans import SAMPLE_AS_OF
from verdant.session import staged, use_utc, work_path
from verdant.sinks.store import (
    overwrite_partitions,
    path_exists,
    recover_table,
    remember_last_id,
    replace_table,
    store_lock,
)
from verdant.sources.store import read_archive, read_table, table_path

READING_COLUMNS = schemas.READING.fieldNames()
VALUE_COLUMNS = list(schemas.READING_VALUE_COLUMNS)
PARTS = list(schemas.PARTITION_COLUMNS)

LOG = logging.getLogger("verdant.archive")


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _with_parts(rows: DataFrame, ts: str) -> DataFrame:
    return rows.select("*", *date_parts(F.col(ts)))


def in_days(days: DataFrame) -> Column:
    """Condition on ``year, month, day`` that holds for the rows of ``days`` (calendar-sized).

    The days stand in it as literals, so a scan of the archive reads their partitions only.
    """
    months: dict[tuple[int, int], set[int]] = {}
    for year, month, day in days.select(*PARTS).distinct().collect():
        months.setdefault((year, month), set()).add(day)
    found = F.lit(False)
    for (year, month), numbers in sorted(months.items()):
        found = found | ((F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(sorted(numbers)))
    return found


def merge_days(hot: DataFrame, archived: DataFrame, days: DataFrame) -> DataFrame:
    """The archive content of ``days``: each day's archived and hot rows, one
    row per id within the day, the hot row winning.

    An archived row belongs to the day of its partition, a hot row to the
    date of its reading time. ``days`` holds ``year, month, day``, one row
    per day; no other partition of the archive is read.
    """
    wanted = in_days(days)
    old = archived.where(wanted).select(*READING_COLUMNS, *PARTS, F.lit(1).alias("_src"))
    new = _with_parts(hot.where(F.col("reading_taken").isNotNull()), "reading_taken").where(wanted).select(*READING_COLUMNS, *PARTS, F.lit(0).alias("_src"))
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    merged = old.unionByName(new).groupBy(*PARTS, "id").agg(F.min_by(values, F.col("_src")).alias("_v"))
    return merged.select("id", *[F.col("_v")[c].alias(c) for c in VALUE_COLUMNS], *PARTS)


def write_days(hot: DataFrame, archive_path: str, days: DataFrame) -> DataFrame:
    """Rebuild the archive partitions of ``days``; return the staged rows written."""
    spark = hot.sparkSession
    archived = (
        spark.read.schema(schemas.ARCHIVED_READING).parquet(archive_path)
        if path_exists(spark, archive_path)
        else spark.createDataFrame([], schemas.ARCHIVED_READING)
    )
    merged = staged(merge_days(hot, archived, days), "archive-days")
    overwrite_partitions(merged, archive_path)
    return merged


def write_summaries(rows: DataFrame, summary_path: str) -> DataFrame:
    """Summaries of ``rows`` into the summary archive, by the day of ``date``."""
    summary = _with_parts(daily_summary(rows, dedupe_ids=True), "date")
    written = staged(summary, "summary-days")
    overwrite_partitions(written, summary_path)
    return written


def reading_archive(spark: SparkSession, root: str, archive_root: str) -> DataFrame:
    """Archive every hot reading of ``root`` into ``<archive_root>/archived_reading.parquet``.

    Days that receive hot rows are rebuilt (archived plus hot rows, one per
    id); other days are left exactly as they are. Returns the whole archive.
    """
    use_utc(spark)
    hot = read_table(spark, root, "reading")
    days = _with_parts(hot.where(F.col("reading_taken").isNotNull()), "reading_taken").select(*PARTS).distinct()
    path = table_path(archive_root, "archived_reading")
    write_days(hot, path, days)
    return read_archive(spark, archive_root)


def summary_archive(spark: SparkSession, root: str, summary_root: str | None = None) -> DataFrame:
    """Daily summaries of the archive written by day of their date; returns them as stored."""
    use_utc(spark)
    dest = table_path(summary_root or work_path(spark, "summaries"), "summary")
    write_summaries(read_archive(spark, root), dest)
    return spark.read.schema(schemas.ARCHIVED_SUMMARY).parquet(dest)


def dimension_snapshot(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Replace the archived copy of each dimension table with the hot store's.

    Each snapshot is written beside the old one and swapped in whole.
    Returns, per table, the row count read back from the new copy.
    """
    dest = snapshot_root or work_path(spark, "snapshots")
    counts = []
    for name in schemas.DIMENSIONS:
        replace_table(read_table(spark, root, name), table_path(dest, name))
        counts.append(
            read_table(spark, dest, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def register_archive(spark: SparkSession, location: str, table: str = "archived_reading",
                     schema=schemas.ARCHIVED_READING, database: str | None = None) -> DataFrame:
    """Register the day-partitioned folder as a catalog table and discover partitions.

    An external table of that name (in ``database``, by default the current one) is pointed to the folder. A managed table
    is left alone and reported as an error, as dropping it would delete its data.

    Returns one row per partition with the row count a query of the
    registered table returns for it.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"`{database}`.`{table}`" if database else f"`{table}`"
    if spark.catalog.tableExists(name):
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if details.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table; register the archive in another database")
        if details.get("Location", "").removeprefix("file:").rstrip("/") != location.removeprefix("file:").rstrip("/"):
            # Dropping an external table forgets the metadata, not the files.
            spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTS)}) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return (
        spark.table(name)
        .groupBy(*PARTS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), *PARTS, "rows")
    )


def not_archived(rows: DataFrame, archived: DataFrame) -> DataFrame:
    """The ``rows`` (readings with a time) whose id the archive doesn't hold under any day.

    Nearly all archived readings lie in the partition of their own day, so that is where they are looked up. Only
    the others are looked up elsewhere, among archived ids of their range: ids grow with arrival, so the statistics of older
    files rule these out unread.
    """
    dated = _with_parts(rows, "reading_taken")
    unsure = staged(rows.join(archived.where(in_days(dated)).select("id"), "id", "left_anti"), "not-in-own-day")
    first, last = (F.lit(i).cast("long") for i in unsure.agg(F.min("id"), F.max("id")).first())
    return unsure.join(archived.where(F.col("id").between(first, last)).select("id"), "id", "left_anti")


def newest_day(archived: DataFrame) -> DataFrame:
    """The archived readings of the latest day, found from the partition columns alone."""
    return archived.where(in_days(archived.select(*PARTS).distinct().orderBy(*[F.desc(c) for c in PARTS]).limit(1)))


def purge_archived(spark: SparkSession, hot_root: str, archive_root: str) -> tuple[DataFrame, DataFrame]:
    """Delete hot readings that are archived and older than the high-water mark.

    The survivors replace the hot reading table in one swap; null reading
    times, rows in the mark's own second and unarchived late rows stay.
    Returns ``(survivors, deleted)``, ``deleted`` being the purged rows as
    they were staged before the swap.
    """
    hot_path = table_path(hot_root, "reading")
    hot = read_table(spark, hot_root, "reading")
    archived = read_archive(spark, archive_root)
    mark = archive_high_water(newest_day(archived)).select("high_water")
    old = hot.where(F.col("reading_taken").isNotNull()).crossJoin(F.broadcast(mark)).where(
        F.col("reading_taken") < F.col("high_water")).select(*READING_COLUMNS)
    deleted = staged(old.join(not_archived(old, archived).select("id"), "id", "left_anti"), "purged")
    survivors = hot.join(deleted.select("id"), "id", "left_anti")
    remember_last_id(hot, hot_root, "reading")
    replace_table(survivors, hot_path)
    return read_table(spark, hot_root, "reading"), deleted


def retention_purge(spark: SparkSession, hot_root: str, archive_root: str) -> DataFrame:
    """Purge archived hot readings (holding the writer lock); return the table after it."""
    use_utc(spark)
    with store_lock(spark, hot_root):
        recover_table(spark, table_path(hot_root, "reading"))
        survivors, deleted = purge_archived(spark, hot_root, archive_root)
    LOG.info("purged hot readings: %d", deleted.count())
    return survivors


def rearchive_day(spark: SparkSession, hot_root: str, archive_root: str, day="2026-04-03") -> DataFrame:
    """Rebuild one archived day from archived and late hot rows, and its summaries."""
    use_utc(spark)
    d = _day(day)
    days = spark.createDataFrame([(d.year, d.month, d.day)], "year int, month int, day int")
    written = write_days(read_table(spark, hot_root, "reading"), table_path(archive_root, "archived_reading"), days)
    write_summaries(written, table_path(archive_root, "summary"))
    return read_archive(spark, archive_root).where(
        (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    )


def archive_job(spark: SparkSession, store_root: str, archive_root: str, as_of=SAMPLE_AS_OF,
                database: str | None = None) -> DataFrame:
    """The nightly job: archive closed days, summaries and snapshots, register, purge.

    A day before the date of ``as_of`` is written when a hot reading of that
    day is missing from the archive. The purge runs only after every write
    has succeeded. The archive's tables are registered in ``database``.
    Returns one row per day written or purged.
    """
    if store_root.rstrip("/") == archive_root.rstrip("/"):
        raise ValueError("the archive needs a folder of its own: its snapshots would replace the store's tables")
    use_utc(spark)
    cutoff = _day(as_of)
    archive_path = table_path(archive_root, "archived_reading")
    summary_path = table_path(archive_root, "summary")
    with store_lock(spark, store_root):
        recover_table(spark, table_path(store_root, "reading"))
        hot = read_table(spark, store_root, "reading")
        closed = hot.where(F.col("reading_taken").isNotNull() & (F.to_date("reading_taken") < F.lit(cutoff)))
        pending = not_archived(closed, read_archive(spark, archive_root))
        days = staged(_with_parts(pending, "reading_taken").select(*PARTS).distinct(), "archive-plan")
        rebuilt = write_days(hot, archive_path, days)
        summaries = write_summaries(rebuilt, summary_path)
        dimension_snapshot(spark, store_root, archive_root)
        register_archive(spark, archive_path, "archived_reading", database=database)
        register_archive(spark, summary_path, "summary", schemas.ARCHIVED_SUMMARY, database)
        _, deleted = purge_archived(spark, store_root, archive_root)

    day = F.make_date("year", "month", "day")
    written = days.select(day.alias("day"))
    summary_rows = summaries.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("summary_rows"))
    purged = deleted.groupBy(F.to_date("reading_taken").alias("day")).agg(F.count(F.lit(1)).alias("purged_rows"))
    touched = written.unionByName(purged.select("day")).distinct()
    archive_rows = (
        read_archive(spark, archive_root)
        .where(in_days(touched.select(*date_parts(F.col("day")))))
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("archived_rows"))
    )
    return (
        touched.join(archive_rows, "day", "left")
        .join(summary_rows, "day", "left")
        .join(purged, "day", "left")
        .select(
            "day",
            F.coalesce("archived_rows", F.lit(0)).cast("long").alias("archived_rows"),
            F.coalesce("summary_rows", F.lit(0)).cast("long").alias("summary_rows"),
            F.coalesce("purged_rows", F.lit(0)).cast("long").alias("purged_rows"),
        )
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Archive closed days and purge the hot store.")
    parser.add_argument("--store", required=True, help="hot-store root folder")
    parser.add_argument("--archive", required=True, help="archive root folder")
    parser.add_argument("--as-of", required=True, help="UTC instant, e.g. 2026-04-16T00:00:00")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("verdant-archive").getOrCreate()
    result = archive_job(spark, args.store, args.archive, args.as_of)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
