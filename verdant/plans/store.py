"""Store and archive scans, reconciliation and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant import schemas
from verdant.operators import archive as A
from verdant.plans import SAMPLE_AS_OF
from verdant.sources import store as S


def table_scan(spark: SparkSession, root: str, name="reading") -> DataFrame:
    """One hot-store table by name; the name is checked before any read."""
    S.check_table_name(name)
    return S.read_table(spark, root, name)


def previous_day_scan(spark: SparkSession, root: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Hot readings taken on the calendar day before ``as_of``."""
    return S.previous_day_scan(S.read_table(spark, root, "reading"), as_of)


def archive_scan(spark: SparkSession, root: str, from_day=None, to_day=None) -> DataFrame:
    """Archived readings of an inclusive day range, reading only those partitions."""
    return S.archive_scan(spark, root, from_day, to_day)


def archive_high_water(spark: SparkSession, root: str) -> DataFrame:
    """The archive's high-water mark, truncated to the second."""
    return A.archive_high_water(S.read_archive(spark, root))


def reading_union(spark: SparkSession, root: str) -> DataFrame:
    """Every reading once, hot and archived merged on id."""
    return A.reading_union(S.read_table(spark, root, "reading"), S.read_archive(spark, root))


def archive_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per-day comparison of hot store and archive."""
    return A.archive_reconcile(S.read_table(spark, root, "reading"), S.read_archive(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Hot readings of archived days missing from the archive."""
    return A.late_arrivals(S.read_table(spark, root, "reading"), S.read_archive(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Hot readings stored more than once under different ids."""
    return A.duplicate_readings(S.read_table(spark, root, "reading"))


def integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows the store's primary and foreign keys would reject."""
    return A.integrity_violations(S.read_store(spark, root))


def city_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """City names stored under more than one country."""
    return A.city_name_conflicts(S.read_table(spark, root, "city"))


def botanist_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moments when a plant's reading botanist changed."""
    return A.botanist_changes(S.read_table(spark, root, "reading"))


