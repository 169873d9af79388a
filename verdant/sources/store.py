"""Reading store, archive and landing tables with their declared schemas.

A *store root* is a folder holding one Parquet table per name,
``<root>/<name>.parquet`` (a file or a folder of part files). The hot store
has seven tables; ``archived_reading`` is the day-partitioned archive and
``poll_response`` the landing table of raw sensor responses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.functions import ntz_literal
from verdant.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_table_name(name) -> str:
    """Return ``name`` when it names a hot-store table; raise ValueError otherwise.

    Only the seven lower-case names are valid: no other string, no empty
    string, no null, number or boolean.
    """
    if not isinstance(name, str) or name not in schemas.STORE_TABLES:
        raise ValueError(f"not a hot-store table: {name!r}")
    return name


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One hot-store table by name, read with its declared schema."""
    check_table_name(name)
    use_utc(spark)
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(root, name))


def read_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All seven hot-store tables."""
    return {name: read_table(spark, root, name) for name in schemas.STORE_TABLES}


def read_archive(spark: SparkSession, root: str, name: str = "archived_reading") -> DataFrame:
    """The day-partitioned reading archive (or another archived table)."""
    use_utc(spark)
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(root, name))


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landing table of raw endpoint responses."""
    use_utc(spark)
    return spark.read.schema(schemas.POLL_RESPONSE).parquet(table_path(root, "poll_response"))


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def day_range_predicate(from_day=None, to_day=None) -> Column:
    """Predicate on the ``year``/``month``/``day`` partition columns.

    Written over the partition columns alone so that Spark prunes
    partitions (a filter on ``reading_taken`` alone would not).
    """
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    cond = F.lit(True)
    lo, hi = _as_date(from_day), _as_date(to_day)
    if lo is not None:
        cond = cond & (day >= F.lit(lo))
        cond = cond & (F.col("year") >= lo.year)
    if hi is not None:
        cond = cond & (day <= F.lit(hi))
        cond = cond & (F.col("year") <= hi.year)
    return cond


def archive_scan(
    spark: SparkSession, root: str, from_day=None, to_day=None
) -> DataFrame:
    """Archived readings of the inclusive day range; a null bound is open."""
    return read_archive(spark, root).where(day_range_predicate(from_day, to_day))


def previous_day_bounds(as_of) -> tuple[dt.datetime, dt.datetime]:
    """``[start of yesterday, start of today)`` relative to ``as_of``."""
    today = _as_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return today - dt.timedelta(days=1), today


def previous_day_scan(readings: DataFrame, as_of) -> DataFrame:
    """Readings taken on the calendar day before ``as_of`` (half-open range)."""
    start, end = previous_day_bounds(as_of)
    ts = F.col("reading_taken")
    return readings.where((ts >= ntz_literal(start)) & (ts < ntz_literal(end)))
