"""Comparing and checking the hot store against the day-partitioned archive.

Joins between readings and the archive are on ``id``, which is unique per
reading, so their exchanges are balanced however skewed plants are.
Per-day tables have one row per calendar day and stay small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant import schemas
from verdant.functions import second_floor
from verdant.operators.sequence import with_previous

READING_COLUMNS = schemas.READING.fieldNames()
VALUE_COLUMNS = list(schemas.READING_VALUE_COLUMNS)


def reading_union(reading: DataFrame, archived: DataFrame) -> DataFrame:
    """Every reading once: hot and archived rows merged on id, the hot row winning.

    One exchange on ``id`` serves both the merge and the removal of archive
    copies.
    """
    hot = reading.select(*READING_COLUMNS, F.lit(0).alias("_src"))
    old = archived.select(*READING_COLUMNS, F.lit(1).alias("_src"))
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    merged = (
        hot.unionByName(old)
        .groupBy("id")
        .agg(F.min_by(values, F.col("_src")).alias("_v"))
    )
    return merged.select("id", *[F.col("_v")[c].alias(c) for c in VALUE_COLUMNS])


def archive_high_water(archived: DataFrame) -> DataFrame:
    """The archive's latest reading time truncated to the second, and as text.

    One row; both columns are null for an empty archive.
    """
    mark = second_floor(F.max("reading_taken"))
    return archived.agg(mark.alias("high_water")).select(
        "high_water", F.date_format("high_water", "yyyy-MM-dd HH:mm:ss").alias("mark_text")
    )


def archived_days(archived: DataFrame) -> DataFrame:
    """Distinct archive partitions as dates (one row per day, a small table)."""
    return archived.select(F.make_date("year", "month", "day").alias("day")).distinct()


def late_arrivals(reading: DataFrame, archived: DataFrame) -> DataFrame:
    """Hot readings of an archived day that the archive does not hold.

    A purge that trusted the day alone would lose them.
    """
    hot = reading.where(F.col("reading_taken").isNotNull()).select(
        "id", "reading_taken", "plant_id", F.to_date("reading_taken").alias("day")
    )
    missing = hot.join(archived.select("id"), "id", "left_anti")
    # One row per archived day: bounded by the calendar, broadcast.
    return missing.join(F.broadcast(archived_days(archived)), "day", "left_semi").select(
        "id", "reading_taken", "plant_id", "day"
    )


def archive_reconcile(reading: DataFrame, archived: DataFrame) -> DataFrame:
    """Per day: hot ids, archived ids and rows, ids in both, hot-only, mismatched.

    An id whose hot and archived dates differ is counted on each side's own
    date.
    """
    hot = reading.select(
        "id",
        F.to_date("reading_taken").alias("_dh"),
        F.struct(*[F.col(c) for c in VALUE_COLUMNS]).alias("_hv"),
    )
    old = archived.dropDuplicates(["id"]).select(
        "id",
        F.to_date("reading_taken").alias("_da"),
        F.struct(*[F.col(c) for c in VALUE_COLUMNS]).alias("_av"),
    )
    pairs = hot.withColumn("_in_hot", F.lit(True)).join(
        old.withColumn("_in_arch", F.lit(True)), "id", "full"
    )
    in_hot = F.coalesce(F.col("_in_hot"), F.lit(False))
    in_arch = F.coalesce(F.col("_in_arch"), F.lit(False))
    differs = ~reduce(
        lambda a, b: a & b,
        [F.col("_hv")[c].eqNullSafe(F.col("_av")[c]) for c in VALUE_COLUMNS],
    )
    days = F.array_distinct(F.filter(F.array(F.col("_dh"), F.col("_da")), lambda d: d.isNotNull()))
    per_id = pairs.select(
        F.explode(days).alias("day"),
        F.col("_dh"),
        F.col("_da"),
        in_hot.alias("_h"),
        in_arch.alias("_a"),
        (in_hot & in_arch & differs).alias("_m"),
    )
    on_day = per_id.groupBy("day").agg(
        F.count_if(F.col("_h") & (F.col("_dh") == F.col("day"))).alias("hot_ids"),
        F.count_if(F.col("_a") & (F.col("_da") == F.col("day"))).alias("archived_ids"),
        F.count_if(F.col("_h") & F.col("_a")).alias("both_ids"),
        F.count_if(F.col("_h") & ~F.col("_a") & (F.col("_dh") == F.col("day"))).alias("hot_only_ids"),
        F.count_if(F.col("_m")).alias("mismatched_ids"),
    )
    rows = archived.groupBy(F.to_date("reading_taken").alias("day")).agg(F.count(F.lit(1)).alias("archived_rows"))
    return on_day.join(rows, "day", "left").select(
        "day",
        "hot_ids",
        "archived_ids",
        F.coalesce("archived_rows", F.lit(0)).alias("archived_rows"),
        "both_ids",
        "hot_only_ids",
        "mismatched_ids",
    )


def duplicate_readings(reading: DataFrame) -> DataFrame:
    """Groups of hot readings with identical values (nulls equal) under several ids."""
    return (
        reading.groupBy(*VALUE_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_id", "copies", *VALUE_COLUMNS)
    )


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows the store's primary and foreign keys would reject.

    ``orphan``: a non-null foreign key without a parent id; ``duplicate_id``:
    an id used more than once in a table; ``null_id``: a table holding null
    ids (one row per table).
    """
    parts = []
    for child, column, parent in schemas.FOREIGN_KEYS:
        parent_ids = tables[parent].select(F.col("id").alias(column)).where(F.col(column).isNotNull())
        orphans = (
            tables[child]
            .where(F.col(column).isNotNull())
            .join(parent_ids, column, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit("orphan").alias("kind"),
                F.col("id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("long").alias("bad_value"),
            )
        )
        parts.append(orphans)
    for name in schemas.STORE_TABLES:
        ids = tables[name].select("id")
        dup = (
            ids.where(F.col("id").isNotNull())
            .groupBy("id")
            .count()
            .where(F.col("count") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("duplicate_id").alias("kind"),
                F.col("id"),
                F.lit("id").alias("column_name"),
                F.col("id").alias("bad_value"),
            )
        )
        nulls = (
            ids.where(F.col("id").isNull())
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 0)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("null_id").alias("kind"),
                F.lit(None).cast("long").alias("id"),
                F.lit("id").alias("column_name"),
                F.lit(None).cast("long").alias("bad_value"),
            )
        )
        parts += [dup, nulls]
    return reduce(DataFrame.unionByName, parts)


def city_name_conflicts(city: DataFrame) -> DataFrame:
    """City names stored under two or more distinct countries."""
    return (
        city.where(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(F.count_distinct("country_id").alias("countries"), F.count(F.lit(1)).alias("cities"))
        .where(F.col("countries") >= 2)
    )


def botanist_changes(reading: DataFrame) -> DataFrame:
    """Readings whose botanist differs from the plant's previous reading's."""
    rows = reading.where(
        F.col("plant_id").isNotNull() & F.col("reading_taken").isNotNull() & F.col("botanist_id").isNotNull()
    ).select("id", "plant_id", "reading_taken", "botanist_id")
    prev = with_previous(rows, "plant_id", ["reading_taken", "id"], ["botanist_id"])
    return prev.where(
        F.col("prev_botanist_id").isNotNull() & (F.col("prev_botanist_id") != F.col("botanist_id"))
    ).select(
        "id",
        "plant_id",
        F.col("reading_taken").alias("changed_at"),
        F.col("prev_botanist_id").alias("previous_botanist_id"),
        "botanist_id",
    )
