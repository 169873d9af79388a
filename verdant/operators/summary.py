"""Daily per-plant summary of readings.

One grouped aggregate computes every summary column at once; Catalyst
plans it as map-side partial aggregation followed by a small exchange, so
a plant with a large share of readings never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = (
    "plant_id",
    "mean_soil_moisture",
    "mean_soil_temperature",
    "date",
    "watering_count",
    "most_recent",
)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading id (the archive may hold copies of a day).

    Copies are identical, so any one survives. The exchange is hashed on
    ``id``, which is unique per reading and therefore never skewed.
    """
    return readings.dropDuplicates(["id"])


def daily_summary(readings: DataFrame, dedupe_ids: bool = True) -> DataFrame:
    """Per plant and calendar day of ``reading_taken``.

    - ``mean_soil_moisture`` / ``mean_soil_temperature``: means of non-null values.
    - ``date``: ``reading_taken`` of the day's reading with the smallest id
      (the first one stored).
    - ``watering_count``: distinct non-null ``last_watered`` on the same day.
    - ``most_recent``: latest ``last_watered`` of the group, whatever its day.

    Readings without a plant or a time are left out.
    """
    rows = readings.where(F.col("plant_id").isNotNull() & F.col("reading_taken").isNotNull())
    if dedupe_ids:
        rows = distinct_readings(rows)
    day = F.to_date("reading_taken")
    lw = F.col("last_watered")
    return (
        rows.withColumn("_day", day)
        .groupBy("plant_id", "_day")
        .agg(
            F.avg("soil_moisture").alias("mean_soil_moisture"),
            F.avg("soil_temperature").alias("mean_soil_temperature"),
            F.min_by("reading_taken", "id").alias("date"),
            # A day's distinct waterings form a small set that merges
            # partially; a distinct count would expand and shuffle the rows
            # once more.
            F.size(F.collect_set(F.when(F.to_date(lw) == F.col("_day"), lw))).cast("long").alias("watering_count"),
            F.max(lw).alias("most_recent"),
        )
        .select(*SUMMARY_COLUMNS)
    )
