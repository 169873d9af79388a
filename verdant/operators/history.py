"""History views over the daily summaries joined to the plant's origin chain.

The dimension side (plant -> origin -> city -> country) is joined first, so
the large summary table meets one already-resolved lookup of
``plant_id -> (english_name, country_name)``. That lookup grows with the
number of plants, not readings; Spark broadcasts it only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions import plant_label
from verdant.operators.summary import SUMMARY_COLUMNS

HISTORY_METRICS = ("mean_soil_moisture", "mean_soil_temperature")


def plant_origin_lookup(
    plant: DataFrame, origin: DataFrame, city: DataFrame, country: DataFrame
) -> DataFrame:
    """``plant_id, english_name, country_name`` through inner joins only."""
    return (
        plant.select(F.col("id").alias("plant_id"), "english_name", F.col("origin_id"))
        .join(origin.select(F.col("id").alias("origin_id"), "city_id"), "origin_id")
        .join(city.select(F.col("id").alias("city_id"), "country_id"), "city_id")
        .join(country.select(F.col("id").alias("country_id"), "country_name"), "country_id")
        .select("plant_id", "english_name", "country_name")
    )


def summary_history(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """Summaries with plant name and country; a broken chain drops the row."""
    return summary.join(lookup, "plant_id").select(*SUMMARY_COLUMNS, "english_name", "country_name")


def country_means(history: DataFrame) -> DataFrame:
    """Unweighted mean of daily means per country (every plant-day counts once)."""
    return (
        history.where(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(*[F.avg(m).alias(m) for m in HISTORY_METRICS])
    )


def country_watering(history: DataFrame) -> DataFrame:
    """Mean daily watering count per country, and how many plant-days it covers."""
    return (
        history.where(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(
            F.avg("watering_count").alias("mean_watering_count"),
            F.count(F.lit(1)).alias("plant_days"),
        )
    )


def watering_frequency(history: DataFrame) -> DataFrame:
    """Mean daily watering count per plant label, zero days included."""
    label = plant_label(F.col("plant_id"), F.col("english_name"))
    return (
        history.withColumn("plant_label", label)
        .where(F.col("plant_label").isNotNull())
        .groupBy("plant_label")
        .agg(F.avg("watering_count").alias("mean_watering_count"))
    )


def temperature_moisture_points(history: DataFrame) -> DataFrame:
    """One scatter point per plant-day."""
    return history.select(
        "plant_id", "english_name", "date", "mean_soil_temperature", "mean_soil_moisture"
    )


def metric_ranking(means: DataFrame, metric: str = "mean_soil_moisture") -> DataFrame:
    """Countries ordered by ``metric`` descending (nulls last), then by name.

    The input has one row per country, a size fixed by the dimension, so a
    single ordered window over it is cheap.
    """
    if metric not in HISTORY_METRICS:
        raise ValueError(f"metric must be one of {HISTORY_METRICS}, not {metric!r}")
    from pyspark.sql import Window

    order = Window.orderBy(F.desc_nulls_last(metric), F.col("country_name").asc())
    return means.select(
        "country_name",
        F.col(metric).alias("value"),
        F.row_number().over(order).cast("long").alias("position"),
    )
