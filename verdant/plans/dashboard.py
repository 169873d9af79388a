"""Dashboard queries: live views on the hot store, history on the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.operators import history as H
from verdant.operators import live as L
from verdant.operators.summary import daily_summary as _daily_summary
from verdant.plans import SAMPLE_AS_OF
from verdant.plans.archive import summary_archive
from verdant.session import work_path
from verdant.sources.store import read_archive, read_table, table_path


def _live(spark: SparkSession, root: str) -> DataFrame:
    return L.live_readings(
        read_table(spark, root, "reading"), read_table(spark, root, "plant"), read_table(spark, root, "botanist")
    )


def live_readings(spark: SparkSession, root: str) -> DataFrame:
    """Hot readings with plant names and botanist contact: the live base view."""
    return _live(spark, root)


def latest_by_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each plant's latest known state by reading time."""
    return L.latest_by_reading(read_table(spark, root, "reading"))


def latest_by_watering(spark: SparkSession, root: str) -> DataFrame:
    """Each plant's latest known state by watering time."""
    return L.latest_by_watering(read_table(spark, root, "reading"))


def dry_plants(spark: SparkSession, root: str, threshold: float = L.DRY_THRESHOLD,
               botanist: str | None = None) -> DataFrame:
    """Alert list: plants whose latest moisture is below ``threshold``."""
    return L.dry_plants(_live(spark, root), threshold, botanist)


def overdue_plants(spark: SparkSession, root: str, as_of=SAMPLE_AS_OF, hours: float = L.OVERDUE_HOURS,
                   botanist: str | None = None) -> DataFrame:
    """Alert list: plants not watered within ``hours`` before ``as_of``."""
    return L.overdue_plants(_live(spark, root), as_of, hours, botanist)


def alert_botanists(spark: SparkSession, root: str, threshold: float = L.DRY_THRESHOLD,
                    as_of=SAMPLE_AS_OF, hours: float = L.OVERDUE_HOURS) -> DataFrame:
    """Botanist names offered as filters of the two alert lists."""
    live = _live(spark, root)
    return L.alert_botanists(L.dry_plants(live, threshold), L.overdue_plants(live, as_of, hours))


def botanist_alerts(spark: SparkSession, root: str, threshold: float = L.DRY_THRESHOLD,
                    as_of=SAMPLE_AS_OF, hours: float = L.OVERDUE_HOURS) -> DataFrame:
    """Per botanist name, how many plants are on each alert list."""
    live = _live(spark, root)
    return L.botanist_alerts(L.dry_plants(live, threshold), L.overdue_plants(live, as_of, hours))


def reading_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change of moisture and temperature from each plant's previous reading."""
    return L.reading_delta(read_table(spark, root, "reading"))


def despike(spark: SparkSession, root: str, metric: str = "soil_moisture",
            limit: float = L.SPIKE_LIMIT) -> DataFrame:
    """Each live plant's series with sudden jumps removed."""
    return L.despike(_live(spark, root), metric, limit)


def watering_events(spark: SparkSession, root: str, metric: str = "soil_moisture",
                    limit: float = L.SPIKE_LIMIT) -> DataFrame:
    """Watering times after the start of each plant's de-spiked series."""
    live = _live(spark, root)
    return L.watering_events(live, L.despike(live, metric, limit))


def live_series_view(spark: SparkSession, root: str, metric: str = "soil_moisture",
                     limit: float = L.SPIKE_LIMIT) -> DataFrame:
    """Chart data for every live plant: de-spiked series plus watering marks."""
    live = _live(spark, root)
    despiked = L.despike(live, metric, limit)
    return L.live_series_view(despiked, L.watering_events(live, despiked))


def plant_series(spark: SparkSession, root: str, plant_id: int | None = 1, metric: str = "soil_moisture",
                 limit: float = L.SPIKE_LIMIT) -> DataFrame:
    """Chart data for one plant: its de-spiked series and watering marks.

    The plant is selected in the scan, so the cost follows its own readings.
    A plant that does not exist, or null, gives no rows.
    """
    live = L.live_readings(
        read_table(spark, root, "reading").where(F.col("plant_id") == F.lit(plant_id)),
        read_table(spark, root, "plant").where(F.col("id") == F.lit(plant_id)),
        read_table(spark, root, "botanist"),
    )
    despiked = L.despike(live, metric, limit)
    return L.live_series_view(despiked, L.watering_events(live, despiked)).select("kind", "at", "value", "row_id")


def distinct_plants(spark: SparkSession, root: str) -> DataFrame:
    """Plant labels offered for selection, with the id parsed back."""
    return L.distinct_plants(_live(spark, root))


def time_order(spark: SparkSession, root: str) -> DataFrame:
    """Position of every hot reading in time order, null times last."""
    return L.time_order(read_table(spark, root, "reading"))


# --------------------------------------------------------------------------
# history


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day over the archive: means, first time, waterings."""
    return _daily_summary(read_archive(spark, root))


def _history(spark: SparkSession, root: str, summary: DataFrame | None = None) -> DataFrame:
    lookup = H.plant_origin_lookup(
        read_table(spark, root, "plant"),
        read_table(spark, root, "origin"),
        read_table(spark, root, "city"),
        read_table(spark, root, "country"),
    )
    return H.summary_history(_daily_summary(read_archive(spark, root)) if summary is None else summary, lookup)


def summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily summaries with plant name and country of origin."""
    return _history(spark, root)


def country_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of daily moisture and temperature means per country."""
    return H.country_means(_history(spark, root))


def country_watering(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily watering count per country of origin."""
    return H.country_watering(_history(spark, root))


def watering_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Mean same-day waterings per day for each plant label."""
    return H.watering_frequency(_history(spark, root))


def temperature_moisture_points(spark: SparkSession, root: str) -> DataFrame:
    """One point per plant-day: mean temperature against mean moisture."""
    return H.temperature_moisture_points(_history(spark, root))


def metric_ranking(spark: SparkSession, root: str, metric: str = "mean_soil_moisture") -> DataFrame:
    """Countries ranked by a history metric, highest first."""
    return H.metric_ranking(H.country_means(_history(spark, root)), metric)


def stored_history_charts(spark: SparkSession, root: str, summary_root: str) -> DataFrame:
    """Rows of the three history charts from the daily summaries stored under ``summary_root``.

    Raw readings are not read: only the stored summaries and the plants' origins.
    """
    stored = spark.read.schema(schemas.ARCHIVED_SUMMARY).parquet(table_path(summary_root, "summary"))
    history = _history(spark, root, stored)
    columns = {"label": "string", "plant_id": "bigint", "date": "timestamp_ntz", "moisture": "double",
               "temperature": "double", "waterings": "double"}

    def chart(name: str, rows: DataFrame, **named: str) -> DataFrame:
        return rows.select(F.lit(name).alias("chart"), *[
            (F.col(named[c]) if c in named else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])

    means = {"moisture": "mean_soil_moisture", "temperature": "mean_soil_temperature"}
    return (
        chart("country", H.country_means(history), label="country_name", **means)
        .unionByName(chart("watering", H.watering_frequency(history), label="plant_label",
                           waterings="mean_watering_count"))
        .unionByName(chart("points", H.temperature_moisture_points(history), label="english_name", plant_id="plant_id",
                           date="date", **means))
    )


def history_charts(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries as the nightly job does, and serve the three history charts from them."""
    summary_root = work_path(spark, "summaries")
    summary_archive(spark, root, summary_root)
    return stored_history_charts(spark, root, summary_root)
