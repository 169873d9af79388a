"""Care analyses: gaps, silence, watering effect, workload, anomalies, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import analytics as N
from verdant.operators.archive import reading_union
from verdant.operators.live import latest_by_reading
from verdant.plans import SAMPLE_AS_OF
from verdant.session import use_utc
from verdant.sources.store import read_archive, read_table


def _all_readings(spark: SparkSession, root: str) -> DataFrame:
    return reading_union(read_table(spark, root, "reading"), read_archive(spark, root))


def reading_gaps(spark: SparkSession, root: str, gap_hours: float = 6) -> DataFrame:
    """Periods longer than ``gap_hours`` with no reading from a plant."""
    return N.reading_gaps(read_table(spark, root, "reading"), gap_hours)


def sensor_staleness(spark: SparkSession, root: str, as_of=SAMPLE_AS_OF, hours: float = 3) -> DataFrame:
    """Plants whose sensor has been silent for ``hours`` before ``as_of``."""
    return N.sensor_staleness(read_table(spark, root, "plant"), read_table(spark, root, "reading"), as_of, hours)


def moisture_after_watering(spark: SparkSession, root: str) -> DataFrame:
    """Soil moisture just before and just after each watering."""
    return N.moisture_after_watering(read_table(spark, root, "reading"))


def botanist_workload(spark: SparkSession, root: str) -> DataFrame:
    """Readings and plants per botanist and day, over hot and archived data."""
    return N.botanist_workload(_all_readings(spark, root))


def moisture_anomalies(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Hot readings far from the plant's usual moisture."""
    return N.moisture_anomalies(read_table(spark, root, "reading"), k)


def smoothed_moisture(spark: SparkSession, root: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed moisture series per plant."""
    return N.smoothed_moisture(read_table(spark, root, "reading"), alpha)


def approx_daily_plants(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct plants reporting per archived day."""
    return N.approx_daily_plants(read_archive(spark, root))


def approx_moisture_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate moisture percentiles per plant over the archive."""
    return N.approx_moisture_quantiles(read_archive(spark, root))


def drying_rate(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """How fast moisture falls after watering, and hours until dry."""
    return N.drying_rate(_all_readings(spark, root), threshold)


def dry_time_forecast(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """Forecast of when each plant next falls below the dry threshold."""
    readings = _all_readings(spark, root)
    return N.dry_time_forecast(readings, latest_by_reading(read_table(spark, root, "reading")), threshold)


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Even hourly series of each plant over hot and archived readings, gaps filled."""
    use_utc(spark)
    return N.hourly_series(_all_readings(spark, root))
