"""Live views over the hot store: alert lists, series and selections.

Per-plant "latest state" is a grouped aggregate of ``max_by`` per column,
which Spark partially aggregates before the shuffle; ordered per-plant
series (differences, de-spiking) use the range-partitioned scans of
``verdant.operators.sequence`` so that a plant with a large share of all
readings is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions import label_to_id, ntz_literal, plant_label
from verdant.operators.sequence import global_position, with_previous

READING_COLUMNS = (
    "id",
    "reading_taken",
    "last_watered",
    "soil_moisture",
    "soil_temperature",
    "plant_id",
    "botanist_id",
)

# Alert defaults: soil moisture (percent) below which a plant is dry, hours
# without watering after which it is overdue, and the largest step between
# consecutive readings that is not a spike.
DRY_THRESHOLD = 40.0
OVERDUE_HOURS = 24
SPIKE_LIMIT = 10.0
SERIES_METRICS = ("soil_moisture", "soil_temperature")


def live_readings(reading: DataFrame, plant: DataFrame, botanist: DataFrame) -> DataFrame:
    """Readings with plant names (inner join) and botanist name and email (left join).

    Both dimensions grow with plants and botanists, not readings; Spark
    broadcasts them when their measured size is under the broadcast
    threshold, and shuffles otherwise.
    """
    plants = plant.select(F.col("id").alias("_pid"), "english_name", "scientific_name")
    botanists = botanist.select(F.col("id").alias("_bid"), "botanist_name", "botanist_email")
    return (
        reading.join(plants, F.col("plant_id") == F.col("_pid"), "inner")
        .join(botanists, F.col("botanist_id") == F.col("_bid"), "left")
        .select(*READING_COLUMNS, "english_name", "scientific_name", "botanist_name", "botanist_email")
    )


def time_order_key(column: str) -> list[Column]:
    """Ascending by ``column`` with nulls last, then by id."""
    return [F.col(column).asc_nulls_last(), F.col("id").asc()]


def latest_values(rows: DataFrame, order_column: str, columns: list[str], key: str = "plant_id") -> DataFrame:
    """Per ``key``, each column's last non-null value in ``order_column`` order.

    Rows are ordered by ``order_column`` ascending with nulls last, then by
    id, so a row with a null order value comes last and wins for its
    non-null columns; one output row may mix values of several readings.
    ``last_id`` is the id of the last row.
    """
    ts = F.col(order_column)
    rank = F.struct(ts.isNull().alias("n"), ts.alias("t"), F.col("id").alias("i"))
    aggs = [F.max_by(F.col("id"), rank).alias("last_id")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in columns]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def latest_by_reading(reading: DataFrame) -> DataFrame:
    """Each plant's latest known state ordered by reading time."""
    cols = ["reading_taken", "last_watered", "soil_moisture", "soil_temperature", "botanist_id"]
    return latest_values(reading, "reading_taken", cols).select("plant_id", "last_id", *cols)


def latest_by_watering(reading: DataFrame) -> DataFrame:
    """Each plant's latest known state ordered by watering time."""
    cols = ["reading_taken", "last_watered", "soil_moisture", "soil_temperature", "botanist_id"]
    return latest_values(reading, "last_watered", cols).select("plant_id", "last_id", *cols)


def dry_plants(live: DataFrame, threshold: float = DRY_THRESHOLD, botanist: str | None = None) -> DataFrame:
    """Plants whose latest moisture is strictly below ``threshold``.

    The botanist filter, when given, applies to the resulting latest state.
    """
    cols = ["english_name", "reading_taken", "botanist_name", "soil_moisture", "last_watered"]
    latest = latest_values(live, "reading_taken", cols).where(F.col("soil_moisture") < F.lit(threshold))
    if botanist is not None:
        latest = latest.where(F.col("botanist_name") == F.lit(botanist))
    return latest.select("english_name", "plant_id", "reading_taken", "botanist_name", "soil_moisture", "last_watered")


def _as_of_minus(as_of, hours: float) -> Column:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return ntz_literal(as_of - dt.timedelta(hours=hours))


def overdue_plants(live: DataFrame, as_of, hours: float = OVERDUE_HOURS, botanist: str | None = None) -> DataFrame:
    """Plants last watered strictly more than ``hours`` before ``as_of``.

    A plant without any watering time is never overdue.
    """
    cols = ["english_name", "last_watered", "botanist_name", "botanist_email"]
    latest = latest_values(live, "last_watered", cols).where(F.col("last_watered") < _as_of_minus(as_of, hours))
    if botanist is not None:
        latest = latest.where(F.col("botanist_name") == F.lit(botanist))
    return latest.select("english_name", "plant_id", "last_watered", "botanist_name", "botanist_email")


def _alert_names(dry: DataFrame, overdue: DataFrame) -> DataFrame:
    return dry.select(F.lit("dry").alias("list_name"), "botanist_name").unionByName(
        overdue.select(F.lit("overdue").alias("list_name"), "botanist_name")
    ).where(F.col("botanist_name").isNotNull())


def alert_botanists(dry: DataFrame, overdue: DataFrame) -> DataFrame:
    """Distinct botanist names on each alert list, for the list filters."""
    return _alert_names(dry, overdue).distinct()


def botanist_alerts(dry: DataFrame, overdue: DataFrame) -> DataFrame:
    """Per botanist name, plants on the dry list and on the overdue list."""
    return _alert_names(dry, overdue).groupBy("botanist_name").agg(
        F.count_if(F.col("list_name") == "dry").alias("dry_plants"),
        F.count_if(F.col("list_name") == "overdue").alias("overdue_plants"),
    )


def reading_delta(reading: DataFrame) -> DataFrame:
    """Change of moisture and temperature since the plant's previous reading."""
    rows = reading.where(F.col("plant_id").isNotNull()).select(
        "id", "plant_id", "reading_taken", "soil_moisture", "soil_temperature"
    )
    prev = with_previous(
        rows, "plant_id", time_order_key("reading_taken"), ["soil_moisture", "soil_temperature"]
    )
    return prev.select(
        "id",
        "plant_id",
        "reading_taken",
        (F.col("soil_moisture") - F.col("prev_soil_moisture")).alias("moisture_delta"),
        (F.col("soil_temperature") - F.col("prev_soil_temperature")).alias("temperature_delta"),
    )


def despike(live: DataFrame, metric: str = "soil_moisture", limit: float = SPIKE_LIMIT) -> DataFrame:
    """Each plant's series without sudden jumps.

    ``diff`` is the step from the raw previous reading (time order, nulls
    last, then id). A row is kept when ``diff`` is null or ``|diff| < limit``,
    so a lone spike also removes the reading right after it.
    """
    if metric not in SERIES_METRICS:
        raise ValueError(f"metric must be one of {SERIES_METRICS}, not {metric!r}")
    rows = live.select("id", "plant_id", "reading_taken", F.col(metric).alias("value"))
    prev = with_previous(rows, "plant_id", time_order_key("reading_taken"), ["value"])
    diff = F.col("value") - F.col("prev_value")
    return (
        prev.withColumn("diff", diff)
        .where(F.col("diff").isNull() | (F.abs(F.col("diff")) < F.lit(limit)))
        .select("id", "plant_id", "reading_taken", "value", "diff")
    )


def watering_events(live: DataFrame, despiked: DataFrame) -> DataFrame:
    """Distinct watering times of each plant after its de-spiked series starts.

    Waterings come from all the plant's live rows, spikes included.
    """
    earliest = despiked.groupBy("plant_id").agg(F.min("reading_taken").alias("_earliest"))
    return (
        live.where(F.col("last_watered").isNotNull())
        .select("plant_id", "last_watered")
        .distinct()
        .join(earliest, "plant_id")
        .where(F.col("last_watered") > F.col("_earliest"))
        .select("plant_id", "last_watered")
    )


def live_series_view(despiked: DataFrame, waterings: DataFrame) -> DataFrame:
    """Chart rows: de-spiked readings and the watering marks after them."""
    readings = despiked.select(
        "plant_id",
        F.lit("reading").alias("kind"),
        F.col("reading_taken").alias("at"),
        "value",
        F.col("id").alias("row_id"),
    )
    marks = waterings.select(
        "plant_id",
        F.lit("watering").alias("kind"),
        F.col("last_watered").alias("at"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("long").alias("row_id"),
    )
    return readings.unionByName(marks)


def distinct_plants(live: DataFrame) -> DataFrame:
    """Selectable plant labels ``<id>-<name>`` with the id parsed back."""
    labels = live.select(plant_label(F.col("plant_id"), F.col("english_name")).alias("plant_label"))
    return (
        labels.where(F.col("plant_label").isNotNull())
        .distinct()
        .withColumn("plant_id", label_to_id(F.col("plant_label")))
    )


def time_order(reading: DataFrame) -> DataFrame:
    """Position of every reading in time order (nulls last, then id)."""
    rows = reading.select("id", "reading_taken")
    return global_position(rows, time_order_key("reading_taken")).select("id", "reading_taken", "position")
