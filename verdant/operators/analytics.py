"""Analyses of plant care over hot and archived readings.

Grouped statistics use Spark's partially aggregated functions (means,
regressions, sketches), so a plant with a large share of readings is
pre-aggregated on every executor before the shuffle. Ordered per-plant
questions (gaps, smoothing, moisture around a watering) use the range
partitioned scans of ``verdant.operators.sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions import ntz_literal
from verdant.operators.sequence import with_ewma, with_forward_fill, with_previous

MICROS_PER_HOUR = 3600 * 1_000_000


def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_HOUR)


def _as_datetime(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def reading_gaps(reading: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Silences longer than ``gap_hours`` between a plant's consecutive reading times."""
    times = (
        reading.where(F.col("plant_id").isNotNull() & F.col("reading_taken").isNotNull())
        .select("plant_id", "reading_taken")
        .distinct()
    )
    prev = with_previous(times, "plant_id", ["reading_taken"], ["reading_taken"])
    micros = F.timestamp_diff("MICROSECOND", F.col("prev_reading_taken"), F.col("reading_taken"))
    return prev.where(micros > F.lit(gap_hours * MICROS_PER_HOUR)).select(
        "plant_id",
        F.col("prev_reading_taken").alias("gap_start"),
        F.col("reading_taken").alias("gap_end"),
        F.timestamp_diff("SECOND", F.col("prev_reading_taken"), F.col("reading_taken")).alias("gap_seconds"),
    )


def sensor_staleness(plant: DataFrame, reading: DataFrame, as_of, hours: float = 3) -> DataFrame:
    """Plants with no hot reading in the ``hours`` before ``as_of``, or none at all."""
    as_of_dt = _as_datetime(as_of)
    cutoff = ntz_literal(as_of_dt - dt.timedelta(hours=hours))
    as_of_lit = ntz_literal(as_of_dt)
    last = (
        reading.where(F.col("plant_id").isNotNull() & (F.col("reading_taken") <= as_of_lit))
        .groupBy("plant_id")
        .agg(F.max("reading_taken").alias("last_reading_taken"))
    )
    plants = plant.select(F.col("id").alias("plant_id"), "english_name")
    return (
        plants.join(last, "plant_id", "left")
        .where(F.col("last_reading_taken").isNull() | (F.col("last_reading_taken") < cutoff))
        .select(
            "plant_id",
            "english_name",
            "last_reading_taken",
            _hours_between(F.col("last_reading_taken"), as_of_lit).alias("hours_silent"),
        )
    )


def moisture_after_watering(reading: DataFrame) -> DataFrame:
    """Moisture of the last reading before and the first at or after each watering.

    Readings and waterings are merged into one timeline per plant and the
    moisture is carried forward in time order (for "before") and backward
    (for "after"); in time ties the watering sorts before readings going
    forward and after them going backward, so a reading at the watering
    instant counts as "after".
    """
    plant_rows = reading.where(F.col("plant_id").isNotNull())
    readings = plant_rows.where(
        F.col("reading_taken").isNotNull() & F.col("soil_moisture").isNotNull()
    ).select("plant_id", F.col("reading_taken").alias("t"), F.lit(1).alias("kind"), "id", "soil_moisture")
    waterings = (
        plant_rows.where(F.col("last_watered").isNotNull())
        .select("plant_id", F.col("last_watered").alias("t"))
        .distinct()
        .select("plant_id", "t", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("id"),
                F.lit(None).cast("double").alias("soil_moisture"))
    )
    timeline = readings.unionByName(waterings)
    forward = [F.col("t").asc(), F.col("kind").asc(), F.col("id").asc()]
    backward = [F.col("t").desc(), F.col("kind").desc(), F.col("id").desc()]
    before = (
        with_forward_fill(timeline, "plant_id", forward, ["soil_moisture"])
        .where(F.col("kind") == 0)
        .select("plant_id", F.col("t").alias("watered_at"), F.col("last_soil_moisture").alias("moisture_before"))
    )
    after = (
        with_forward_fill(timeline, "plant_id", backward, ["soil_moisture"])
        .where(F.col("kind") == 0)
        .select("plant_id", F.col("t").alias("watered_at"), F.col("last_soil_moisture").alias("moisture_after"))
    )
    return before.join(after, ["plant_id", "watered_at"]).withColumn(
        "rise", F.col("moisture_after") - F.col("moisture_before")
    )


def botanist_workload(readings: DataFrame) -> DataFrame:
    """Per botanist and day: readings and distinct plants covered."""
    return (
        readings.where(F.col("botanist_id").isNotNull() & F.col("reading_taken").isNotNull())
        .groupBy("botanist_id", F.to_date("reading_taken").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("plant_id").alias("plants"))
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def moisture_anomalies(reading: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from the plant mean.

    The per-plant statistics table has one row per plant; adaptive execution
    broadcasts it when its measured size allows and otherwise shuffles, with
    skew splitting for a hot plant.
    """
    rows = reading.where(F.col("plant_id").isNotNull() & _finite(F.col("soil_moisture"))).select(
        "id", "plant_id", "soil_moisture"
    )
    stats = rows.groupBy("plant_id").agg(
        F.avg("soil_moisture").alias("_m"), F.stddev_pop("soil_moisture").alias("_s")
    )
    z = (F.col("soil_moisture") - F.col("_m")) / F.col("_s")
    return (
        rows.join(stats.where(F.col("_s") > 0), "plant_id")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > F.lit(k))
        .select("id", "plant_id", "soil_moisture", "z")
    )


def smoothed_moisture(reading: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed moisture per plant in time order."""
    rows = reading.where(
        F.col("plant_id").isNotNull() & F.col("reading_taken").isNotNull() & F.col("soil_moisture").isNotNull()
    ).select("id", "plant_id", "reading_taken", "soil_moisture")
    return with_ewma(rows, "plant_id", ["reading_taken", "id"], "soil_moisture", alpha).select(
        "id", "plant_id", "reading_taken", "smoothed"
    )


def approx_daily_plants(archived: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct plants per day, from a mergeable HyperLogLog++ sketch."""
    return (
        archived.where(F.col("reading_taken").isNotNull())
        .groupBy(F.to_date("reading_taken").alias("day"))
        .agg(F.approx_count_distinct("plant_id", relative_error).cast("double").alias("approx_plants"))
    )


def approx_moisture_quantiles(archived: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th moisture percentiles per plant.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank
    error is at most ``n / accuracy``.
    """
    rows = (
        archived.where(F.col("plant_id").isNotNull() & F.col("soil_moisture").isNotNull())
        .select("id", "plant_id", "soil_moisture")
        .dropDuplicates(["id"])
    )
    q = F.percentile_approx("soil_moisture", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("plant_id").agg(q.alias("_q")).select(
        "plant_id", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def drying_model(readings: DataFrame) -> DataFrame:
    """Per plant, the least-squares line of moisture against hours since watering.

    Uses readings with a finite moisture and a watering at or before the
    reading. Plants need at least two distinct x values. Spark's regression
    aggregates are numerically stable and merge partial results, so no plant
    is gathered into one task.
    """
    x = _hours_between(F.col("last_watered"), F.col("reading_taken"))
    rows = readings.where(
        F.col("plant_id").isNotNull()
        & _finite(F.col("soil_moisture"))
        & F.col("reading_taken").isNotNull()
        & F.col("last_watered").isNotNull()
        & (F.col("last_watered") <= F.col("reading_taken"))
    ).select("plant_id", x.alias("x"), F.col("soil_moisture").alias("y"))
    return (
        rows.groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.min("x").alias("_xmin"),
            F.max("x").alias("_xmax"),
        )
        .where(F.col("_xmin") < F.col("_xmax"))
        .drop("_xmin", "_xmax")
    )


def drying_rate(readings: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Drying slope per plant and the hours from watering until ``threshold``."""
    model = drying_model(readings)
    hours = F.when(F.col("slope") < 0, (F.col("intercept") - F.lit(threshold)) / -F.col("slope"))
    return model.select("plant_id", "n", "slope", "intercept", hours.alias("hours_to_dry"))


def dry_time_forecast(readings: DataFrame, latest: DataFrame, threshold: float = 40.0) -> DataFrame:
    """When each plant's moisture will next fall below ``threshold``.

    From its latest moisture the plant is taken to go on drying at the rate
    learned from its past cycles (moisture against hours since watering), so
    no forecast lies before its latest reading. A plant that is dry already
    (``dry_now``) gets the time when it became dry by that rate, its latest
    reading at the latest. A plant that doesn't dry, or lacks a finite
    latest moisture, gets no forecast.

    ``latest`` holds each plant's latest state (``plant_id, last_watered,
    soil_moisture, reading_taken``).
    """
    moisture = F.col("latest_moisture")
    dry = moisture < F.lit(threshold)

    def hours_after(time: str, hours: Column) -> Column:
        return F.timestamp_add("MICROSECOND", (hours * MICROS_PER_HOUR).cast("long"), F.col(time))

    became_dry = F.least(hours_after("last_watered", F.col("hours_to_dry")), F.col("reading_taken"))
    will_be_dry = hours_after("reading_taken", (moisture - F.lit(threshold)) / -F.col("slope"))
    return (
        latest.select("plant_id", "last_watered", F.col("soil_moisture").alias("latest_moisture"), "reading_taken")
        .join(drying_rate(readings, threshold), "plant_id")
        .select(
            "plant_id",
            "n",
            "slope",
            "intercept",
            "hours_to_dry",
            "last_watered",
            "reading_taken",
            "latest_moisture",
            F.when(dry, became_dry).when((F.col("slope") < 0) & _finite(moisture), will_be_dry).alias("predicted_dry_at"),
            dry.alias("dry_now"),
        )
    )


#: Missing hours made at once, so that a reading dated far off doesn't make one huge array.
HOURS_AT_ONCE = 1000


def hourly_series(readings: DataFrame, measures=("soil_moisture", "soil_temperature")) -> DataFrame:
    """One row per plant and hour from its first to its last reading: ``readings`` (0 in a gap) and the mean measures.

    Means are over finite values. An hour without one lies on the straight
    line between the nearest hours before and after that have some, and is
    null if there is none on one side. Windows run over a plant's hours, not
    its readings, so a plant that reports very often costs no more.
    """
    hour = F.floor(F.unix_seconds(F.col("reading_taken").cast("timestamp")) / 3600)
    means = [F.avg(F.when(_finite(F.col(m)), F.col(m))).alias(m) for m in measures]
    hours = (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_taken").isNotNull())
        .groupBy("plant_id", hour.alias("_from"))
        .agg(F.count(F.lit(1)).alias("_n"), *means)
    )
    forward = Window.partitionBy("plant_id").orderBy("_from")
    # Later hours are looked up in descending order: a frame that ends at the current row is scanned once.
    backward = Window.partitionBy("plant_id").orderBy(F.desc("_from")).rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.when(F.col(m).isNotNull(), F.struct(F.col("_from").alias("at"), F.col(m).alias("value"))) for m in measures}
    gap = F.coalesce(F.lead("_from").over(forward) - F.col("_from"), F.lit(1)) - 1
    placed = hours.select(
        "*", gap.alias("_gap"),
        *[F.last(known[m], ignorenulls=True).over(forward).alias(f"_before_{m}") for m in measures],
        *[F.last(known[m], ignorenulls=True).over(backward).alias(f"_after_{m}") for m in measures],
    )
    runs = placed.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), "_gap", F.lit(HOURS_AT_ONCE).cast("long"))))
    each = runs.withColumn("_step", F.explode(F.sequence("_run", F.least(F.col("_run") + HOURS_AT_ONCE - 1, F.col("_gap")))))
    at, own = F.col("_from") + F.col("_step"), F.col("_step") == 0

    def filled(m: str) -> Column:
        before, after = F.col(f"_before_{m}"), F.col(f"_after_{m}")
        line = before["value"] + (after["value"] - before["value"]) * (at - before["at"]) / (after["at"] - before["at"])
        return F.when(own & F.col(m).isNotNull(), F.col(m)).otherwise(line).alias(m)

    return each.select(
        "plant_id", F.timestamp_seconds(at * 3600).cast("timestamp_ntz").alias("hour"),
        F.when(own, F.col("_n")).otherwise(F.lit(0)).cast("long").alias("readings"), *[filled(m) for m in measures],
    )
