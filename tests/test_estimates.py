"""Sketch-based estimates against exact answers, and the dry-time forecast
against drying cycles with a known answer."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tests.conftest import scale_dir
from verdant import schemas
from verdant.operators import analytics
from verdant.plans import analytics as jobs

SCALES = ["sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_plants_within_five_percent(spark, scale):
    root = scale_dir(scale)
    got = {r["day"]: r["approx_plants"] for r in jobs.approx_daily_plants(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT CAST(reading_taken AS DATE) AS day, count(DISTINCT plant_id) AS n FROM archived_reading "
        "WHERE reading_taken IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_moisture_quantiles_rank_error(spark, scale):
    root = scale_dir(scale)
    got = {r["plant_id"]: r for r in jobs.approx_moisture_quantiles(spark, root).collect()}
    rows = duck(root).execute(
        "SELECT plant_id, soil_moisture FROM (SELECT DISTINCT ON (id) * FROM archived_reading) a "
        "WHERE plant_id IS NOT NULL AND soil_moisture IS NOT NULL"
    ).df()
    groups = rows.groupby("plant_id")["soil_moisture"]
    assert set(got) == set(groups.groups)
    for plant_id, values in groups:
        v = np.sort(values.to_numpy())
        n = len(v)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            est = got[plant_id][name]
            # Ranks (1-based) the estimate can occupy among equal values.
            low, high = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert low <= high, (plant_id, name, est)
            tol = 0.01 * n
            assert low - tol <= target <= high + tol, (plant_id, name, est, target, low, high)


def test_dry_time_forecast_recovers_known_drying(spark):
    """Plants drying linearly (with small made-up noise) from a watering level."""
    rng = random.Random(5)
    start = dt.datetime(2026, 4, 1)
    rows, truth, rid = [], {}, 1
    for plant_id, (level, rate) in enumerate([(80.0, 1.5), (70.0, 0.8), (90.0, 2.5)], start=1):
        truth[plant_id] = (level - 40.0) / rate
        for cycle in range(6):
            watered = start + dt.timedelta(days=3 * cycle)
            for h in range(0, 30, 2):
                y = level - rate * h + rng.uniform(-0.3, 0.3)
                rows.append((rid, watered + dt.timedelta(hours=h), watered, y, 20.0, plant_id, 1))
                rid += 1
    # A plant whose moisture never falls gets no forecast.
    for h in range(10):
        rows.append((rid, start + dt.timedelta(hours=h), start, 60.0 + h, 20.0, 4, 1))
        rid += 1
    readings = spark.createDataFrame(rows, schemas.READING)
    latest = readings.groupBy("plant_id").agg(
        F.max("last_watered").alias("last_watered"),
        F.max_by("soil_moisture", "reading_taken").alias("soil_moisture"),
        F.max("reading_taken").alias("reading_taken"),
    )
    got = {r["plant_id"]: r for r in analytics.dry_time_forecast(readings, latest, 40.0).collect()}
    for plant_id, hours in truth.items():
        r = got[plant_id]
        assert abs(r["hours_to_dry"] - hours) <= 0.02 * hours
        expected_at = r["last_watered"] + dt.timedelta(hours=hours)
        assert abs((r["predicted_dry_at"] - expected_at).total_seconds()) <= 0.02 * hours * 3600
    assert got[4]["predicted_dry_at"] is None
