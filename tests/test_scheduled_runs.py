"""A whole poll, loading by first column, days of ingest and archive, and merging a store. All sensor answers are made up."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

from pyspark.sql import functions as F
from verdant import schemas
from verdant.operators.sequence import with_ewma
from verdant.plans import merge
from verdant.session import use_utc, work_path
from verdant.sinks.store import append_table, create_empty_store
from verdant.sources.store import read_table


def payload(endpoint: int, time: str, moisture: float = 50.0, country: str = "Norland", city: str = "Hov") -> str:
    return json.dumps({
        "plant_id": endpoint, "name": f"plant {endpoint}", "temperature": 20.0, "soil_moisture": moisture,
        "recording_taken": time, "botanist": {"name": "A", "email": "a@example.org", "phone": "1"},
        "origin_location": {"latitude": float(endpoint), "longitude": 1.0, "city": city, "country": country}})


def new_store(spark) -> str:
    return create_empty_store(use_utc(spark), work_path(spark, "test-store"))


def landed(spark, rows):
    """``rows``: poll, endpoint, day fetched on, body."""
    at = [(p, e, dt.datetime(2026, 4, day, 12, tzinfo=dt.timezone.utc), 200, body) for p, e, day, body in rows]
    return spark.createDataFrame(at, schemas.POLL_RESPONSE)


def test_merging_repoints_children_and_a_second_run_finds_nothing(spark):
    store = new_store(spark)
    at = dt.datetime(2026, 4, 10, 8)
    rows = {
        "country": [(1, "Norland"), (2, " NORLAND "), (3, None), (4, None)],
        "city": [(1, "Hov", 1), (2, "hov", 2), (3, "Hov", 9)],
        "origin": [(1, 1.0, 2.0, 1), (2, 1.0, 2.0, 2), (3, 1.0, None, None)],
        "botanist": [(1, "Ann", "a@example.org", "1"), (2, "Anne", "A@example.org", None)],
        "plant": [(1, "fern", None, 1), (2, "Fern", None, 2), (3, "fern", None, 3)],
        "reading": [(1, at, None, 5.0, 6.0, 1, 1), (2, at, None, 5.0, 6.0, 2, 2), (3, at, None, 5.0, 6.0, 3, 2)],
        "photo": [(1, 1, "x/a"), (2, 2, "x/A"), (3, 2, "x/a")],
    }
    for name, values in rows.items():
        append_table(spark.createDataFrame(values, schemas.SCHEMAS[name]), store, name)
    log = {tuple(r) for r in merge.merge_store(spark, store).collect()}
    assert log == {("country", 2, 1), ("country", 4, 3), ("city", 2, 1), ("origin", 2, 1), ("botanist", 2, 1),
                   ("plant", 2, 1), ("reading", 2, 1), ("photo", 3, 1)}
    assert {tuple(r) for r in read_table(spark, store, "photo").collect()} == {(1, 1, "x/a"), (2, 1, "x/A")}
    assert {(r.id, r.plant_id, r.botanist_id) for r in read_table(spark, store, "reading").collect()} == {(1, 1, 1), (3, 3, 1)}
    assert {tuple(r) for r in read_table(spark, store, "city").collect()} == {(1, "Hov", 1), (3, "Hov", 9)}
    assert merge.merge_store(spark, store).isEmpty()


def test_an_infinite_value_stays_in_the_smoothed_series_across_ranges(spark):
    values = [1.0, float("inf"), *[2.0] * 3000]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "k long, i long, v double")
    got = [r.smoothed for r in with_ewma(df, "k", ["i"], "v", 0.3, num_partitions=6).orderBy("i").collect()]
    assert got[0] == 1.0 and set(got[1:]) == {float("inf")}
    assert with_ewma(df.where(F.col("i") != 1), "k", ["i"], "v", 0.3, num_partitions=6).where("isnan(smoothed)").isEmpty()
