"""Summaries kept by change against summaries computed anew; all readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from verdant import schemas
from verdant.functions import date_parts
from verdant.operators.archive import reading_union
from verdant.operators.summary import daily_summary
from verdant.plans.upkeep import SummaryStore
from verdant.session import use_utc, work_path

START = dt.datetime(2026, 4, 1)


def reading(rng, i):
    taken = START + dt.timedelta(hours=rng.randint(0, 95)) if rng.random() < 0.95 else None
    watered = START + dt.timedelta(hours=6 * rng.randint(-3, 15)) if rng.random() < 0.8 else None
    return (i, taken, watered, rng.choice([0.1, 33.3, 70.7, None, float("inf")] if i % 50 == 0 else [0.1, 33.3, 70.7, None]), rng.uniform(-10, 60),
            rng.choice([1, 1, 2, 3, None]), None)


@pytest.fixture(scope="module")
def tables(spark):
    use_utc(spark)
    rng = random.Random(9)
    old = [reading(rng, i) for i in range(1, 200)]
    archived = spark.createDataFrame([r for r in old if r[1]] + old[5:6], schemas.READING).where("reading_taken IS NOT NULL")
    root = work_path(spark, "test-upkeep-archive")
    archived.select("*", *date_parts(F.col("reading_taken"))).write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(root)
    # Some readings as archived, some corrected (the first of a day among them), some new, and one day that loses all of its own.
    hot = [r if rng.random() < 0.5 else reading(rng, r[0]) for r in old[::2]] + [reading(rng, i) for i in range(200, 260)]
    lonely = START + dt.timedelta(days=30)
    hot.append((900, lonely, None, 1.0, 1.0, 7, None))
    return spark.read.schema(schemas.ARCHIVED_READING).parquet(root), hot


def expected(readings):
    rows = readings.where("plant_id IS NOT NULL AND reading_taken IS NOT NULL")
    counts = rows.groupBy("plant_id", F.to_date("reading_taken").alias("on")).agg(F.count("id").alias("readings"))
    summary = daily_summary(rows).withColumn("on", F.to_date("date"))
    return summary.join(counts, ["plant_id", "on"]).drop("on")


def test_any_order_of_arrival_gives_the_summary_of_all_readings(spark, tables):
    archived, hot = tables
    want = expected(reading_union(spark.createDataFrame(hot, schemas.READING), archived)).toPandas()
    for parts in (1, 3):
        store = SummaryStore(spark, work_path(spark, "test-upkeep"), archived)
        store.start()
        if parts == 1:
            first = expected(reading_union(spark.createDataFrame([], schemas.READING), archived)).toPandas()
            assert_same_rows(store.read().toPandas(), first, list(first.columns))
        random.Random(parts).shuffle(hot)
        for i in range(parts):
            store.apply(spark.createDataFrame(hot[i::parts], schemas.READING), f"b{i}")
        store.apply(spark.createDataFrame(hot[::parts], schemas.READING), "b0")
        store.apply(spark.createDataFrame(hot[:40], schemas.READING), "once more")
        assert_same_rows(store.read().toPandas(), want, list(want.columns))


def test_a_day_without_readings_has_no_row_and_a_failed_batch_runs_again(spark, tables, monkeypatch):
    archived, _ = tables
    store = SummaryStore(spark, work_path(spark, "test-upkeep"), archived)
    store.start()
    lonely = (900, START + dt.timedelta(days=30), None, 1.0, 1.0, 7, None)
    store.apply(spark.createDataFrame([lonely], schemas.READING), "one")
    assert [r.readings for r in store.read().where("plant_id = 7").collect()] == [1]
    moved = spark.createDataFrame([(900, None, *lonely[2:])], schemas.READING)
    with monkeypatch.context() as broken:
        broken.setattr(store, "_write", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.apply(moved, "two")
    store.apply(moved, "two")
    assert store.read().where("plant_id = 7").isEmpty()
