"""Writers of one store lose nothing: ids, batches, tables and locks across purges, restarts and crashes."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from verdant import schemas
from verdant.functions.expressions import coerce_number, coerce_timestamp
from verdant.plans import archive
from verdant.session import work_path
from verdant.sinks.store import append_table, create_empty_store, recover_table, rename, store_lock
from verdant.sources.store import read_archive, read_table, table_path


def responses(spark, poll: int, times: list[str]):
    """A made-up poll: one payload per reading time, from endpoints 1, 2, ..."""
    rows = [
        (poll, i, dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc), 200, json.dumps({
            "plant_id": i, "name": f"plant {i}", "temperature": 20.0, "soil_moisture": 50.0 + poll,
            "recording_taken": t, "botanist": {"name": "A", "email": "a@example.org", "phone": "1"}}))
        for i, t in enumerate(times, 1)
    ]
    return spark.createDataFrame(rows, "poll_id long, endpoint_id long, fetched_at timestamp, status int, body string") \
        .select([F.col(f.name).cast(f.dataType) for f in schemas.POLL_RESPONSE.fields])


def empty_archive(spark):
    root = work_path(spark, "test-archive")
    spark.createDataFrame([], schemas.ARCHIVED_READING).write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(
        table_path(root, "archived_reading"))
    return root


def test_registering_leaves_a_managed_table_alone(spark):
    name = f"managed_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        archive.register_archive(spark, table_path(empty_archive(spark), "archived_reading"), name)
    assert spark.table(name).count() == 3


def test_an_archived_day_is_read_by_its_partition(spark):
    days = spark.createDataFrame([(2026, 4, 3)], "year int, month int, day int")
    root = work_path(spark, "test-archive")
    row = spark.range(1).select(*[F.lit({"year": 2026, "month": 4, "day": 3}.get(f.name)).cast(f.dataType).alias(f.name)
                                  for f in schemas.ARCHIVED_READING.fields])
    row.write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(table_path(root, "archived_reading"))
    read = read_archive(spark, root).where(archive.in_days(days))
    partition_filters = read._jdf.queryExecution().sparkPlan().collectLeaves().head().partitionFilters().toString()
    assert "= 2026" in partition_filters and "= 4" in partition_filters


def test_a_reading_archived_under_another_day_is_not_archived_again(spark):
    """Made-up readings: the first was corrected from the third to the fifth of April after it was archived."""
    store, kept = (work_path(spark, f"test-moved-{n}") for n in ("store", "archive"))
    create_empty_store(spark, store)
    taken = [dt.datetime(2026, 4, 5, 8), dt.datetime(2026, 4, 4, 8), dt.datetime(2026, 4, 6, 8)]
    hot = spark.createDataFrame([(i, t, None, 50.0, 20.0, 1, None) for i, t in enumerate(taken, 1)], schemas.READING)
    append_table(hot, store, "reading")
    old = [(1, dt.datetime(2026, 4, 3, 8), None, 50.0, 20.0, 1, None, 2026, 4, 3), (2, taken[1], None, 50.0, 20.0, 1, None, 2026, 4, 4)]
    spark.createDataFrame(old, schemas.ARCHIVED_READING).write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(
        table_path(kept, "archived_reading"))
    missing = archive.not_archived(read_table(spark, store, "reading"), read_archive(spark, kept))
    assert [r.id for r in missing.collect()] == [3]
    name = f"night_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    report = archive.archive_job(spark, store, kept, dt.datetime(2026, 4, 7), database=name).collect()
    assert {(r.day.day, r.archived_rows, r.purged_rows) for r in report} == {(4, 1, 1), (5, 0, 1), (6, 1, 0)}
    assert sorted(r.id for r in read_archive(spark, kept).select("id").collect()) == [1, 2, 3]


def test_the_purge_mark_comes_from_the_newest_partition(spark):
    kept = work_path(spark, "test-newest")
    days = [(i, dt.datetime(y, m, d, 8), None, 1.0, 1.0, 1, None, y, m, d)
            for i, (y, m, d) in enumerate([(2025, 12, 31), (2026, 4, 9), (2026, 4, 10)])]
    spark.createDataFrame(days, schemas.ARCHIVED_READING).write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(
        table_path(kept, "archived_reading"))
    newest = archive.newest_day(read_archive(spark, kept))
    assert [r.id for r in newest.collect()] == [2]
    assert "= 10" in newest._jdf.queryExecution().sparkPlan().collectLeaves().head().partitionFilters().toString()


def test_store_and_archive_must_differ(spark):
    with pytest.raises(ValueError, match="folder of its own"):
        archive.archive_job(spark, "/tmp/same", "/tmp/same/")


def test_a_second_writer_waits_and_an_abandoned_lock_expires(spark):
    root = work_path(spark, "test-lock")
    with store_lock(spark, root):
        with pytest.raises(TimeoutError):
            with store_lock(spark, root, wait_seconds=0.1):
                pass
        with store_lock(spark, root, wait_seconds=5, expires_seconds=0):  # the first holder counts as dead
            pass
    with store_lock(spark, root, wait_seconds=0):
        pass


def test_a_replacement_stopped_between_its_renames_is_finished(spark):
    path = f"{work_path(spark, 'test-crash')}/reading.parquet"
    spark.range(1).write.parquet(path)
    spark.range(5).write.parquet(f"{path}.__staged-x")
    rename(spark, path, f"{path}.__replaced-x")
    recover_table(spark, path)
    assert spark.read.parquet(path).count() == 5


def test_text_that_only_looks_like_a_number_or_time_is_null(spark):
    texts = ["12.5", " 3 ", "-1e3", ".5", "Infinity", "7f", "12.5d", "0x1p3", "NaN", "wet", ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_number(F.col("t"))).collect()
    assert [r[0] for r in got] == [12.5, 3.0, -1000.0, 0.5, float("inf"), *[None] * 6]
    times = spark.createDataFrame([(" 2026-04-10 08:00:00",), ("2026-04-10 08:00:00",)], "t string")
    assert [r[0] is None for r in times.select(coerce_timestamp(F.col("t"))).collect()] == [True, False]
