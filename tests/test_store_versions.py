"""Versions of a small made-up store: whole, unchanging, and good to go back to."""

from __future__ import annotations

import datetime as dt

import pytest

from verdant import schemas
from verdant.plans.versions import StoreVersions, stored_files
from verdant.session import use_utc, work_path
from verdant.sinks.store import append_table, create_empty_store, overwrite_partitions, path_exists, remember_last_id, remembered_ids
from verdant.sources.store import read_archive, read_table, table_path


def archived(spark, ids, day):
    taken = dt.datetime(2026, 4, day, 8)
    return spark.createDataFrame([(i, taken, None, 1.0, 1.0, 1, None, 2026, 4, day) for i in ids], schemas.ARCHIVED_READING)


def test_versions_stay_whole_while_the_store_goes_on(spark):
    use_utc(spark)
    store, kept = create_empty_store(spark, work_path(spark, "test-store")), work_path(spark, "test-archive")
    days = table_path(kept, "archived_reading")
    overwrite_partitions(archived(spark, [1, 2], 3).union(archived(spark, [3], 4)), days)
    for i in range(5):
        append_table(spark.createDataFrame([(i, f"c{i}")], schemas.COUNTRY), store, "country")
    remember_last_id(spark.range(41, 42), store, "country")
    root = work_path(spark, "test-versions")
    versions = StoreVersions(spark, root)
    assert versions.publish(store, kept) == 0

    overwrite_partitions(archived(spark, [3, 4, 4], 4), days)  # Day 3 keeps its files.
    append_table(spark.createDataFrame([(9, "new")], schemas.COUNTRY), store, "country")
    assert versions.publish(store, kept, dt.date(2026, 4, 4)) == 1

    def ids(name, version):
        return sorted(r.id for r in versions.read(name, version).collect())

    assert (ids("country", 0), ids("country", 1)) == ([0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 9])
    assert (ids("archived_reading", 0), ids("archived_reading", 1)) == ([1, 2, 3], [1, 2, 3, 4, 4])
    paths = [{(r.day, r.path) for r in versions.listed(n).where("day IS NOT NULL").collect()} for n in (0, 1)]
    assert {day for day, _ in paths[0] & paths[1]} == {3}
    countries = versions.listed(0).where("table_name = 'country'").first().path
    assert stored_files(spark, countries).count() == 1  # Five appends left five files or more.

    back, past = work_path(spark, "test-back"), work_path(spark, "test-past")
    versions.restore(0, back, past)
    assert read_table(spark, back, "country").count() == 5 and read_archive(spark, past).count() == 3
    assert remembered_ids(spark, back, "country").first().id == 41

    versions.expire(keep=1)
    assert versions.numbers() == [1] and ids("archived_reading", None) == [1, 2, 3, 4, 4]
    assert not path_exists(spark, countries)
    with pytest.raises(ValueError, match="expired"):
        versions.read("country", 0)
    assert {(r.table_name, r.day, r.rows) for r in versions.report().where("rows > 0").collect()} == {
        ("country", dt.date(2026, 4, 4), 6), ("archived_reading", dt.date(2026, 4, 4), 5)}


def test_data_of_an_earlier_run_is_named_and_left(spark):
    use_utc(spark)
    store, kept = create_empty_store(spark, work_path(spark, "test-store")), work_path(spark, "test-archive")
    overwrite_partitions(archived(spark, [1], 3), table_path(kept, "archived_reading"))
    root = work_path(spark, "test-versions")
    StoreVersions(spark, root).publish(store, kept)
    later = StoreVersions(spark, root)
    later.publish(store, kept)
    later.expire(keep=1)
    unused = [r.path for r in later.unused().collect()]
    assert len(unused) == len(schemas.STORE_TABLES) and all(path_exists(spark, p) for p in unused)
