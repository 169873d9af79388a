"""The list of overdue sensors as made-up polls arrive one by one."""

from __future__ import annotations

import datetime as dt
import json
import random

from verdant import schemas
from verdant.session import use_utc, work_path
from verdant.streaming.overdue import overdue_alerts_stream, read_overdue_alerts

START = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)


def answer(poll, endpoint, hours, watered=None, name="fern", status=200):
    """Fetched ``hours`` after the start; ``watered`` is in hours after it, too."""
    body = {"plant_id": endpoint, "temperature": 20, "soil_moisture": 50, "recording_taken": "junk", "name": name,
            "last_watered": None if watered is None else (START + dt.timedelta(hours=watered)).isoformat(), "botanist": {"name": f"b{poll}"}}
    return poll, endpoint, START + dt.timedelta(hours=hours), status, json.dumps(body)


def test_sensors_join_as_time_passes_and_leave_when_watered(spark):
    use_utc(spark)
    folder, root, checkpoint = (work_path(spark, f"test-overdue-{n}") for n in ("in", "out", "state"))

    def after(*rows):
        """The list once ``rows`` have arrived; each call starts the stream anew from its checkpoint."""
        spark.createDataFrame(rows, schemas.POLL_RESPONSE).coalesce(1).write.mode("append").parquet(folder)
        overdue_alerts_stream(spark, folder, root, checkpoint)
        return {r.plant_id: (r.english_name, r.botanist_name) for r in read_overdue_alerts(spark, root).collect()}

    assert after(answer(1, 1, 1, watered=0), answer(1, 2, 1, watered=-30), answer(1, 3, 1)) == {2: ("fern", "b1")}
    assert after(answer(2, 3, 24)) == {2: ("fern", "b1")}  # Exactly 24 hours are not yet overdue.
    assert after(answer(3, 9, 24.1, status=None)) == {1: ("fern", "b1"), 2: ("fern", "b1")}  # A failed fetch moves the clock.
    assert after(answer(4, 2, 25, watered=20), answer(4, 1, 25, watered=-5, name="old")) == {1: ("fern", "b1")}
    assert after(answer(5, 1, 26, watered=0, name=None)) == {1: ("fern", "b5")}


def test_order_and_batching_change_nothing(spark):
    use_utc(spark)
    rng = random.Random(7)
    rows = [answer(p, rng.randint(1, 6), p, rng.choice([None, *range(p - 40, p)]), rng.choice(["a", "b", None])) for p in range(60)]
    lists = []
    for parts in (1, 3):
        folder, root, checkpoint = (work_path(spark, f"test-overdue-{n}") for n in ("in", "out", "state"))
        rng.shuffle(rows)
        for i in range(parts):
            spark.createDataFrame(rows[i::parts], schemas.POLL_RESPONSE).coalesce(1).write.mode("append").parquet(folder)
        overdue_alerts_stream(spark, folder, root, checkpoint, files_per_trigger=1)
        lists.append(sorted(read_overdue_alerts(spark, root).collect()))
    assert lists[0] == lists[1] and lists[0]
