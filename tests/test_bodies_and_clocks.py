"""Bodies that are almost JSON objects, and sensors with a wrong clock (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from verdant import schemas
from verdant.operators import landing
from verdant.session import use_utc

TAKEN = dt.datetime(2026, 4, 10, 8, 0, tzinfo=dt.timezone.utc)


def payload(plant_id=1, taken="2026-04-10T07:59:00Z", **more):
    return json.dumps({"plant_id": plant_id, "temperature": 20.5, "soil_moisture": 50, "recording_taken": taken, **more})


BODIES = {
    payload(): True,
    f" {payload()}\n": True,
    payload()[:-1] + ', "soil_moisture": 60}': True,
    payload(name='a "end of body"] b'): True,
    payload() + " oops": False,
    payload() * 2: False,
    payload() + '{"plant_id":': False,
    f"{payload()}, {payload()}": False,
    payload()[:-1]: False,
    f"[{payload()}]": False,
    '"text"': False,
    "": False,
    None: False,
}


def responses(spark, bodies, polls=None):
    use_utc(spark)
    rows = [(i if polls is None else polls[i], i, TAKEN + dt.timedelta(minutes=i), 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.POLL_RESPONSE)


def test_only_a_whole_object_is_a_payload(spark):
    landed = responses(spark, BODIES)
    errors = {r.endpoint_id: r.error for r in landing.response_classify(landed).collect()}
    expected = list(BODIES.values())
    assert [errors[i] is None for i in range(len(expected))] == expected
    kept = {r.endpoint_id: r.soil_moisture for r in landing.clean_readings(landed).collect()}
    assert sorted(kept) == [i for i, good in enumerate(expected) if good] and kept[2] == 60.0


def test_times_without_seconds(spark):
    times = {"2026-04-10 08:00": 0, "2026-04-10T08:00Z": 0, "2026-04-10T08:00+02:00": -2, "2026-04-10 08": None}
    got = landing.clean_readings(responses(spark, [payload(taken=t) for t in times])).orderBy("endpoint_id").collect()
    hours = [None if h is None else dt.datetime(2026, 4, 10, 8 + h) for h in times.values()]
    assert [r.reading_taken for r in got] == hours
