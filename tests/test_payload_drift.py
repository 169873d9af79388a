"""Made-up payloads: nested fields, changed types and keys that are hard to read."""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import functions as F

from verdant import schemas
from verdant.operators.drift import field_types, payload_drift
from verdant.operators.landing import clean_readings
from verdant.session import use_utc

AT = dt.datetime(2026, 4, 14, 8, tzinfo=dt.timezone.utc)

PAYLOAD = {
    "plant_id": 1, "name": "fern", "temperature": 20.5, "soil_moisture": 30, "recording_taken": "2026-04-14T08:00:00Z",
    "last_watered": "2026-04-13T08:00:00Z", "scientific_name": ["Filix"], "firmware": "1.2",
    "origin_location": {"latitude": 1.5, "longitude": 2.5, "city": "Lima", "country": "Peru", "altitude": 3},
    "botanist": {"name": "Ada", "email": "ada@example.org", "phone": "12", "team": "a"},
    "images": {"original_url": "http://example.org/1", "thumbnail": "http://example.org/2"},
}


def landed(spark, bodies):
    use_utc(spark)
    rows = [(i, 1, AT + dt.timedelta(minutes=i), 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.POLL_RESPONSE)


def test_fields_are_counted_by_type(spark):
    deep = '{"a":' * 300 + "1" + "}" * 300
    bodies = ['{"a": 1, "b": {"c": [{"d": 1}], "": null}}', '{"a": "x", "a": 2e400}', '{"A": true, "\\u0062": {}, "b ": 1}',
              '{"a": ' + "9" * 900 + "}", '{"\\ud800": 1}', deep, "[1]", '{"a": 1} {}', None, ""]
    rows = landed(spark, bodies)
    rows = rows.union(rows).union(rows.limit(1).select(F.lit(99).alias("poll_id"), "endpoint_id", "fetched_at", F.lit(404).alias("status"), "body"))
    got = {(r.path, r.type): r for r in payload_drift(rows).collect()}
    short = {key: r.payloads for key, r in got.items() if not key[0].startswith("a.")}
    assert short == {("a", "number"): 3, ("a", "object"): 1, ("b", "object"): 2, ("b.c", "array"): 1, ("b.", "null"): 1,
                     ("A", "boolean"): 1, ("b ", "number"): 1, ("?", "number"): 1}
    assert got[".".join("a" * 300), "number"].payloads == 1
    first, last = got["a", "number"].first_seen, got["a", "number"].last_seen
    assert (last - first) == dt.timedelta(minutes=3)
    assert payload_drift(rows.limit(0)).count() == 0


def test_used_fields_are_those_that_change_a_clean_reading(spark):
    paths = sorted(path for path, _ in field_types(json.loads(json.dumps(PAYLOAD), parse_int=float)))
    bodies = [json.dumps(PAYLOAD)]
    for path in paths:
        changed = copy.deepcopy(PAYLOAD)
        *parents, key = path.split(".")
        holder = changed
        for parent in parents:
            holder = holder[parent]
        del holder[key]
        bodies.append(json.dumps(changed))
    rows = landed(spark, bodies)
    clean = {r.poll_id: tuple(r)[1:] for r in clean_readings(rows).collect()}
    used = {r.path for r in payload_drift(rows).where("used").collect()}
    assert used == {path for i, path in enumerate(paths, 1) if clean.get(i) != clean[0]}
