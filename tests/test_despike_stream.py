"""The de-spiked stream against a plain walk over all readings, for made-up polls in any order."""

from __future__ import annotations

import datetime as dt
import json
import random

from verdant import schemas
from verdant.session import use_utc, work_path
from verdant.streaming.despike import despike_stream, read_despiked

START = dt.datetime(2026, 4, 10)


def walk(readings):
    """Expected series of ``(poll, endpoint, taken, moisture)`` rows."""
    last, kept = {}, []
    for poll, endpoint, taken, value in sorted(readings, key=lambda r: (r[2], r[0], r[1])):
        step = value - last[endpoint] if endpoint in last else None
        if step is None or abs(step) < 10:
            kept.append((poll, endpoint, taken, value, step))
        last[endpoint] = value
    return sorted(kept, key=lambda r: r[:2])


def test_any_order_of_arrival_gives_the_same_series(spark):
    use_utc(spark)
    rng = random.Random(3)
    readings = [(p, e, START + dt.timedelta(hours=2 * p + rng.choice([-6, -1, 0])), float(rng.choice([30, 35, 40, 55])))
                for p in range(60) for e in (1, 2, 3)]
    readings[4] = (*readings[4][:2], dt.datetime(2036, 1, 1), 50.0)  # A clock that runs ahead.
    folder, root, checkpoint = (work_path(spark, f"test-despike-{n}") for n in ("in", "out", "state"))
    arrivals = sorted(readings + readings[::9], key=lambda r: r[0] + rng.uniform(0, 12))  # Up to a day late, some landed twice.
    size = len(arrivals) // 3 + 1
    for i in range(0, len(arrivals), size):
        rows = [(p, e, (START + dt.timedelta(hours=2 * p)).replace(tzinfo=dt.timezone.utc), 200, json.dumps(
            {"plant_id": e, "temperature": 20, "soil_moisture": v, "recording_taken": taken.isoformat(sep=" ")}))
            for p, e, taken, v in arrivals[i:i + size]]
        spark.createDataFrame(rows, schemas.POLL_RESPONSE).coalesce(1).write.mode("append").parquet(folder)
        despike_stream(spark, folder, root, checkpoint)  # Starts anew from its checkpoint each time.

    def series(ended):
        return sorted(((r.poll_id, r.endpoint_id, r.reading_taken, r.value, r.diff)
                       for r in read_despiked(spark, root, ended=ended).collect()), key=lambda r: r[:2])

    assert series(ended=True) == walk(readings)
    # Before the end, only readings older than the allowed lateness are settled.
    settled = START + dt.timedelta(hours=2 * 59 - 48)
    assert series(ended=False) == [r for r in walk(readings) if r[2] < settled]
