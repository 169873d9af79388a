"""Made-up people in a small store: one of them asks to be forgotten."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from verdant import schemas
from verdant.operators.erasure import without_botanist
from verdant.operators.landing import clean_readings
from verdant.plans.erasure import erase_botanist
from verdant.session import use_utc, work_path
from verdant.sources.store import read_responses, read_table, table_path

PEOPLE = [(1, "Ada Fern", "ada@example.org", "12-34"), (2, " ada fern", None, "(12) 34"), (3, "A. Fern", " ADA@example.org", None),
          (4, "Ada Fern", "other@example.org", "99"), (5, None, None, None)]


def body(**botanist):
    return json.dumps({"plant_id": 1, "temperature": 2.50, "soil_moisture": 3, "recording_taken": "2026-04-14T08:00:00Z", "botanist": botanist})


BODIES = {
    1: (200, body(name="x", email="Ada@Example.org ")), 2: (200, body(name="ADA FERN", phone="1 2 3 4")),
    3: (200, body(name="Ada Fern", email="other@example.org", phone="99")), 4: (500, "<p>ask ADA FERN</p>"),
    5: (200, '{"botanist": {"name": "A. Fern"'), 6: (404, body(email="ada@example.org")), 7: (None, None), 8: (200, '{"note": "Ada Fern"}'),
}
CHANGED = {("botanist", 1, None, "row"), ("botanist", 2, None, "row"), ("botanist", 3, None, "row"),
           ("poll_response", 1, 9, "object"), ("poll_response", 2, 9, "object"), ("poll_response", 6, 9, "object"),
           ("poll_response", 4, 9, "body"), ("poll_response", 5, 9, "body")}


@pytest.fixture
def store(spark):
    use_utc(spark)
    root = work_path(spark, "test-erasure")
    at = dt.datetime(2026, 4, 14, tzinfo=dt.timezone.utc)
    rows = [(i, 9, at, status, text) for i, (status, text) in BODIES.items()]
    spark.createDataFrame(rows + rows[:2], schemas.POLL_RESPONSE).write.parquet(table_path(root, "poll_response"))
    for folder in (root, f"{root}/snapshot"):
        spark.createDataFrame(PEOPLE, schemas.BOTANIST).write.parquet(table_path(folder, "botanist"))
    spark.createDataFrame([(5, 9, "invalid_json", BODIES[5][1]), (8, 9, "missing_key", BODIES[8][1])],
                          "poll_id long, endpoint_id long, reason string, body string").write.parquet(f"{root}/quarantine")
    return root


def test_one_person_is_erased_everywhere_and_readings_stay(spark, store):
    before = {r.poll_id: r.asDict() for r in clean_readings(read_responses(spark, store)).collect()}
    places = {"snapshot_root": f"{store}/snapshot", "quarantine_path": f"{store}/quarantine"}
    assert erase_botanist(spark, store, 77, **places).isEmpty()
    report = erase_botanist(spark, store, 1, **places).collect()
    assert len(report) == len(CHANGED) and {tuple(r) for r in report} == CHANGED
    for folder in (store, f"{store}/snapshot"):
        rows = sorted(map(tuple, read_table(spark, folder, "botanist").collect()))
        assert rows == [(i, None, None, None) for i in (1, 2, 3)] + PEOPLE[3:]
    stored = read_responses(spark, store).collect()
    assert len(stored) == len(BODIES) + 2
    for r in stored:
        old = BODIES[r.poll_id][1]
        if r.poll_id in (1, 2, 6):
            assert r.body == old[:old.index('{"name"' if r.poll_id < 6 else '{"email"')] + "null}"
        else:
            assert r.body == (None if r.poll_id in (4, 5) else old)
    assert {r.poll_id: r.body for r in spark.read.parquet(f"{store}/quarantine").collect()} == {5: None, 8: BODIES[8][1]}
    after = {r.poll_id: r.asDict() for r in clean_readings(read_responses(spark, store)).collect()}
    hidden = {"botanist_name": None, "botanist_email": None, "botanist_phone": None}
    assert after == {i: row | hidden if i < 3 else row for i, row in before.items()} and len(after) == 3
    assert erase_botanist(spark, store, 1, **places).isEmpty()
    assert spark.read.parquet(f"{store}/_erasures/replaced").count() == 4


@pytest.mark.parametrize("text, rest", [
    ('{}', '{}'),
    (' { "a" : [1.50, {"botanist": 1}] , "botanist" : {"x": "}\\""} , "b": 1e999 } ',
     ' { "a" : [1.50, {"botanist": 1}] , "botanist" : null , "b": 1e999 } '),
    ('{"botanist":"a","b\\u006ftanist":{"name":"b"}}', '{"botanist":null,"b\\u006ftanist":null}'),
])
def test_all_other_text_of_an_object_stays(text, rest):
    assert without_botanist(text) == rest
