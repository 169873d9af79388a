"""Made-up seed rows: parents found by name, guesses refused."""

from __future__ import annotations

from pyspark.sql import functions as F

from verdant import schemas
from verdant.plans.seed import load_seed
from verdant.session import use_utc, work_path
from verdant.sources.store import read_store

NAN = float("nan")


def test_seed_rows_find_their_parents_by_value(spark):
    use_utc(spark)
    seed = {
        "country": ([(7, "Chile"), (3, "Peru"), (9, "Peru"), (11, None)], "id long, country_name string"),
        "city": ([(1, "Lima", "Peru"), (2, "Arica", "Chile"), (3, "Talca", "chile"), (4, "Nowhere", None)],
                 "id long, city_name string, country_name string"),
        "origin": ([(1, 1.0, 5.5, "Arica"), (2, 2.0, NAN, "Lima"), (3, 3.0, 5.5, "Talca")],
                   "id long, latitude double, longitude double, city_name string"),
        "botanist": ([(5, "Ada", None, None)], "id long, botanist_name string, botanist_email string, botanist_phone string"),
        "plant": ([(1, "fern", None, 5.5), (2, "moss", None, NAN), (3, "cactus", None, None)],
                  "id long, english_name string, scientific_name string, longitude double"),
        "reading": ([(30, None, None, 1.0, 2.0, "moss", "Ada"), (20, None, None, 1.0, 2.0, "fern", "Ada "), (10, None, None, 1.0, 2.0, None, "Ada")],
                    "id long, reading_taken timestamp_ntz, last_watered timestamp_ntz, soil_moisture double, soil_temperature double, "
                    "english_name string, botanist_name string"),
        "photo": ([], "id long, photo_link string, english_name string"),
    }
    root = work_path(spark, "test-seed")
    report = load_seed(spark, {n: spark.createDataFrame(rows, schema) for n, (rows, schema) in seed.items()}, root)
    got = {(r.table_name, r.seed_id): (r.new_id, r.parent_id, r.botanist_id) for r in report.collect()}
    assert got == {
        ("country", 3): (1, None, None), ("country", 7): (2, None, None), ("country", 9): (3, None, None), ("country", 11): (4, None, None),
        ("city", 1): (None, None, None),  # Two countries are called Peru.
        ("city", 2): (1, 2, None), ("city", 3): (2, None, None), ("city", 4): (3, None, None),
        ("origin", 1): (1, 1, None), ("origin", 2): (2, None, None), ("origin", 3): (3, 2, None),  # Lima was rejected.
        ("botanist", 5): (1, None, None),
        ("plant", 1): (None, None, None),  # Two origins lie at 5.5.
        ("plant", 2): (1, None, None), ("plant", 3): (2, None, None),
        ("reading", 10): (1, None, 1), ("reading", 20): (2, None, None), ("reading", 30): (3, 1, 1),
    }
    store = read_store(spark, root)
    assert {n: store[n].count() for n in schemas.STORE_TABLES} == {
        "country": 4, "city": 3, "origin": 3, "botanist": 1, "plant": 2, "reading": 3, "photo": 0}
    for child, key, parent in schemas.FOREIGN_KEYS:
        known = store[parent].select(F.col("id").alias(key))
        assert store[child].where(F.col(key).isNotNull()).join(known, key, "left_anti").isEmpty()
