"""Declared schemas of the store, archive and landing tables.

Every reader applies these schemas instead of inferring them, so a missing
file column surfaces as nulls of the right type and never as a schema drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNTRY = _struct(("id", LONG), ("country_name", STRING))
CITY = _struct(("id", LONG), ("city_name", STRING), ("country_id", LONG))
ORIGIN = _struct(("id", LONG), ("latitude", DOUBLE), ("longitude", DOUBLE), ("city_id", LONG))
BOTANIST = _struct(
    ("id", LONG), ("botanist_name", STRING), ("botanist_email", STRING), ("botanist_phone", STRING)
)
PLANT = _struct(("id", LONG), ("english_name", STRING), ("scientific_name", STRING), ("origin_id", LONG))
READING = _struct(
    ("id", LONG),
    ("reading_taken", NTZ),
    ("last_watered", NTZ),
    ("soil_moisture", DOUBLE),
    ("soil_temperature", DOUBLE),
    ("plant_id", LONG),
    ("botanist_id", LONG),
)
PHOTO = _struct(("id", LONG), ("plant_id", LONG), ("photo_link", STRING))

PARTITION_COLUMNS = ("year", "month", "day")
ARCHIVED_READING = T.StructType(
    READING.fields + [T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS]
)

SUMMARY = _struct(
    ("plant_id", LONG),
    ("mean_soil_moisture", DOUBLE),
    ("mean_soil_temperature", DOUBLE),
    ("date", NTZ),
    ("watering_count", LONG),
    ("most_recent", NTZ),
)
ARCHIVED_SUMMARY = T.StructType(
    SUMMARY.fields + [T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS]
)

POLL_RESPONSE = _struct(
    ("poll_id", LONG),
    ("endpoint_id", LONG),
    ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()),
    ("body", STRING),
)

# The seven hot-store tables, parents before children: the order in which a
# load must write them so that every foreign key already has its parent.
STORE_TABLES = ("country", "city", "origin", "botanist", "plant", "reading", "photo")
DIMENSIONS = ("country", "city", "origin", "botanist", "plant", "photo")

SCHEMAS: dict[str, T.StructType] = {
    "country": COUNTRY,
    "city": CITY,
    "origin": ORIGIN,
    "botanist": BOTANIST,
    "plant": PLANT,
    "reading": READING,
    "photo": PHOTO,
    "archived_reading": ARCHIVED_READING,
    "summary": ARCHIVED_SUMMARY,
    "poll_response": POLL_RESPONSE,
}

# Natural columns of each store table: the values that make a row what it
# is, apart from its surrogate id.
NATURAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "country": ("country_name",),
    "city": ("city_name", "country_id"),
    "origin": ("latitude", "longitude", "city_id"),
    "botanist": ("botanist_name", "botanist_email", "botanist_phone"),
    "plant": ("english_name", "scientific_name", "origin_id"),
    "reading": (
        "reading_taken",
        "last_watered",
        "soil_moisture",
        "soil_temperature",
        "plant_id",
        "botanist_id",
    ),
    "photo": ("plant_id", "photo_link"),
}

# Foreign keys as (child table, child column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("city", "country_id", "country"),
    ("origin", "city_id", "city"),
    ("plant", "origin_id", "origin"),
    ("reading", "plant_id", "plant"),
    ("reading", "botanist_id", "botanist"),
    ("photo", "plant_id", "plant"),
)

READING_VALUE_COLUMNS = NATURAL_COLUMNS["reading"]

# The 17 columns of a clean flat reading, keyed by its landing response.
CLEAN_READING = _struct(
    ("poll_id", LONG),
    ("endpoint_id", LONG),
    ("plant_id", LONG),
    ("english_name", STRING),
    ("soil_temperature", DOUBLE),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("city_name", STRING),
    ("country_name", STRING),
    ("botanist_name", STRING),
    ("botanist_email", STRING),
    ("botanist_phone", STRING),
    ("last_watered", NTZ),
    ("soil_moisture", DOUBLE),
    ("reading_taken", NTZ),
    ("photo_link", STRING),
    ("scientific_name", STRING),
)
