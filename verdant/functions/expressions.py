"""Scalar column expressions: JSON paths, coercions and small formats.

Everything here builds a ``Column`` from built-in Spark SQL functions so it
stays inside whole-stage code generation. Payloads are parsed once to a
``VARIANT`` and read by path, which distinguishes an absent key from a
JSON ``null`` and tolerates shapes that vary from sensor to sensor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, joined by 'T' or a space, optional seconds and fraction, and an
# optional 'Z' or numeric offset. Anything else is not a reading time: Spark's
# own parser would also accept words such as 'yesterday' or a bare date.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# A decimal number with an optional exponent, or infinity. Spark's cast would also
# accept type suffixes and hexadecimal floats, as in '7f' or '0x1p3'.
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))\s*$"


def _path(path: str) -> str:
    return "$." + path if not path.startswith("$") else path


def key_present(v: Column, path: str) -> Column:
    """True when the key exists in the object, even if its value is null."""
    return F.try_variant_get(v, _path(path), "variant").isNotNull()


def json_text(v: Column, path: str) -> Column:
    """A string value at ``path``; null when absent, null, or not a string."""
    # Of all JSON values, only a string can be read as binary.
    return F.try_variant_get(v, _path(path), "binary").cast("string")


def text_of(node: Column) -> Column:
    """The text of a JSON string; null for any other value."""
    return json_text(node, "$")


def coerce_number(c: Column) -> Column:
    """Text that spells a number, or infinity, to double; anything else, and NaN, is null."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def coerce_integral(c: Column) -> Column:
    """Text to a 64-bit integer when it denotes a whole, finite number."""
    exact = c.try_cast("long")
    d = coerce_number(c)
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18))
    return F.coalesce(exact, F.when(whole, d.cast("long")))


def coerce_timestamp(c: Column) -> Column:
    """ISO-8601 text to a zoneless UTC time, null when it is anything else.

    Each value is parsed on its own (no format is inferred from the first
    row). An offset is applied and the instant is stored as UTC wall time;
    a value with no zone is taken as UTC. Requires a UTC session.
    """
    # Spark reads an offset only after seconds.
    full = F.regexp_replace(c, r"^(.{16})(?=Z|[+-]|$)", "$1:00")
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(full)).cast("timestamp_ntz")


def scientific_name_of(v: Column, path: str = "scientific_name") -> Column:
    """First element of a non-empty list with ' turned into ", or a bare string.

    A bare string is kept unchanged; an empty list or any other shape is null.
    """
    path = _path(path)
    # A list has no text, and only a list has a first element.
    return F.coalesce(json_text(v, path), F.replace(json_text(v, path + "[0]"), F.lit("'"), F.lit('"')))


def calendar_date(ts: Column) -> Column:
    """The calendar date of a zoneless UTC time."""
    return F.to_date(ts)


def date_parts(ts: Column) -> list[Column]:
    """Unpadded integer year, month and day, as archive partition values."""
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
    ]


def second_floor(ts: Column) -> Column:
    """Drop fractional seconds (truncate), keeping a zoneless time."""
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def plant_label(plant_id: Column, english_name: Column) -> Column:
    """``<id>-<name>``; null when the name is null (``concat`` propagates it)."""
    return F.concat(plant_id.cast("string"), F.lit("-"), english_name)


def label_to_id(label: Column) -> Column:
    """The integer before the first hyphen of a plant label."""
    return F.substring_index(label, "-", 1).try_cast("long")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or ISO text.

    Built from text so that neither the Python process's nor the session's
    time zone can shift it.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
