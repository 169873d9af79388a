"""What sensor payloads look like over time: every field they held, and its type."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.landing import READ_PATHS, distinct_answers, parse_bodies

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def field_types(payload: dict) -> set[tuple[str, str]]:
    """Path and type of every field of a JSON object and of the objects within it, but not of those in lists."""
    found = set()
    unread = [("", payload)]
    while unread:
        parent, fields = unread.pop()
        for key, value in fields.items():
            found.add((parent + key, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                unread.append((f"{parent}{key}.", value))
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of payloads, one row for each path and type in it."""
    for batch in batches:
        seen: dict[tuple[str, str], list[int | None]] = {}
        for body, at in zip(batch.column("body").to_pylist(), batch.column("at").to_pylist()):
            for field in field_types(json.loads(body, parse_int=float)):
                seen.setdefault(field, []).append(at)
        rows = []
        for (path, kind), times in seen.items():
            known = [t for t in times if t is not None]
            # Half of a surrogate pair, which JSON can escape, is no text of its own.
            rows.append((path.encode("utf-8", "replace").decode(), kind, len(times), min(known, default=None),
                         max(known, default=None)))
        types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*rows) if rows else [()] * len(types)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["path", "type", "n", "first", "last"])


def payload_drift(responses: DataFrame) -> DataFrame:
    """``path, type, payloads, first_seen, last_seen, used`` for each field and type that payloads ever held.

    ``path`` joins the keys from the top of the body with dots. ``used`` tells whether ``clean_readings`` reads the field or one within
    it, so a used field that vanishes or changes its type needs attention. Each task counts its payloads before anything is shuffled.
    """
    payloads = parse_bodies(distinct_answers(responses)).where("is_object")
    counted = payloads.select("body", F.unix_micros("fetched_at").alias("at")).mapInArrow(
        _count_fields, "path string, type string, n bigint, first bigint, last bigint")
    read = {".".join(path.split(".")[:n + 1]) for path in READ_PATHS for n in range(path.count(".") + 1)}
    return counted.groupBy("path", "type").agg(
        F.sum("n").alias("payloads"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
        F.first(F.col("path").isin(*sorted(read))).alias("used"),
    )
