"""From landed endpoint responses to clean, typed flat readings.

The landing table holds one row per fetch: ``poll_id, endpoint_id,
fetched_at, status, body``. A body is parsed once into a ``VARIANT`` and
every field is read by path, so the whole cleaning chain runs on built-in
expressions with no UDF.

A response may be landed more than once; its copies are identical rows,
collapsed on ``(poll_id, endpoint_id)``, a key that no single sensor can skew.
Jobs that need the fields of a body collapse first, so each body is parsed once.
Jobs that need only a few flags parse first, so flags cross the network instead
of bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant import schemas
from verdant.functions import (
    coerce_integral,
    coerce_number,
    coerce_timestamp,
    key_present,
    scientific_name_of,
    text_of,
)
from verdant.operators.sequence import global_position, with_forward_fill

REQUIRED_KEYS = ("plant_id", "temperature", "soil_moisture", "recording_taken")

#: The payload fields that a clean reading is made of.
READ_PATHS = (
    *REQUIRED_KEYS, "name", "last_watered", "scientific_name", "images.original_url",
    "origin_location.latitude", "origin_location.longitude", "origin_location.city", "origin_location.country",
    "botanist.name", "botanist.email", "botanist.phone",
)

NOT_FOUND = "404 Not Found"
REQUEST_EXCEPTION = "Request Exception"

# Measure bounds: moisture below 0 is impossible (no upper bound), and
# temperatures outside -10..60 degrees C (ends valid) are sensor faults.
MIN_MOISTURE = 0.0
MIN_TEMPERATURE = -10.0
MAX_TEMPERATURE = 60.0

_V = "_v"
_FIELD = "_field_"
# The fields that are read from a payload, in one pass over its body instead of one search for each. Those that may be
# null but not absent, or have several forms, stay as they were sent. Only a JSON string can be read as binary, so this
# type picks out texts.
PAYLOAD = (
    "struct<plant_id: variant, temperature: variant, soil_moisture: variant, recording_taken: variant, error: variant, "
    "name: binary, last_watered: binary, scientific_name: variant, images: struct<original_url: binary>, "
    "origin_location: struct<latitude: string, longitude: string, city: binary, country: binary>, "
    "botanist: struct<name: binary, email: binary, phone: binary>>"
)
_AS_SENT = (*REQUIRED_KEYS, "error", "scientific_name")
# A body is parsed as the first element of a list.
BODY = "$[0]"
# Follows a body while it is parsed, to tell whether the parser reached its end.
_END = "end of body"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``(poll_id, endpoint_id)``; landed copies are identical."""
    return responses.dropDuplicates(["poll_id", "endpoint_id"])


def distinct_answers(responses: DataFrame) -> DataFrame:
    """Distinct status-200 responses: copies are identical, so the scan can drop all others first."""
    return distinct_responses(responses.where(F.col("status") == 200))


def _node(path: str) -> Column:
    """A field of ``PAYLOAD``: as it was sent, or else its text; null when absent."""
    return F.col(_FIELD + path.replace(".", "_"))


def _number(node: Column) -> Column:
    """A JSON number, or text reading as one; NaN and anything else give null."""
    return coerce_number(_written(node))


def _written(node: Column) -> Column:
    """How a value is written, whatever its type."""
    return F.try_variant_get(node, "$", "string")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the column ``name``, whose ``value`` is worked out once per row however many expressions read it.

    Spark may copy a column's expression into each filter and projection that reads the column, so a body would be
    parsed again for every field. It never copies what ``explode`` gives, here one row for each row.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def select_once(df: DataFrame, *columns: str | Column, beside: tuple[str | Column, ...] = ()) -> DataFrame:
    """``columns`` of ``df``, worked out once per row like those of ``computed_once``, after the plain columns ``beside``.

    For fields of bodies that several later expressions read.
    """
    return df.select(*beside, F.inline(F.array(F.struct(*columns))))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add the parsed body, at the path ``BODY`` of ``_v``, and ``is_object`` (the whole body is one JSON object).

    The JSON parser stops after the first value, so a body followed by anything else would pass. Each body is
    therefore parsed as the first of two list elements, and the second one must be the end mark. Taking the body out of
    the list would build it anew, so it is read where it lies.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f', "{_END}"]')))
    parsed = computed_once(responses, _V, listed)
    complete = F.try_variant_get(F.col(_V), "$[1]", "string").eqNullSafe(_END)
    # Only an object can be read as a struct.
    return computed_once(parsed, "is_object", complete & F.try_variant_get(F.col(_V), BODY, "struct<error: variant>").isNotNull())


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``error`` and ``is_miss`` to parsed responses.

    A payload is a status-200 response whose body is a JSON object. A 200
    with any other body, or no status at all (transport failure), is a
    request exception; every other status is reported as not found. A
    payload that carries an ``error`` key still counts as a miss.
    """
    status = F.col("status")
    error = (
        F.when((status == 200) & F.col("is_object"), F.lit(None).cast("string"))
        .when(status.isNull() | (status == 200), F.lit(REQUEST_EXCEPTION))
        .otherwise(F.lit(NOT_FOUND))
    )
    has_error_key = F.col("is_object") & key_present(F.col(_V), f"{BODY}.error")
    return parsed.withColumn("error", error).withColumn(
        "is_miss", F.col("error").isNotNull() | F.coalesce(has_error_key, F.lit(False))
    )


def response_classify(responses: DataFrame) -> DataFrame:
    """``poll_id, endpoint_id, status, error, is_miss`` per distinct response."""
    flags = classify(parse_bodies(responses)).select("poll_id", "endpoint_id", "status", "error", "is_miss")
    return distinct_responses(flags)


def judge(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The measures of every response and the flags that tell what becomes of it.

    Flags: ``is_payload`` (status 200 with an object body), ``has_keys``
    (a payload with all required keys present, even if null),
    ``is_error_object`` (a payload with an ``error`` key) and ``kept``
    (survives cleaning). Measures outside their bounds are nulled before the
    drop test. The other fields of ``PAYLOAD`` stay beside them.
    """
    read = computed_once(parsed, "_read", F.when(F.col("is_object"), F.try_variant_get(F.col(_V), BODY, PAYLOAD)))
    values = {path: F.col(f"_read.{path}") for path in (*READ_PATHS, "error")}
    nodes = [(value if path in _AS_SENT else value.cast("string")).alias(_FIELD + path.replace(".", "_"))
             for path, value in values.items()]
    fields = read.select(*extra, "poll_id", "endpoint_id", "status", "body", "is_object", *nodes)
    payload = F.coalesce((F.col("status") == 200) & F.col("is_object"), F.lit(False))
    has_keys = payload
    for key in REQUIRED_KEYS:
        has_keys = has_keys & _node(key).isNotNull()
    beside = (
        *[c for c in fields.columns if c != "is_object"], payload.alias("is_payload"), has_keys.alias("has_keys"),
        (payload & _node("error").isNotNull()).alias("is_error_object"),
    )
    measured = select_once(fields, _number(_node("soil_moisture")).alias("soil_moisture"),
                           _number(_node("temperature")).alias("soil_temperature"), beside=beside)
    moisture, temperature = F.col("soil_moisture"), F.col("soil_temperature")
    return measured.withColumns({
        "soil_moisture": F.when(moisture >= MIN_MOISTURE, moisture),
        "soil_temperature": F.when(temperature.between(MIN_TEMPERATURE, MAX_TEMPERATURE), temperature),
    }).withColumn("kept", F.col("has_keys") & moisture.isNotNull() & temperature.isNotNull())


def _with_fields(judged: DataFrame) -> DataFrame:
    """Add the fields that ``judge`` left unread.

    Optional fields that are absent, or whose parent is not an object, are null. They are read in groups, as
    Java runs the code for all of them at once many times slower (it compiles no method of that length).
    """
    groups = (
        {
            "reading_taken": text_of(_node("recording_taken")),
            "plant_id": _written(_node("plant_id")),
            "scientific_name": scientific_name_of(_node("scientific_name"), "$"),
        },
        {
            "reading_taken": coerce_timestamp(F.col("reading_taken")),
            "last_watered": coerce_timestamp(_node("last_watered")),
            "plant_id": coerce_integral(F.col("plant_id")),
        },
        {
            "latitude": coerce_number(_node("origin_location.latitude")),
            "longitude": coerce_number(_node("origin_location.longitude")),
        },
    )
    for group in groups:
        beside = tuple(c for c in judged.columns if c not in group)
        judged = select_once(judged, *[value.alias(name) for name, value in group.items()], beside=beside)
    texts = {
        "english_name": "name", "photo_link": "images.original_url", "city_name": "origin_location.city",
        "country_name": "origin_location.country", **{f"botanist_{key}": f"botanist.{key}" for key in ("name", "email", "phone")},
    }
    judged = judged.withColumns({name: _node(path) for name, path in texts.items()})
    return judged.drop(*[c for c in judged.columns if c.startswith(_FIELD)])


def flatten(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 15 reading columns plus the flags of ``judge``, for every response."""
    return _with_fields(judge(parsed, extra))


CLEAN_COLUMNS = tuple(schemas.CLEAN_READING.fieldNames())


def clean_rows(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean readings of every given row (copies collapsed by the caller),
    carrying the ``extra`` columns of ``responses`` along."""
    return _with_fields(judge(parse_bodies(responses), extra).where("kept")).select(*extra, *CLEAN_COLUMNS)


def clean_readings(responses: DataFrame) -> DataFrame:
    """Valid, typed flat readings keyed by ``(poll_id, endpoint_id)``.

    An empty or all-bad landing batch gives an empty result of the same
    schema, never an error.
    """
    return clean_rows(distinct_answers(responses))


FUNNEL_COLUMNS = ("responses", "payloads", "skipped", "cleaned", "dropped", "kept")


def funnel_aggregates() -> list[Column]:
    """The cleaning-funnel counts as aggregate expressions over ``judge``."""
    payload, keys, kept = F.col("is_payload"), F.col("has_keys"), F.col("kept")
    return [
        F.count(F.lit(1)).alias("responses"),
        F.count_if(payload).alias("payloads"),
        F.count_if(payload & ~keys).alias("skipped"),
        F.count_if(keys).alias("cleaned"),
        F.count_if(keys & ~kept).alias("dropped"),
        F.count_if(kept).alias("kept"),
    ]


def cleaning_counts(responses: DataFrame) -> DataFrame:
    """Per poll: responses, payloads, skipped, cleaned, dropped and kept.

    One aggregate over the flags of ``judge``, so the funnel and
    ``clean_readings`` can never disagree.
    """
    flags = judge(parse_bodies(responses)).select("poll_id", "endpoint_id", "is_payload", "has_keys", "kept")
    return distinct_responses(flags).groupBy("poll_id").agg(*funnel_aggregates())


def funnel_totals(counts: DataFrame) -> DataFrame:
    """The cleaning funnel summed over all polls (one row)."""
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FUNNEL_COLUMNS])


def _rejection() -> Column:
    """Why a status-200 response gives no clean reading: the first reason, null for one that is kept."""
    return F.when(~F.col("kept"), (
        F.when(~F.col("is_payload"), F.lit("invalid_json"))
        .when(F.col("is_error_object"), F.lit("error_object"))
        .when(~F.col("has_keys"), F.lit("missing_key"))
        .when(F.col("soil_moisture").isNull(), F.lit("bad_moisture"))
        .when(F.col("soil_temperature").isNull(), F.lit("bad_temperature"))
    ))


REJECTED_COLUMNS = ("poll_id", "endpoint_id", "reason", "body")


def rejected_payloads(responses: DataFrame) -> DataFrame:
    """Status-200 responses that yield no clean reading, with the first reason.

    Reasons, in order: ``invalid_json``, ``error_object``, ``missing_key``,
    ``bad_moisture`` and ``bad_temperature``. The raw body is kept for
    inspection.
    """
    flat = judge(parse_bodies(distinct_answers(responses)))
    return flat.where(~F.col("kept")).select("poll_id", "endpoint_id", _rejection().alias("reason"), "body")


def judged_answers(responses: DataFrame) -> DataFrame:
    """``clean_readings`` and ``rejected_payloads`` in one table, so that a job which needs both parses each body once.

    ``reason`` is null for clean readings, and ``body`` is there for the others only.
    """
    judged = judge(parse_bodies(distinct_answers(responses))).withColumn("reason", _rejection())
    flat = _with_fields(judged.withColumn("body", F.when(~F.col("kept"), F.col("body"))))
    return flat.select(*CLEAN_COLUMNS, "reason", "body")


def sensor_id_mismatch(responses: DataFrame) -> DataFrame:
    """Payloads whose own integral ``plant_id`` differs from the endpoint id."""
    parsed = parse_bodies(distinct_answers(responses)).where("is_object")
    payload_id = coerce_integral(F.try_variant_get(F.col(_V), f"{BODY}.plant_id", "string"))
    return (
        parsed.select("poll_id", "endpoint_id", payload_id.alias("payload_plant_id"))
        .where(F.col("payload_plant_id").isNotNull() & (F.col("payload_plant_id") != F.col("endpoint_id")))
    )


def endpoint_availability(responses: DataFrame) -> DataFrame:
    """Per endpoint: polls, successes, not-found, failures, rate, last success."""
    classified = distinct_responses(classify(parse_bodies(responses)).select(
        "poll_id", "endpoint_id", "fetched_at", "error", "is_miss"))
    success = ~F.col("is_miss")
    return (
        classified.groupBy("endpoint_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(success).alias("successes"),
            F.count_if(F.col("error") == NOT_FOUND).alias("not_found"),
            F.count_if(F.col("error") == REQUEST_EXCEPTION).alias("failures"),
            F.max(F.when(success, F.col("fetched_at"))).alias("last_success_at"),
        )
        .withColumn("success_rate", F.col("successes") / F.col("polls"))
        .select("endpoint_id", "polls", "successes", "not_found", "failures", "success_rate", "last_success_at")
    )


def miss_run_cutoff(classified: DataFrame, n: int = 5) -> DataFrame:
    """Successes of each poll before its first run of ``n`` consecutive misses.

    A sweep polls endpoints in ascending id order and stops once ``n`` misses
    in a row have been seen; a success resets the run. ``stop_endpoint_id``
    is where the run reached ``n`` (null if it never did).

    A poll may hold a large share of all responses, so no per-poll window
    is used: every response gets its global position in (poll, endpoint)
    order, the position of the last success at or before it is carried
    forward within its poll by the range-partitioned scan, and a miss's run
    length is the distance to that success (or to the poll's start).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = classified.select("poll_id", "endpoint_id", "is_miss")
    ranked = global_position(rows, [F.col("poll_id").asc(), F.col("endpoint_id").asc()], name="_rank")
    filled = with_forward_fill(
        ranked.withColumn("_success_rank", F.when(~F.col("is_miss"), F.col("_rank"))),
        "poll_id", ["endpoint_id"], ["_success_rank"],
    )
    starts = ranked.groupBy("poll_id").agg((F.min("_rank") - 1).alias("_start"))
    run = F.col("_rank") - F.coalesce(F.col("last__success_rank"), F.col("_start"))
    hits = filled.join(starts, "poll_id").where(F.col("is_miss") & (run >= n))
    stops = hits.groupBy("poll_id").agg(F.min("endpoint_id").alias("stop_endpoint_id"))
    successes = ranked.where(~F.col("is_miss")).select("poll_id", "endpoint_id")
    return (
        successes.join(stops, "poll_id", "left")
        .where(F.col("stop_endpoint_id").isNull() | (F.col("endpoint_id") < F.col("stop_endpoint_id")))
        .select("poll_id", "endpoint_id", "stop_endpoint_id")
    )
