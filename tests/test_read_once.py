"""Bodies are costly to parse and incoming rows to compute: each is worked out once, however many steps read it."""

from __future__ import annotations

from pyspark.sql import functions as F

from verdant import schemas
from verdant.operators import landing as G


def parses(df) -> int:
    """How often the optimised plan of ``df`` parses a body."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("end of body")


def counted(spark, rows: list[tuple]):
    """Botanist names as they arrive, and a counter of the rows computed."""
    seen = spark.sparkContext.accumulator(0)

    def look(_):
        seen.add(1)
        return True

    arrived = spark.createDataFrame(rows, "poll_id bigint, endpoint_id bigint, botanist_name string")
    return arrived.where(F.udf(look, "boolean").asNondeterministic()("botanist_name")), seen


def test_each_body_is_parsed_once(spark):
    responses = spark.createDataFrame([], schemas.POLL_RESPONSE)
    for read in (G.clean_readings, G.rejected_payloads, G.cleaning_counts, G.response_classify, G.endpoint_availability):
        # The text that marks a body's end stands once in the parsing and once in the check of it.
        assert parses(read(responses)) == 2, read.__name__


def test_the_fields_of_a_body_are_found_in_one_pass(spark):
    plan = G.clean_readings(spark.createDataFrame([], schemas.POLL_RESPONSE))._jdf.queryExecution().optimizedPlan().toString()
    # The check of the body's end, whether it is an object, and all its fields at once. The body itself is not copied.
    assert plan.count("variant_get(_v#") == 3


def test_selected_fields_are_computed_once_for_later_expressions(spark):
    rows = spark.range(3).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    used = G.select_once(rows, "digest").where("digest LIKE '%a%'").select(F.reverse("digest"), F.length("digest"))
    assert used._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1
    assert used.count() == 3
