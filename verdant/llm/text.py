"""Column and text helpers shared by the training-data operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: space and the ASCII controls 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


#: Rows handed to Python at once; documents are much longer than the rows that the default is made for.
BATCH_ROWS = 1000


def use_text_batches(spark: SparkSession) -> SparkSession:
    """Keep the texts that a Python worker holds at once to a few megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def whole_text(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(column: Column) -> Column:
    """A-Z lower-cased; every other character stays."""
    return F.translate(column, UPPER, UPPER.lower())


def rows_apart(df: DataFrame, *replaced: str) -> DataFrame:
    """All of ``df`` in one struct column ``row``, so that working columns beside it
    cannot clash with the caller's names; columns called ``replaced`` are left out."""
    kept = [c for c in df.columns if c not in replaced]
    return df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))


def bucket_of(value: Column, bounds: Sequence[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``, found in two short steps.

    The bounds are cut into about sqrt(n) runs: the first step finds the run,
    the second the place in it, so a row costs 2 sqrt(n) comparisons.
    """
    if not bounds:
        return F.lit(0)
    width = math.isqrt(len(bounds)) + 1
    runs = [list(bounds[i:i + width]) for i in range(0, len(bounds), width)]
    nested = F.from_json(F.lit(str(runs)), "array<array<bigint>>")
    return place_in(value, nested, width)


def place_in(value: Column, runs: Column, width: int) -> Column:
    """``bucket_of`` over runs held in a column, all but the last of length ``width``."""
    run = F.least(F.size(F.filter(runs, lambda run: F.element_at(run, -1) < value)), F.size(runs) - 1)
    return run * width + F.size(F.filter(F.get(runs, run), lambda bound: bound < value))
