"""Filling a new store from seed rows, which name their parents instead of giving ids.

People write seed rows by hand: a city names its country, a plant gives the longitude of its origin. The ids are
worked out here, parents before children, so the loaded store has no key without its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.operators.sequence import global_position
from verdant.session import use_utc
from verdant.sinks.store import append_table, create_empty_store
from verdant.sources.store import read_table

#: How a seed row names its parents: (key column of the stored row, parent table, column of the parent).
NAMED_PARENTS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "country": (),
    "city": (("country_id", "country", "country_name"),),
    "origin": (("city_id", "city", "city_name"),),
    "botanist": (),
    "plant": (("origin_id", "origin", "longitude"),),
    "reading": (("plant_id", "plant", "english_name"), ("botanist_id", "botanist", "botanist_name")),
    "photo": (("plant_id", "plant", "english_name"),),
}


def _usable(rows: DataFrame, column: str) -> Column:
    known = F.col(column).isNotNull()
    return known & ~F.isnan(column) if rows.schema[column].dataType.typeName() == "double" else known


def find_parents(rows: DataFrame, name: str, stored: dict[str, DataFrame]) -> DataFrame:
    """Seed ``rows`` of table ``name`` with their keys and ``_rejected``.

    A value is looked up as it stands; case and spaces matter. Without a match, and for null and NaN, the key is null.
    A row is rejected when several stored parents have one of its values, as any choice would be a guess.
    """
    rejected = F.lit(False)
    for key, parent, column in NAMED_PARENTS[name]:
        found = stored[parent].where(_usable(stored[parent], column)).groupBy(F.col(column).alias(f"_{key}_value")).agg(
            F.min("id").alias(key), (F.count(F.lit(1)) > 1).alias(f"_{key}_many"))
        rows = rows.join(found, F.col(column) == F.col(f"_{key}_value"), "left")
        rejected = rejected | F.coalesce(f"_{key}_many", F.lit(False))
    return rows.withColumn("_rejected", rejected)


def load_seed(spark: SparkSession, seed: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Create the seven tables under ``store_root`` and fill them with the rows of ``seed``.

    ``seed`` holds a table for each name: ``id`` (any numbers, which only give the order), the table's own columns, and in place
    of each key the column of the parent that ``NAMED_PARENTS`` lists. Loaded rows get ids from 1 in each table.

    Returns one row per seed row: ``table_name, seed_id, new_id, parent_id, botanist_id``, all but the first two null if
    it was rejected. Children of a rejected row find no parent in it.
    """
    use_utc(spark)
    create_empty_store(spark, store_root)
    stored, report = {}, []
    for name in schemas.STORE_TABLES:
        keys = [key for key, _, _ in NAMED_PARENTS[name]]
        # Rejected rows sort last, so the position of a loaded row is its new id.
        placed = global_position(find_parents(seed[name], name, stored), [F.col("_rejected").asc(), F.col("id").asc()], "_position")
        loaded = placed.where(~F.col("_rejected"))
        append_table(loaded.select(F.col("_position").alias("id"), *schemas.NATURAL_COLUMNS[name]), store_root, name)
        stored[name] = read_table(spark, store_root, name)

        def shown(column: str | None) -> Column:
            return F.when(~F.col("_rejected"), F.col(column) if column else F.lit(None)).cast("long")

        report.append(placed.select(
            F.lit(name).alias("table_name"), F.col("id").alias("seed_id"), shown("_position").alias("new_id"),
            shown(keys[0] if keys else None).alias("parent_id"),
            shown("botanist_id" if "botanist_id" in keys else None).alias("botanist_id")))
    return reduce(DataFrame.unionByName, report)
