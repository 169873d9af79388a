"""Finding rows of the hot store that were stored several times.

Parents are merged first, so that children which differ only in which copy
of a parent they refer to become equal as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant import schemas
from verdant.operators.graph import botanist_identity_groups

#: Text that identifies its target exactly; other text ignores case and surrounding spaces.
EXACT_TEXT = ("photo_link",)


def repoint(rows: DataFrame, name: str, replaced: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with each foreign key to a removed parent replaced by the kept one's id.

    ``replaced`` has ``removed_id, kept_id`` by table name. Null keys, and keys without a parent, stay.
    """
    for child, key, parent in schemas.FOREIGN_KEYS:
        if child == name:
            ids = replaced[parent].select(F.col("removed_id").alias(key), F.col("kept_id").alias("_kept"))
            rows = rows.join(ids, key, "left").withColumn(key, F.coalesce("_kept", key)).drop("_kept")
    return rows.select(*schemas.SCHEMAS[name].fieldNames())


def same_rows(rows: DataFrame, name: str) -> DataFrame:
    """``removed_id, kept_id`` of rows equal to one with a smaller id in all columns but ``id``; nulls are equal.

    Botanists are the same when they are one person. Only groups of two or more are joined back to the rows.
    """
    if name == "botanist":
        found = botanist_identity_groups(rows).select(F.col("id").alias("removed_id"), F.col("group_id").alias("kept_id"))
        return found.where("removed_id <> kept_id")
    columns = schemas.NATURAL_COLUMNS[name]
    keys = [
        (F.lower(F.trim(c)) if isinstance(schemas.SCHEMAS[name][c].dataType, T.StringType) and c not in EXACT_TEXT
         else F.col(c)).alias(c) for c in columns]
    keyed = rows.select("id", F.struct(*keys).alias("key"))
    groups = keyed.groupBy("key").agg(F.min("id").alias("kept_id"), F.max("id").alias("last")).where("kept_id < last")
    return keyed.join(groups, "key").where("id <> kept_id").select(F.col("id").alias("removed_id"), "kept_id")
