"""Cleaning the hot store of rows that were stored several times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.operators.merge import repoint, same_rows
from verdant.session import use_utc, work_path
from verdant.sinks.store import recover_table, remember_last_id, replace_table, store_lock
from verdant.sources.store import read_table, table_path

#: Parents before children.
MERGE_ORDER = ("country", "city", "origin", "botanist", "plant", "reading", "photo")


def merge_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Merge equal rows of all seven tables into the one with the smallest id, and repoint what refers to the others.

    Returns the merge log (``table_name, removed_id, kept_id``), which is also kept under ``<store_root>/_merges``.
    It is complete before any table changes. Children are replaced before their parents, so a run that stops
    midway leaves no key without its parent, and running it again finishes the work. Removed ids are not given out again.
    """
    use_utc(spark)
    log = f"{store_root.rstrip('/')}/_merges/{work_path(spark, 'merge').rsplit('/', 1)[1]}"
    with store_lock(spark, store_root):
        replaced: dict[str, DataFrame] = {}
        for name in MERGE_ORDER:
            recover_table(spark, table_path(store_root, name))
            rows = repoint(read_table(spark, store_root, name), name, replaced)
            same_rows(rows, name).write.parquet(f"{log}/table_name={name}")
            replaced[name] = spark.read.schema("removed_id bigint, kept_id bigint").parquet(f"{log}/table_name={name}")
        for name in reversed(MERGE_ORDER):
            if replaced[name].isEmpty() and not any(
                    child == name and not replaced[parent].isEmpty() for child, _, parent in schemas.FOREIGN_KEYS):
                continue
            stored = read_table(spark, store_root, name)
            remember_last_id(stored, store_root, name)
            kept = stored.join(replaced[name], F.col("id") == F.col("removed_id"), "left_anti")
            replace_table(repoint(kept, name, replaced), table_path(store_root, name))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), "removed_id", "kept_id") for name, rows in replaced.items()])
