"""Jobs that find one real thing stored as several rows.

- ``origin_clusters``: origins lying within ``km`` of each other, chained,
  which a name-based match would split or merge wrongly.
- ``botanist_identity_groups``: botanist rows that are one person stored
  with varying spelling, email case or phone format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import graph
from verdant.session import use_utc
from verdant.sources.store import read_table


def origin_clusters(spark: SparkSession, root: str, km: float = 1.0) -> DataFrame:
    """Clusters of two or more stored origins chained within ``km`` kilometres."""
    use_utc(spark)
    return graph.origin_clusters(read_table(spark, root, "origin"), km)


def botanist_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group id and size for every stored botanist row."""
    use_utc(spark)
    return graph.botanist_identity_groups(read_table(spark, root, "botanist"))
