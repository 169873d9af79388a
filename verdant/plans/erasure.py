"""Erasing one botanist's personal data on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import erasure
from verdant.session import use_utc, work_path
from verdant.sinks.store import recover_table, replace_table, store_lock
from verdant.sources.store import read_responses, read_table, table_path


def erase_botanist(spark: SparkSession, store_root: str, botanist_id: int = 1, landing_root: str | None = None,
                   snapshot_root: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Erase a person from the store, the landed responses, the archived botanists and the quarantine; every reading stays.

    The person is the botanist of that id with all rows that are the same person. Returns ``table_name, id, endpoint_id, erased`` for
    each changed botanist and response (``id`` is then the poll's), copies once. The stored botanists are replaced last: until then
    a run that stopped can be repeated. An unknown id, or a second run, changes nothing.

    Replaced tables stay beside the new ones and still hold the data. ``<store_root>/_erasures/replaced`` lists their folders,
    which the storage clean-up has to delete, as it does with older versions and backups.
    """
    use_utc(spark)
    landing_root = landing_root or store_root
    with store_lock(spark, store_root):
        targets = [table_path(root, name) for root, name in (
            (landing_root, "poll_response"), (snapshot_root, "botanist"), (store_root, "botanist")) if root]
        for path in targets:
            recover_table(spark, path)
        botanist = read_table(spark, store_root, "botanist")
        person = erasure.find_person(botanist, botanist_id)
        rows = erasure.mark_botanists(botanist, person, botanist_id)
        responses = read_responses(spark, landing_root)
        changed = rows.where("erased IS NOT NULL").select(
            F.lit("botanist").alias("table_name"), "id", F.lit(None).cast("long").alias("endpoint_id"), "erased",
        ).distinct().unionByName(erasure.responses_of(responses, person).select(
            F.lit("poll_response").alias("table_name"), F.col("poll_id").alias("id"), "endpoint_id", "erased"))
        report = f"{store_root.rstrip('/')}/_erasures/{work_path(spark, 'report').rsplit('/', 1)[1]}"
        changed.write.parquet(report)
        report = spark.read.schema(changed.schema).parquet(report)
        if report.isEmpty():
            return report

        found = report.where("table_name = 'poll_response'").withColumnRenamed("id", "poll_id")
        new = [(erasure.erase_responses(responses, found), table_path(landing_root, "poll_response"))]
        if quarantine_path:
            rejected = spark.read.parquet(quarantine_path)
            found = erasure.responses_of(rejected, person).checkpoint()
            new.append((erasure.erase_responses(rejected, found), quarantine_path.rstrip("/")))
        if snapshot_root:
            archived = erasure.mark_botanists(read_table(spark, snapshot_root, "botanist"), person, botanist_id)
            new.append((erasure.erase_botanists(archived), table_path(snapshot_root, "botanist")))
        new.append((erasure.erase_botanists(rows), table_path(store_root, "botanist")))
        replaced = [(replace_table(table, path),) for table, path in new]
        spark.createDataFrame(replaced, "folder string").write.mode("append").parquet(
            f"{store_root.rstrip('/')}/_erasures/replaced")
    return report
