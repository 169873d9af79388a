"""Daily summaries kept right by the readings that arrive, without computing whole days again.

A summary is made of parts that can be added and taken back: counts and exact sums per plant, day and reported watering. Each batch
of readings writes one set of signed parts: what its readings add, less what the replaced ones had added. A day's
summary is the sum of its parts. They are kept by day, so a batch reads and rewrites only the days it touches, and of these the parts, not the
readings. Only where a replaced reading may have been the first of its day, the day's readings of that plant are looked at.

A batch is a pair of folders written once under its name. One that failed midway is written again; one that was finished only has its days'
summaries renewed, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant import schemas
from verdant.functions import date_parts
from verdant.operators.summary import SUMMARY_COLUMNS, distinct_readings
from verdant.plans.archive import in_days
from verdant.session import use_utc, work_path
from verdant.sinks.store import overwrite_partitions, path_exists, store_lock
from verdant.sources.store import read_archive, read_table

DAY = list(schemas.PARTITION_COLUMNS)
GROUP = ["plant_id", *DAY]
VALUES = list(schemas.READING_VALUE_COLUMNS)
MEASURES = ("soil_moisture", "soil_temperature")
FIRST = "struct<id:bigint,taken:timestamp_ntz>"
#: Sums are decimals, as adding and taking back a double would leave a trace. Values beyond their range are counted apart.
SUM = "decimal(38,10)"
LARGEST = 1e15
BASE = "0-archive"

_MEASURED = ", ".join(f"{m}_n bigint, {m}_sum {SUM}, {m}_huge bigint" for m in MEASURES)
PARTS = f"plant_id bigint, last_watered timestamp_ntz, readings bigint, {_MEASURED}, first {FIRST}, replaced boolean"
DAYS = "year int, month int, day int"
SUMMARY = f"plant_id bigint, mean_soil_moisture double, mean_soil_temperature double, date timestamp_ntz, watering_count bigint, " \
          f"most_recent timestamp_ntz, readings bigint, {DAYS}"


def _dated(readings: DataFrame) -> DataFrame:
    """Readings that belong to a plant and day, with that day."""
    return readings.where("plant_id IS NOT NULL AND reading_taken IS NOT NULL").select("id", *VALUES, *date_parts(F.col("reading_taken")))


def parts_of(readings: DataFrame, sign: int = 1) -> DataFrame:
    """What ``readings`` add to the summaries of their plants and days (or take from them, with ``sign`` -1)."""
    found = [(sign * F.count(F.lit(1))).alias("readings")]
    for m in MEASURES:
        huge = F.abs(m) > LARGEST
        found += [(sign * F.count(m)).alias(f"{m}_n"),
                  (sign * F.sum(F.when(~huge, F.col(m)).cast(SUM))).cast(SUM).alias(f"{m}_sum"), (sign * F.count_if(huge)).alias(f"{m}_huge")]
    first = F.min(F.struct("id", F.col("reading_taken").alias("taken"))) if sign > 0 else F.lit(None).cast(FIRST)
    return _dated(readings).groupBy(*GROUP, "last_watered").agg(*found, first.alias("first")).withColumn("replaced", F.lit(sign < 0))


def _mean(measure: str) -> Column:
    """Mean of the non-null values; one beyond the range of the sums makes it infinite."""
    n, total, huge = (F.sum(f"{measure}_{part}") for part in ("n", "sum", "huge"))
    return F.when(huge > 0, F.lit(float("inf"))).when(n > 0, F.coalesce(total, F.lit(0)).cast("double") / n)


class SummaryStore:
    """Daily summaries under ``root``, of the readings in ``archived`` and of all batches applied since."""

    def __init__(self, spark: SparkSession, root: str, archived: DataFrame):
        self.spark, self.root, self.archived = use_utc(spark), root.rstrip("/"), archived

    def _write(self, kind: str, batch: str, rows: DataFrame, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{kind}/batch={batch}")

    def _finished(self, kind: str, batch: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{kind}/batch={batch}/_SUCCESS")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(f"{PARTS}, {DAYS}, batch string").parquet(f"{self.root}/parts")

    def _arrived(self, but: str = "") -> DataFrame:
        """The latest values of every reading that arrived (empty before the first), leaving out batch ``but``."""
        schema = f"{schemas.READING.simpleString()[7:-1]}, number bigint, batch string".replace(":", " ")
        if not path_exists(self.spark, f"{self.root}/readings"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/readings").where(F.col("batch") != but)
        return rows.groupBy("id").agg(F.max_by(F.struct(*VALUES, "number"), "number").alias("row")).select("id", "row.*")

    def start(self) -> None:
        """Write the summaries of the archive, unless that was done before."""
        with store_lock(self.spark, self.root):
            if not self._finished("parts", BASE):
                self._write("parts", BASE, parts_of(distinct_readings(self.archived)), *DAY)
                self._renew(self._parts())

    def apply(self, readings: DataFrame, batch: str) -> None:
        """Take in ``readings``, one row per id: new ones are added, known ones replace the values they had.

        ``batch`` names them; applying a batch again changes nothing.
        """
        with store_lock(self.spark, self.root):
            if not self._finished("parts", batch):
                self._take_in(distinct_readings(readings.select("id", *VALUES)), batch)
            self._renew(self._parts().where(F.col("batch") == batch))

    def _take_in(self, readings: DataFrame, batch: str) -> None:
        arrived = self._arrived(but=batch).select("id", F.struct(*VALUES).alias("before"), "number").checkpoint()
        number = (arrived.agg(F.max("number")).first()[0] or 0) + 1
        # Ids grow with arrival, so file statistics rule out most of the archive unread.
        low, high = (F.lit(i).cast("long") for i in readings.agg(F.min("id"), F.max("id")).first())
        old = distinct_readings(self.archived.where(F.col("id").between(low, high))).join(readings.select("id"), "id", "left_semi") \
            .join(arrived, "id", "left_anti").select("id", F.struct(*VALUES).alias("before"))
        rows = readings.select("id", F.struct(*VALUES).alias("after")).join(old.unionByName(arrived.drop("number")), "id", "left")
        path = work_path(self.spark, "summary-changes")
        rows.where(~F.col("after").eqNullSafe(F.col("before"))).write.parquet(path)
        changed = self.spark.read.schema(rows.schema).parquet(path)
        changed.select("id", "after.*", F.lit(number).cast("long").alias("number")).write.mode("overwrite").parquet(
            f"{self.root}/readings/batch={batch}")
        taken_back = changed.where("before IS NOT NULL").select("id", "before.*")
        self._write("parts", batch, parts_of(changed.select("id", "after.*")).unionByName(parts_of(taken_back, -1)), *DAY)

    def _renew(self, touched: DataFrame) -> None:
        """Sum up the parts of the days in ``touched`` and replace these days' summaries."""
        found = self._parts().where(in_days(touched))
        added = [F.sum(c).alias(c) for c in ["readings", *[f"{m}_{p}" for m in MEASURES for p in ("n", "sum", "huge")]]]
        by_watering = found.groupBy(*GROUP, "last_watered").agg(*added, F.min("first").alias("first"), F.max("replaced").alias("replaced"))
        reported = F.when(F.col("readings") > 0, F.col("last_watered"))
        day = F.make_date(*DAY)
        summary = by_watering.groupBy(*GROUP).agg(
            *[_mean(m).alias(f"mean_{m}") for m in MEASURES], F.min("first").alias("first"), F.max("replaced").alias("replaced"),
            F.count_if(F.to_date(reported) == day).alias("watering_count"), F.max(reported).alias("most_recent"), F.sum("readings").alias("readings"))
        path = work_path(self.spark, "summaries")
        summary.write.parquet(path)
        summary = self.spark.read.schema(summary.schema).parquet(path)
        firsts = self._first_readings(summary.where("replaced AND readings > 0").select(*GROUP))
        taken = F.when(F.col("replaced"), F.col("again.taken")).otherwise(F.col("first.taken"))
        # A day that lost its last reading keeps a row of 0 readings, as a partition without rows would not be replaced.
        overwrite_partitions(summary.join(firsts, GROUP, "left").select(*SUMMARY_COLUMNS[:3], taken.alias("date"), *SUMMARY_COLUMNS[4:], "readings", *DAY)
                             .repartition(*DAY), f"{self.root}/summary")

    def _first_readings(self, groups: DataFrame) -> DataFrame:
        """``again``: the reading with the smallest id of each plant and day in ``groups``."""
        arrived = self._arrived()
        old = self.archived.where(in_days(groups)).join(arrived, "id", "left_anti")
        rows = _dated(old.select("id", *VALUES).unionByName(arrived.select("id", *VALUES)))
        return rows.join(groups, GROUP, "left_semi").groupBy(*GROUP).agg(F.min(F.struct("id", F.col("reading_taken").alias("taken"))).alias("again"))

    def read(self) -> DataFrame:
        """The summaries as stored: the columns of ``daily_summary`` and ``readings``."""
        return self.spark.read.schema(SUMMARY).parquet(f"{self.root}/summary").where("readings > 0").select(*SUMMARY_COLUMNS, "readings")


def summary_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """The summaries of the archive under ``root``, brought up to date with the readings of the hot store."""
    store = SummaryStore(spark, work_path(spark, "summary-store"), read_archive(spark, root))
    store.start()
    store.apply(read_table(spark, root, "reading"), "hot-store")
    return store.read()
