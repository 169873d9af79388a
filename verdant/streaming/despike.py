"""De-spiked series of every sensor, kept up from the landing stream although readings arrive out of order.

A step is the difference from the sensor's previous raw reading, which may arrive later than the reading itself. So
readings wait until the watermark has passed the time they were taken: nothing older can follow then, and
their order is final. Each micro-batch

- stores what arrived, by day, once and for good;
- moves the mark, which trails the latest event time by the allowed lateness;
- reads back the readings taken between the old mark and the new one, in order, and appends those without a jump;
- keeps the last raw value of each sensor, from which the next step is measured.

A landed copy is collapsed with its original, or comes after the mark has passed and is never read. A reading dated years ahead
waits alone: the event time is never later than the fetch. A replayed micro-batch writes its own version of each part again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions import ntz_literal
from verdant.operators.landing import clean_rows, select_once
from verdant.operators.live import SERIES_METRICS, SPIKE_LIMIT
from verdant.operators.sequence import with_previous
from verdant.streaming.sinks import for_each_batch, read_snapshot, replace_snapshot, run_to_end, version_number, version_path
from verdant.streaming.sources import event_time, response_stream, spread

ORDER = ["reading_taken", "poll_id", "endpoint_id"]
RAW = "poll_id bigint, endpoint_id bigint, plant_id bigint, reading_taken timestamp_ntz, value double"
SERIES = f"{RAW}, diff double"
MARK = "mark timestamp_ntz"


def with_steps(readings: DataFrame, last: DataFrame) -> DataFrame:
    """``readings`` and the ``last`` ones before them (``_old``), each with its step ``diff`` from the one before.

    The step is null for a sensor's first reading and between two infinite values.
    """
    rows = readings.withColumn("_old", F.lit(False)).unionByName(last.withColumn("_old", F.lit(True)))
    stepped = with_previous(rows, "plant_id", ORDER, ["value"])
    endless = (F.abs("value") == float("inf")) & (F.abs("prev_value") == float("inf"))
    diff = F.when(F.coalesce(endless, F.lit(False)), None).otherwise(F.col("value") - F.col("prev_value"))
    return stepped.withColumn("diff", diff)


def without_jumps(stepped: DataFrame, limit: float) -> DataFrame:
    """The new readings whose step is null or smaller than ``limit``."""
    return stepped.where(~F.col("_old") & (F.col("diff").isNull() | (F.abs("diff") < limit))).select("poll_id", "endpoint_id", "plant_id",
                                                                                                    "reading_taken", "value", "diff")


def _arrived(spark: SparkSession, root: str, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Stored readings taken in ``[since, until)``, one per fetch; other days are not read."""
    rows = spark.read.schema(f"{RAW}, v bigint, day date").parquet(f"{root}/arrived")
    if since:
        rows = rows.where((F.col("day") >= F.lit(since.date())) & (F.col("reading_taken") >= ntz_literal(since)))
    if until:
        rows = rows.where((F.col("day") <= F.lit(until.date())) & (F.col("reading_taken") < ntz_literal(until)))
    return rows.drop("v", "day").dropDuplicates(["poll_id", "endpoint_id"])


def despike_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, metric: str = "soil_moisture",
                   limit: float = SPIKE_LIMIT, lateness: dt.timedelta = dt.timedelta(hours=48),
                   files_per_trigger: int | None = None) -> None:
    """Append each sensor's readings of ``metric`` without sudden jumps to the series under ``root``, each once.

    Readings without a sensor id or a time are ignored. Readings that come later than ``lateness`` are left out.
    """
    if metric not in SERIES_METRICS:
        raise ValueError(f"metric must be one of {SERIES_METRICS}, not {metric!r}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = version_number(spark, root, checkpoint, batch_id)
        clean = select_once(clean_rows(batch, extra=("fetched_at",)), "fetched_at", "poll_id", "endpoint_id", "plant_id", "reading_taken", metric)
        timed = clean.where("plant_id IS NOT NULL AND reading_taken IS NOT NULL").select(
            "poll_id", "endpoint_id", "plant_id", "reading_taken", F.col(metric).alias("value"),
            event_time(F.col("reading_taken")).cast("timestamp_ntz").alias("_event"), F.to_date("reading_taken").alias("day")).persist()
        timed.drop("_event").write.mode("overwrite").partitionBy("day").parquet(version_path(f"{root}/arrived", version))

        marks = read_snapshot(spark, f"{root}/mark", MARK, before=version)
        since = marks.agg(F.max("mark")).first()[0]
        latest = timed.agg(F.max("_event")).first()[0]
        timed.unpersist()
        until = max((m for m in (since, latest and latest - lateness) if m), default=None)
        if until is None or until == since:
            return
        last = read_snapshot(spark, f"{root}/last", RAW, before=version)
        stepped = with_steps(_arrived(spark, root, since, until), last)
        replace_snapshot(without_jumps(stepped, limit), version, f"{root}/series")
        newest = stepped.groupBy("plant_id").agg(F.max_by(F.struct("poll_id", "endpoint_id", "reading_taken", "value"), F.struct(*ORDER)).alias("r"))
        replace_snapshot(newest.select("plant_id", "r.*"), version, f"{root}/last")
        # Written last: until then, a replay starts from the old mark.
        replace_snapshot(spark.createDataFrame([(until,)], MARK), version, f"{root}/mark")

    run_to_end(spread(response_stream(spark, landing, files_per_trigger)).writeStream.foreachBatch(for_each_batch(apply)), checkpoint)


def read_despiked(spark: SparkSession, root: str, limit: float = SPIKE_LIMIT, ended: bool = False) -> DataFrame:
    """The series so far. With ``ended``, no more readings are expected and those still waiting are put in order as well."""
    since = read_snapshot(spark, f"{root}/mark", MARK).agg(F.max("mark")).first()[0]
    series = spark.read.schema(SERIES).parquet(f"{root}/series").drop("v") if since else spark.createDataFrame([], SERIES)
    if not ended:
        return series
    waiting = with_steps(_arrived(spark, root, since, None), read_snapshot(spark, f"{root}/last", RAW))
    return series.unionByName(without_jumps(waiting, limit))
