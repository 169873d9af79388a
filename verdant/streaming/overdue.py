"""Sensors that have not been watered for a while, kept up from the landing stream.

A sensor joins the list because time passes, not because it reports something, so the list depends on the clock as well as on the
sensors' states. The clock is the latest fetch that has arrived, failed ones included: replaying a stream gives the
same list as running it live.

A sensor's state is a few maxima (its latest watering, and its last known names with the place they came from). Maxima merge in any order
and however often, so each micro-batch is reduced to one row per sensor and merged into the snapshot of all sensors. A replayed
micro-batch writes its own snapshot version again from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.landing import clean_rows
from verdant.operators.live import OVERDUE_HOURS
from verdant.streaming.sinks import for_each_batch, read_snapshot, replace_snapshot, run_to_end, version_number
from verdant.streaming.sources import response_stream, spread

NAMES = ("english_name", "botanist_name", "botanist_email")
_KNOWN = "struct<unwatered:boolean,last_watered:timestamp_ntz,poll_id:bigint,endpoint_id:bigint,value:string>"
STATE = ", ".join(["plant_id bigint", "last_watered timestamp_ntz", *[f"{c} {_KNOWN}" for c in NAMES]])
CLOCK = "now timestamp_ntz"
ALERTS = "plant_id bigint, english_name string, last_watered timestamp_ntz, botanist_name string, botanist_email string"


def watering_states(clean: DataFrame) -> DataFrame:
    """One ``STATE`` row per sensor of some clean readings.

    A name is the last one that isn't null, by watering time with nulls last, then by poll and endpoint.
    """
    order = [F.col("last_watered").isNull().alias("unwatered"), "last_watered", "poll_id", "endpoint_id"]
    known = [F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))).alias(c) for c in NAMES]
    return clean.where("plant_id IS NOT NULL").groupBy("plant_id").agg(F.max("last_watered").alias("last_watered"), *known)


def merge_states(*states: DataFrame) -> DataFrame:
    """The states of all rows seen by any of ``states``."""
    rows = states[0]
    for more in states[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("plant_id").agg(*[F.max(c).alias(c) for c in ("last_watered", *NAMES)])


def overdue(state: DataFrame, clock: DataFrame, hours: float = OVERDUE_HOURS) -> DataFrame:
    """Sensors last watered strictly more than ``hours`` before the clock; those never watered are not on the list."""
    due = F.col("now") - F.make_dt_interval(secs=F.lit(hours * 3600))
    return state.crossJoin(F.broadcast(clock)).where(F.col("last_watered") < due).select(
        "plant_id", F.col("english_name.value").alias("english_name"), "last_watered",
        F.col("botanist_name.value").alias("botanist_name"), F.col("botanist_email.value").alias("botanist_email"))


def overdue_alerts_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, hours: float = OVERDUE_HOURS,
                          files_per_trigger: int | None = None) -> None:
    """Keep the list of overdue sensors under ``root``, with the states and the clock it is made from.

    Every micro-batch moves the clock and renews the list of all sensors, silent ones included. Landed copies need no
    collapsing, as they change no maximum.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = version_number(spark, root, checkpoint, batch_id)
        batch = batch.persist()

        def renewed(part: str, schema: str, merge) -> DataFrame:
            folder = f"{root}/{part}"
            replace_snapshot(merge(read_snapshot(spark, folder, schema, before=version)), version, folder)
            return read_snapshot(spark, folder, schema, before=version + 1)

        clock = renewed("clock", CLOCK, lambda old: old.unionByName(batch.select(F.col("fetched_at").cast("timestamp_ntz").alias("now")))
                        .agg(F.max("now").alias("now")))
        state = renewed("state", STATE, lambda old: merge_states(old, watering_states(clean_rows(batch))))
        replace_snapshot(overdue(state, clock, hours), version, f"{root}/alerts")
        batch.unpersist()

    run_to_end(spread(response_stream(spark, landing, files_per_trigger)).writeStream.foreachBatch(for_each_batch(apply)), checkpoint)


def read_overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The list as the latest micro-batch left it."""
    return read_snapshot(spark, f"{root}/alerts", ALERTS)
