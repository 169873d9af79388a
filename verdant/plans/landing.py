"""Queries over the landing table of raw endpoint responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import drift
from verdant.operators import landing as G
from verdant.session import work_path
from verdant.sources.store import read_responses


def response_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each landed response labelled payload or error, with its miss flag."""
    return G.response_classify(read_responses(spark, root))


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed payloads turned into valid, typed flat readings."""
    return G.clean_readings(read_responses(spark, root))


def cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning funnel per poll."""
    return G.cleaning_counts(read_responses(spark, root))


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected responses to the quarantine table at ``path``; read it back."""
    rejected.write.mode("overwrite").parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def rejected_payloads(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine every status-200 response that yields no clean reading.

    The rejected rows, with their first failure reason and raw body, are
    written to ``quarantine_path`` (by default a fresh folder under the
    shared checkpoint root) and returned as stored.
    """
    path = quarantine_path or work_path(spark, "quarantine")
    return write_quarantine(G.rejected_payloads(read_responses(spark, root)), path)


def sensor_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payloads whose sensor id differs from the endpoint that served them."""
    return G.sensor_id_mismatch(read_responses(spark, root))


def endpoint_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: answered, not found, failed, and last success."""
    return G.endpoint_availability(read_responses(spark, root))


def miss_run_cutoff(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per poll, the successes a sweep stopping after ``n`` misses returns."""
    return G.miss_run_cutoff(G.response_classify(read_responses(spark, root)), n)


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field and type that payloads ever held, how often and when."""
    return drift.payload_drift(read_responses(spark, root))
