"""verdant: plant-sensor telemetry on Spark.

Ingests landed sensor responses, cleans and normalises them into a hot
store, archives closed days into day-partitioned Parquet, and answers the
live and historical questions asked of that data, all as DataFrame jobs.
"""

__all__ = ["schemas", "session"]
