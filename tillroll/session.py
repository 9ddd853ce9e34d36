"""A Spark session configured for the retail jobs.

Adaptive query execution re-plans at run time from real shuffle sizes: it coalesces small
shuffle partitions, turns joins into broadcasts when one side proves small, and splits
skewed partitions (the web shop holds a large share of all lines; one customer or product
may too). Dates are handled in UTC so month boundaries do not move with the host.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "tillroll", master: str | None = None, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF`, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
