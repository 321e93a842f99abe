"""A Spark session with the settings the jobs are written for.

Settings are applied only where the cluster has not set them already:
adaptive execution (coalescing small shuffle partitions and splitting skewed
ones) and a UTC session time zone.  The jobs do their date arithmetic on
zone-free timestamps, so results do not depend on the time zone; UTC only keeps
printed values unsurprising.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "cohortlake") -> SparkSession:
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
