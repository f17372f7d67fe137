"""A Spark session configured for these jobs.

On a cluster the session comes from the platform; these settings are the
ones the jobs rely on: UTC timestamps, adaptive execution (partition
coalescing and skew-join splitting at run time) and Arrow batches for the
two Python steps that open zip archives.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Upper-casing labels with the JVM's case mapping instead of ICU is about
    # nine times faster on these columns; results agree for published labels.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tenderlake") -> SparkSession:
    """Session for local runs and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
