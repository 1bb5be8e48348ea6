"""Session settings every millstream job relies on."""

from pyspark.sql import SparkSession

# Settings the jobs depend on: UTC calendar parts and hour bounds, Parquet
# timestamps that scans can skip on, and adaptive execution. The JSON
# expression rewrite is off because it splits one message parse into one
# parse per extracted field; the jobs read every field, so one parse is best.
JOB_SETTINGS = {
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to the session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark
