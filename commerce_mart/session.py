"""SparkSession builders with settings tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Each default applies only if the session has no explicit value for that key.
QUERY_DEFAULTS = {
    # AQE sizes shuffle partitions and splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, and rows with a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join to sort-merge when all partitions on one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

STARTUP_SETTINGS = {
    # A single rebuild generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master configured by spark-submit."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("commerce-mart").config(map=options).getOrCreate()
    )
    for key, default in QUERY_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    # CSV columns are intentionally read by position, so suppress the per-file header warning.
    log_configurator = spark._jvm.org.apache.logging.log4j.core.config.Configurator
    log_configurator.setLevel(
        "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker", "ERROR"
    )
    return spark


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**local_settings, **(settings or {})})
