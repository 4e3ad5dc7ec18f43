"""SparkSession setup and default configuration."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# These settings do not affect results, and any config passed to spark-submit takes precedence.
DEFAULTS = {
    # Clean up unreferenced checkpoints; streaming jobs create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs repeat plans. Cached classes skip recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Parsing costs far more than opening a file, so split even a few megabytes across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "cinetally") -> SparkSession:
    """Return the active session, or create one on the master configured by spark-submit."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # SparkConf only picks up spark-submit settings after the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")
