"""SparkSession builder with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest overflows the default codegen cache, so a stream would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("tallyloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
