"""SparkSession builder with the recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The raw tables compress about 10x, and broadcast join decisions should use their uncompressed size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # The default sizes are too large for small upload files and for packed season rows, which expand after the shuffle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs share most of their stages, and a single job can overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "scrimmage", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless overridden in ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
