"""SparkSession setup with settings tuned for this library. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Several copies of each batch are held off-heap, so the 64 MB default can run an executor out of memory.
    _ARROW_BATCH_BYTES_SETTING: "4m",
    # Capturing the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Building features generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The JVM does not JIT-compile larger methods, so fall back from whole-stage codegen for very wide feature sets.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a store's monthly partitions sequentially on the driver is faster than launching a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Large enough to keep forty years of one asset's bars in the window operator's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "16384",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("panelspark").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the library's Arrow batch size to an externally created session, unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, SETTINGS[_ARROW_BATCH_BYTES_SETTING])
