"""SparkSession builder and default configuration for marketloom jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from marketloom.runtime import is_local

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Packed histories are small but compute-intensive, so small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A study runs hundreds of stages. Their generated code is reused only if it stays cached and
    # is loaded by a single class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Local mode only, where tasks are short. Clusters configure their own memory, and their container
# paths can exceed the Unix domain socket path length limit.
LOCAL_SPARK_CONF = {
    # Over loopback TCP, each of the many short training passes waits about 40 ms for its workers.
    "spark.python.unix.domain.socket.enabled": "true",
    # Every sort and broadcast zeroes a whole page or block, regardless of the data size.
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "512k",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    # Let Python workers reuse the memory of NumPy temporaries instead of allocating new pages.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 1024 * 1024),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 1024 * 1024),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `SPARK_CONF`; leave `master` unset under ``spark-submit``.

    All jobs also work with an externally created session.
    """
    builder = SparkSession.builder.appName("marketloom")
    if master:
        builder = builder.master(master)
        if is_local(master):
            builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()
