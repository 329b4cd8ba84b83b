"""Spark sessions tuned for jobs with many short stages and large generated code. Any other session also works."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # A single-session application needs no isolation, and disabling it lets generated code load classes locally.
    "spark.sql.artifact.isolation.enabled": "false",
    # A file job generates more classes than the default cache size of 100, so a second job would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``SETTINGS``. Set the master and resources via ``spark-submit`` or on the builder."""
    return SparkSession.builder.appName("pointframe").config(map=SETTINGS)


def local_session(cores: int | None = None, memory: str = "4g") -> SparkSession:
    """Get or create a local session with a throughput-oriented garbage collector, using all cores by default."""
    cores = cores or os.cpu_count()
    settings = {
        "spark.sql.shuffle.partitions": cores,
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        session_builder().master(f"local[{cores}]").config(map=settings).getOrCreate()
    )
