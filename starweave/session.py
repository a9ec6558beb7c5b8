"""SparkSession factory for applications that don't provide their own session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs run many short queries with similar plans. These settings keep generated code cached and
# avoid per-call overhead that only benefits interactive and multi-tenant sessions.
BATCH_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. All other settings are left to ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName(name).config(
        map=BATCH_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
