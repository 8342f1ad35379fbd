"""SparkSession setup for the CLI and scripts.

The library works with any session: results do not depend on the session time zone or ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # With one application per JVM, class loader isolation is unnecessary and slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A micro-batch generates more than the 100 classes Spark caches by default, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("ledgermark").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
