"""SparkSession setup and concurrent job submission. The settings are tuned for these jobs but do not affect results."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Processing a hot key in one task costs more than the extra shuffle that splitting it may require.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Artifact isolation gives every stream its own Python workers and its own copy of all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE update sends the full plan description to listeners, by default with all columns of every operator.
    "spark.sql.ui.explainMode": "simple",
    # The JVM does not JIT-compile larger methods, which expressions over twenty sensors can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Hyperparameter searches and streams reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every sort and aggregate first zeroes a page of this size. The default of up to 64 MB is costly for short tasks.
    "spark.buffer.pageSize": "4m",
    # A Python worker with no I/O for this long has hung. Killing it lets Spark retry the task.
    "spark.python.worker.idleTimeoutSeconds": "900",
    "spark.python.worker.killOnIdleTimeout": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("volute").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads so their Spark jobs fill idle task slots, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
