"""SparkSession defaults and helpers for running concurrent jobs in a shared session."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Results do not depend on these settings, so the jobs can also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A landed page can be several hundred kilobytes, and each batch of rows must fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streaming queries rerun the same plans in every micro-batch, and the JVM won't JIT methods over 8000 bytes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Only addresses are lowercased, which does not justify the seconds each executor spends loading ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The jobs run unattended, so disable features that only serve the Spark UI or an interactive shell.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("perplake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a new session with the current configuration of `spark` and apply `overrides` to it."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def run_concurrently[Result](
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently, so that small jobs can use the cores a large one leaves idle.

    A failure does not cancel the other jobs; its exception is raised after they all finish.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    for name, future in futures.items():
        if future.exception():
            logger.error("%s failed: %s", name, future.exception())
    return {name: future.result() for name, future in futures.items()}
