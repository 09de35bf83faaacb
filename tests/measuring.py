"""Collect input, shuffle, output and peak memory metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    peak_task_bytes: int = 0


def _iter_stages_newest_first(spark: SparkSession) -> Iterator:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


def _get_peak_task_bytes(spark: SparkSession, stage) -> int:
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    summary = (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .taskSummary(stage.stageId(), stage.attemptId(), quantiles)
    )
    return int(summary.get().peakExecutionMemory().head()) if summary.isDefined() else 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield aggregate metrics for all stages run inside the block. The values are populated on exit."""
    metrics = ExecutionMetrics()
    baseline_stage_id = next(
        (stage.stageId() for stage in _iter_stages_newest_first(spark)), -1
    )
    yield metrics
    for stage in _iter_stages_newest_first(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.peak_task_bytes = max(
            metrics.peak_task_bytes, _get_peak_task_bytes(spark, stage)
        )
