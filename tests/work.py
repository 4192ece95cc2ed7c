"""Collect stage metrics for the Spark jobs run inside a `with` block."""

from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class JobMetrics:
    """Metrics aggregated across Spark stages.

    `shuffled` is the total shuffle bytes written, and `memory` is the highest peak execution
    memory of any stage. `rows_read` and `rows_written` count file input and output records.
    """

    shuffled: int = 0
    memory: int = 0
    rows_read: int = 0
    rows_written: int = 0


@contextmanager
def measured(spark):
    """Yield a `JobMetrics` that is populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()

    def run_marker_stage():
        spark.range(1, numPartitions=1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage.shuffleWriteBytes()
            metrics.rows_read += stage.inputRecords()
            metrics.rows_written += stage.outputRecords()
            metrics.memory = max(metrics.memory, stage.peakExecutionMemory())
