"""Context managers that collect Spark I/O and memory metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

from pyspark.sql import SparkSession

from axlewatch.storage.streams import session_settings


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect task metrics with automatic broadcast joins disabled to simulate large tables.

    On exit, sets ``moved_bytes`` (shuffle write, disk spill and output bytes) and ``task_memory`` (the highest
    average peak execution memory per task of any stage).
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metrics.moved_bytes = sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )
    metrics.task_memory = max(
        s.peakExecutionMemory() / max(s.numCompleteTasks(), 1) for s in stages
    )


@contextmanager
def scanned(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the input records read by all jobs in the block, including streaming jobs. Sets ``rows`` on exit."""
    jvm_sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_sc.dagScheduler().numTotalJobs())
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics.rows = sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stage_ids
    )
