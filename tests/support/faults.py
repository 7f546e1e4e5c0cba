"""Fault injection that simulates executor loss in a running job without a cluster."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Drop all shuffle output once per job within the block, provided it is the only active job.

    Raises ``AssertionError`` if this triggers no stage retry.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    faulted_job_ids, stop_event = set(), Event()

    def inject_faults() -> None:
        while not stop_event.wait(0.001):
            if len(
                job_ids := list(status_tracker.getActiveJobsIds())
            ) == 1 and faulted_job_ids.isdisjoint(job_ids):
                faulted_job_ids.update(job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    spark._jsc.sc().env().executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stage_ids = [
        stage
        for job in map(status_tracker.getJobInfo, faulted_job_ids)
        if job
        for stage in job.stageIds
    ]
    assert any(
        stage.currentAttemptId > 0
        for stage in map(status_tracker.getStageInfo, stage_ids)
        if stage
    )
