"""Test helpers for collecting shuffle metrics and checking shuffle file cleanup."""

import time
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def measuring(spark):
    """Yield a metrics object that is populated when the block exits.

    ``shuffled`` is the total shuffle bytes written. ``task_rows`` is the mean number of shuffle
    records read per task, for the stage where that mean is highest.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(i)
        for i in stage_ids
        if tracker.getStageInfo(i)
    ]
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.task_rows = max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


@contextmanager
def leaving_shuffles_under(spark, limit):
    """Fail if the block leaves ``limit`` or more bytes of new shuffle files on disk."""

    def get_shuffle_file_sizes():
        local_dirs = (
            spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
        )
        paths = [
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        ]
        try:
            return {path: path.stat().st_size for path in paths}
        except FileNotFoundError:
            return get_shuffle_file_sizes()

    def get_leftover_bytes():
        return sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in baseline
        )

    baseline = get_shuffle_file_sizes()
    yield
    deadline = time.monotonic() + 5
    while get_leftover_bytes() >= limit and time.monotonic() < deadline:
        time.sleep(0.05)
    assert get_leftover_bytes() < limit
