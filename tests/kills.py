"""Fault injection helpers that simulate crashes during a directory swap and lost shuffle files."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

import pytest

from fleetlake.sources.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def killed_at_rename(number):
    """Crash in place of rename ``number`` and assert that the block raises. Rename 0, the first, commits a change."""
    rename_counter = count()
    original_move_to = Folder.move_to

    def move_or_crash(folder, target):
        if next(rename_counter) == number:
            raise SimulatedCrash
        original_move_to(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", move_or_crash)
        yield


@contextmanager
def losing_shuffle_files(spark, every=3):
    """Simulate executor loss by dropping shuffle outputs once per ``every`` jobs run in the block.

    The first map output of each shuffle is unregistered while a stage runs, so recomputed outputs must be
    consistent with the remaining ones. Asserts that Spark retries at least one stage.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    output_tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    existing_job_ids = set(status_tracker.getJobIdsForGroup())

    def drop_map_outputs():
        next_job_id = 0
        while not stop_event.wait(0.005):
            job_id = max(status_tracker.getActiveJobsIds(), default=-1)
            if job_id >= next_job_id and status_tracker.getActiveStageIds():
                next_job_id = job_id + every
                shuffle_ids = sorted(
                    map(
                        int,
                        output_tracker.shuffleStatuses().keys().mkString(" ").split(),
                    ),
                    reverse=True,
                )
                for shuffle_status in map(
                    output_tracker.shuffleStatuses().get, shuffle_ids
                ):
                    if (
                        shuffle_status.isDefined()
                        and shuffle_status.get().numAvailableMapOutputs()
                    ):
                        shuffle_status.get().removeMapOutput(0, shuffle_server_id)
                output_tracker.incrementEpoch()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    jobs = filter(
        None,
        map(
            status_tracker.getJobInfo,
            set(status_tracker.getJobIdsForGroup()) - existing_job_ids,
        ),
    )
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no loss hit a running stage"
