"""Context managers that temporarily modify the shared Spark session."""

from contextlib import contextmanager
from threading import Event, Thread
from unittest.mock import patch

from lexiloom.execution import joins


@contextmanager
def changed_setting(spark, key, value):
    """Override a Spark config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def large_input_paths(spark):
    """Force the large-input code paths: disable auto broadcast joins and split hot keys."""
    with (
        changed_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        patch.object(joins, "SAMPLE_FRACTION", 1.0),
    ):
        yield


@contextmanager
def losing_shuffles(spark, pause=0.2):
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval grows so that every stage can finish. Asserts that at least one task failed.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    executor_id = jvm_sc.env().executorId()
    stop_event = Event()

    def count_failed_tasks():
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary(executor_id).failedTasks()

    def drop_shuffle_outputs(interval_seconds):
        while not stop_event.wait(interval_seconds):
            jvm_sc.env().mapOutputTracker().removeOutputsOnExecutor(executor_id)
            interval_seconds *= 1.03

    initial_failures = count_failed_tasks()
    thread = Thread(target=drop_shuffle_outputs, args=[pause])
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert count_failed_tasks() > initial_failures
