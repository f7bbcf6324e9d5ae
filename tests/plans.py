"""Helpers for inspecting the physical plans of results and materialized intermediate tables."""

from collections.abc import Callable
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_scalable(frame: DataFrame) -> None:
    plan = get_physical_plan(frame)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]):
    """Call ``inspect`` on every DataFrame written inside the block, regardless of format."""
    original_getter = DataFrame.write.fget

    def intercept_write(frame: DataFrame):
        inspect(frame)
        return original_getter(frame)

    with patch.object(DataFrame, "write", property(intercept_write)):
        yield
