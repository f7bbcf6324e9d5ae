"""The job result type and the output layout shared by all jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lexiloom.execution.folders import join_path


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and the number of input rows it rejected."""

    rows: DataFrame
    set_aside: int = 0

    def summary(self) -> str:
        """Return a completion message with the rejected row count."""
        return f"done; set aside {self.set_aside} unusable input row(s)"


def quarantine_path(output_dir: str, input_name: str) -> str:
    """Return the quarantine path for rows rejected from the given input."""
    return join_path(output_dir, "quarantine", input_name)
