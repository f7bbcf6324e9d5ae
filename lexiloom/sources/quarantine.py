"""Drop, quarantine or fail on malformed rows.

Every parser adds a ``reason`` column: null for a valid row, an error description otherwise.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, raise_error, when

from lexiloom.execution.snapshots import Snapshot
from lexiloom.sources.tables import write_table

OnMalformed = Literal["fail", "drop"]

_MAX_PREVIEW_CHARS = 300


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


def filter_well_formed(
    parsed_df: DataFrame, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Lazily filter to valid rows. With ``"fail"``, the first malformed row fails the action."""
    is_valid = col("reason").isNull()
    if on_malformed == "fail":
        message = format_string(
            "malformed line %s (%s): %s", "line_no", "reason", "line"
        )
        # Embed the check in the filter so that column pruning cannot remove it.
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    elif on_malformed != "drop":
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    return parsed_df.filter(is_valid).drop("reason")


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows, keeping only diagnostic columns if there is a ``line`` column."""
    malformed_df = parsed_df.filter(col("reason").isNotNull())
    if "line" not in parsed_df.columns:
        return malformed_df
    diagnostic_columns = ("input_name", "split", "line_no", "kind", "line", "reason")
    return malformed_df.select(
        *[name for name in diagnostic_columns if name in parsed_df.columns]
    )


def raise_malformed_input(malformed_df: DataFrame, count: int) -> None:
    """Raise ``MalformedInputError`` with the malformed line count and a preview of the first."""
    first_row = malformed_df.orderBy("line_no").first()
    raise MalformedInputError(
        f"{count} malformed line(s); the first is line {first_row.line_no} ({first_row.reason}): "
        f"{first_row.line:.{_MAX_PREVIEW_CHARS}}"
    )


class ValidatedInput:
    """Parsed input, materialized once, with malformed rows counted and separated from valid ones.

    Malformed rows are written to the ``quarantine`` path, if given. With ``strict``, they fail the
    job instead, before any output is written.
    """

    def __init__(
        self,
        parsed_df: DataFrame,
        quarantine: str | None = None,
        strict: bool = False,
        partition_by: str | None = None,
    ):
        self._snapshot = Snapshot(parsed_df, partition_by, rejected=F.count("reason"))
        self.rejected: int = self._snapshot.metrics["rejected"]
        if strict and self.rejected:
            raise_malformed_input(self.set_aside(), self.rejected)
        if quarantine is not None:
            write_table(self.set_aside(), quarantine)

    def set_aside(self) -> DataFrame:
        """Return the malformed rows."""
        return malformed(self._snapshot.frame)

    def accepted(self, partition: str | None = None) -> DataFrame:
        """Return the valid rows, optionally from a single partition."""
        df = (
            self._snapshot.frame
            if partition is None
            else self._snapshot.partition(partition)
        )
        return filter_well_formed(df)
