"""Helpers for labels: edge counts that are stored as strings and may be malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from lexiloom.functions.columns import named
from lexiloom.functions.text import matches


def label_count(relation: str) -> Column:
    """Parse a relation column as a count; null unless the value is one to nine ASCII digits."""
    text = named(relation).cast("string")
    # About 90% of labels are "0", so short-circuit the regex for them.
    return when((text == "0") | matches(text, "[0-9]{1,9}"), text.try_cast("bigint"))


def label_class(relation: str) -> Column:
    """Convert a relation column to 1 (positive), 0 (negative) or null (unknown)."""
    return (label_count(relation) > 0).cast("int")


def label_column(relation: str) -> str:
    """Return the name of a relation's class label column."""
    return f"{relation}_label"


def sanitize_name(relation: str) -> str:
    """Replace ``>`` with ``_`` so the relation name can be used unquoted in SQL."""
    return relation.replace(">", "_")
