"""Column expressions for vectors stored as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    lit,
    size,
    zip_with,
)

from lexiloom.functions.columns import null_as_false
from lexiloom.functions.text import is_finite


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Return whether an array consists of exactly ``dim`` finite numbers. Never null."""
    # array_contains returns null instead of false if the array has a null element.
    return null_as_false(
        (size(vector) == dim)
        & ~array_contains(vector, float("nan"))
        & is_finite(array_min(vector))
        & is_finite(array_max(vector))
    )


def is_nonzero(vector: Column) -> Column:
    """Return whether a vector has at least one nonzero element."""
    return (array_min(vector) != 0) | (array_max(vector) != 0)


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return squared_norm(zip_with(left, right, lambda x, y: x - y))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
