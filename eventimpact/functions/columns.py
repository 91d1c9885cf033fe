"""Small helpers for building expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Check that none of the columns is null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return reduce(or_, conditions, F.lit(False))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Return a string array literal that keeps its type even when empty."""
    return F.lit(list(values)).cast("array<string>")


def translate(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a value in a small mapping, returning null if there is no match."""
    value = as_column(value)
    return F.coalesce(
        *(F.when(value == key, result) for key, result in mapping.items())
    )
