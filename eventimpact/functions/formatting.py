"""Rounding and fixed-width text formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Divide two integer SQL expressions as decimals, rounding half to even; null if the denominator is 0.

    Decimal division represents ties such as 2.675 exactly, whereas a double would only approximate them.
    """
    dividend, divisor = (
        f"CAST({operand} AS DECIMAL(19, 0))" for operand in (numerator, denominator)
    )
    return F.expr(f"bround(try_divide({dividend}, {divisor}), {decimals})")


def rounded_percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even to two decimals; null if ``total`` is 0."""
    return (rounded_ratio(part, total, 4) * 100).cast("decimal(5,2)")


def pad_right(text: Column, width: int) -> Column:
    """Right-pad text with spaces to ``width``. Unlike ``rpad``, this never truncates."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")
