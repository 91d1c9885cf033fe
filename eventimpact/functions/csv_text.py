"""Strict parsing of CSV lines (RFC 4180) and their fields.

Spark's casts accept padding and partial timestamps. These parsers reject them, so that ingestion, validation
and type inference agree on what counts as a valid number or timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventimpact.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching time linear and stack depth constant on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def has_field_count(line: ColumnOrName, count: int) -> Column:
    """Check whether a line is properly quoted and has exactly ``count`` fields."""
    return as_column(line).rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{count - 1}}}\z")


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first field with malformed quoting."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1)


def field_text(raw_field: ColumnOrName) -> Column:
    """Unquote a raw field, returning null if it is empty."""
    raw = as_column(raw_field)
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~raw.isin("", '""'), F.when(raw.startswith('"'), unquoted).otherwise(raw)
    )


def read_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as ``data_type``, returning null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether text is a decimal number with an optional exponent."""
    return as_column(text).rlike(_DECIMAL)


def read_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp without time zone conversion, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))
