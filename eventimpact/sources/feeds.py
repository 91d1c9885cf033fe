"""Schemas, readers and writers for the traffic and weather CSV feeds.

Source data is either CSV files or a *lines table*, which has one row per line of each file
(``line_id``, ``file_name``, ``line_no``, ``line``).
"""

import csv
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from eventimpact.functions.columns import as_column, row_index_in_partition
from eventimpact.functions.csv_text import is_blank, read_integer, read_time

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}

# Maps each output column to its CSV header field.
COLUMN_TO_FIELD = {
    "type": "Type",
    "severity": "Severity",
    "start_time": "StartTime(UTC)",
    "end_time": "EndTime(UTC)",
    "city": "City",
    "state": "State",
}


@dataclass(frozen=True)
class Feed:
    """A CSV source. Its header must contain the six mapped fields, in any order, and may contain others.

    ``required`` lists the typed columns that a record needs in order to take part in the rain join.
    """

    name: str
    header: tuple[str, ...]
    numeric_severity: bool
    required: tuple[str, ...]

    def read(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Read the files under ``path`` as typed records, in batch or streaming mode.

        The explicit schema avoids schema inference, and a mismatched header raises an error.
        Fields are read as strings and parsed individually, so a malformed field does not affect the others.
        """
        schema = StructType([StructField(name, StringType()) for name in self.header])
        return (
            reader.schema(schema)
            .options(**_READ_OPTIONS)
            .csv(path)
            .select(*self.typed_columns(F.col))
        )

    def typed_columns(self, get_field: Callable[[str], Column]) -> list[Column]:
        """Return the six typed output columns, using ``get_field`` to look up each raw field by header name."""
        parsers = {"start_time": read_time, "end_time": read_time}
        if self.numeric_severity:
            parsers["severity"] = read_integer
        return [
            parsers.get(column, as_column)(get_field(name)).alias(column)
            for column, name in COLUMN_TO_FIELD.items()
        ]

    def with_header_in(self, lines_df: DataFrame) -> "Feed":
        """Return a copy with the lines table's most frequent header, or ``self`` if that lacks a mapped field."""
        (most_frequent_header,) = (
            lines_df.filter("line_no = 1")
            .agg(F.mode("line", deterministic=True))
            .first()
        )
        header = parse_header(most_frequent_header or "")
        return (
            replace(self, header=header)
            if set(COLUMN_TO_FIELD.values()) <= set(header)
            else self
        )


# The two feeds and their expected source headers.
TRAFFIC_FEED = Feed(
    "traffic",
    (
        "EventId",
        "Type",
        "Severity",
        "Description",
        "StartTime(UTC)",
        "EndTime(UTC)",
        "Street",
        "City",
        "State",
    ),
    numeric_severity=True,
    required=("type", "city", "start_time"),
)
WEATHER_FEED = Feed(
    "weather",
    (
        "EventId",
        "Type",
        "Severity",
        "StartTime(UTC)",
        "EndTime(UTC)",
        "Station",
        "City",
        "State",
    ),
    numeric_severity=False,
    required=("type", "city", "start_time", "end_time"),
)


def parse_header(line: str) -> tuple[str, ...]:
    """Parse a CSV header line into field names."""
    return tuple(next(csv.reader(line.splitlines()), ()))


def is_record() -> Column:
    """Return a predicate that excludes the header and blank rows of a lines table."""
    return (F.col("line_no") > 1) & ~is_blank("line")


def write_lines_as_csv(lines_df: DataFrame, feed: Feed, output_dir: str) -> None:
    """Append the raw records of a lines table to ``output_dir`` as CSV files with headers.

    Each task writes its partition to one file, in source order. There is no shuffle,
    and the output files are evenly sized even if the source file sizes are skewed.
    """
    # Quote whitespace-only records, such as a line of tabs, so that Spark's reader does not skip them as blank.
    line = F.when(
        F.col("line").rlike(r"\A[\x00-\x20]++\z"), F.format_string('"%s"', "line")
    ).otherwise(F.col("line"))
    header = F.when(row_index_in_partition() == 0, ",".join(feed.header))
    records_df = lines_df.filter(is_record()).sortWithinPartitions(
        "file_name", "line_no"
    )
    records_df.select(F.concat_ws("\n", header, line)).write.mode("append").option(
        "maxRecordsPerFile", 0
    ).text(output_dir)
