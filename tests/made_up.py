"""Builders for synthetic test rows and tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventimpact.scope import STANDARD_TYPES
from eventimpact.sources.feeds import Feed
from eventimpact.sources.tables import SCHEMAS

Record = dict[str, Any]

MIDNIGHT = datetime(2020, 1, 1)
CITIES = ("Aville", "Bville", "Cville")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_SETTINGS = {
    "report_cities": [
        {"city": city, "ord": n, "in_impact": city != "Bville"}
        for n, city in enumerate(CITIES)
    ],
    "report_types": [{"type": name, "ord": n} for n, name in enumerate(STANDARD_TYPES)],
}
_ids = count(1_000_000)


def parse_time(time: str | datetime | None) -> datetime | None:
    """Parse ``"10:30"`` or ``"10:30:01"`` as a timestamp relative to ``MIDNIGHT``; hours may exceed 24."""
    if not isinstance(time, str):
        return time
    hours, minutes, seconds = [*map(float, time.split(":")), 0][:3]
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def traffic(
    start: str | datetime | None, end: str | datetime | None = None, **values: Any
) -> Record:
    """Build a traffic record for an accident in Aville; ``values`` override the defaults."""
    return _make_report(start, end) | {"type": "Accident", "severity": 2} | values


def rain(
    start: str | datetime | None, end: str | datetime | None, **values: Any
) -> Record:
    """Build a weather record for light rain in Aville; ``values`` override the defaults."""
    return _make_report(start, end) | {"type": "Rain", "severity": "Light"} | values


def make_csv_lines(
    feed: Feed, records: Iterable[str], file_name: str = "delivery.csv"
) -> list[Record]:
    """Build the lines table rows for a CSV file, including its header."""
    lines = enumerate([",".join(feed.header), *records], start=1)
    return [
        {
            "line_id": next(_ids),
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in lines
    ]


def document(
    doc_id: int, analysis_type: str | None, body: str | None = '{"n": 1}', **values: Any
) -> Record:
    """Build an analysis result document."""
    return {
        "doc_id": doc_id,
        "analysis_type": analysis_type,
        "analysis_timestamp": MIDNIGHT,
        "body": body,
    } | values


def frame(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the schema of ``table``; missing columns default to null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every known table as Parquet. Omitted tables get their default settings, if any, or are left empty."""
    for name in SCHEMAS:
        rows = tables.get(name, _DEFAULT_SETTINGS.get(name, []))
        pq.write_table(_to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_report(start: str | datetime | None, end: str | datetime | None) -> Record:
    timestamps = {
        "start_time": parse_time(start),
        "end_time": parse_time(end),
        "reported_at": parse_time(start) or MIDNIGHT,
    }
    return {"event_id": next(_ids), "city": "Aville", "state": "S1", **timestamps}


def _to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )
