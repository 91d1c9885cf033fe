"""Ingest folders of CSV files: profile and validate them, quarantine invalid records and land the valid ones."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.functions.columns import translate
from eventimpact.quality.csv_checks import (
    select_valid_records,
    validate_records,
    infer_column_types,
    write_quarantine,
)
from eventimpact.scratch import materialize
from eventimpact.sources.feeds import COLUMN_TO_FIELD, TRAFFIC_FEED, WEATHER_FEED, Feed
from eventimpact.sources.landing import land, landed_path
from eventimpact.sources.lines import read_lines

_COUNT_COLUMNS = ["records", "quarantined", "empty_values", "unreadable_values"]


def ingest_feeds(
    spark: SparkSession,
    traffic_folder: str,
    weather_folder: str,
    work_dir: str,
    log: Callable[[str], None] = print,
) -> DataFrame:
    """Land the valid records of both feeds under ``work_dir`` and write the rest to its ``quarantine`` folder.

    Logs each feed's record count and column types, and warns about every file and column with unparseable values
    that would become null. Returns these metrics per source, file and landed column. ``quarantine`` must not exist yet.
    """
    folders = {TRAFFIC_FEED: traffic_folder, WEATHER_FEED: weather_folder}
    raw_lines = {feed: read_lines(spark, folder) for feed, folder in folders.items()}
    lines_by_feed = {
        feed.with_header_in(lines): lines for feed, lines in raw_lines.items()
    }
    validated = {
        feed: materialize(validate_records(lines, feed), "checked")
        for feed, lines in lines_by_feed.items()
    }
    column_types = infer_column_types(lines_by_feed)
    metrics = materialize(_compute_quality_metrics(validated, column_types), "intake")

    _report_feeds(metrics, column_types, log)
    for row in (
        metrics.filter("unreadable_values > 0")
        .orderBy("source", "file_name", "column_name")
        .toLocalIterator()
    ):
        log(
            f"Warning: {row.source} file {row.file_name} has {row.unreadable_values:,} unreadable values "
            f"of {row.column_name}, such as {row.example!r}."
        )
    write_quarantine(validated.values(), f"{work_dir}/quarantine")
    for feed, records in validated.items():
        land(select_valid_records(records), landed_path(work_dir, feed))
    return metrics


def _compute_quality_metrics(
    validated: Mapping[Feed, DataFrame], column_types: DataFrame
) -> DataFrame:
    def column_metrics_sql(name: str) -> str:
        return (
            f"struct('{name}' AS column_name, count_if({name} IS NULL AND unreadable.{name} IS NULL) AS empty_values, "
            f"count(unreadable.{name}) AS unreadable_values, min(unreadable.{name}) AS example)"
        )

    file_metrics = (
        records.groupBy("source", "file_name").agg(
            F.count("*").alias("records"),
            F.count("reason").alias("quarantined"),
            F.expr(
                f"array({', '.join(map(column_metrics_sql, COLUMN_TO_FIELD))}) AS columns"
            ),
        )
        for records in validated.values()
    )
    column_metrics = reduce(DataFrame.union, file_metrics).select(
        "*", F.inline("columns")
    )
    field_to_column = {field: column for column, field in COLUMN_TO_FIELD.items()}
    join_keys = ["source", "file_name", "column_name"]
    return (
        column_types.withColumn(
            "column_name", translate("column_name", field_to_column)
        )
        .filter("column_name IS NOT NULL")
        .join(column_metrics, join_keys, "full")
        .fillna(0, _COUNT_COLUMNS)
        .selectExpr(
            *join_keys,
            *_COUNT_COLUMNS[:2],
            "file_type AS inferred_type",
            *_COUNT_COLUMNS[2:],
            "example",
        )
    )


def _report_feeds(
    metrics: DataFrame, column_types: DataFrame, log: Callable[[str], None]
) -> None:
    file_metrics = metrics.filter("column_name = 'type'")
    totals = {
        row[0]: row[1:]
        for row in file_metrics.groupBy("source")
        .sum("records", "quarantined")
        .collect()
    }
    columns = sorted(
        column_types.groupBy("source", "column_no")
        .agg(F.mode("column_name"), F.max("source_type"))
        .collect()
    )
    for feed in (TRAFFIC_FEED, WEATHER_FEED):
        record_count, quarantined_count = totals.get(feed.name, (0, 0))
        log(
            f"{feed.name}: {record_count:,} records, {quarantined_count:,} of them quarantined"
        )
        log(
            "  "
            + ", ".join(
                f"{name} {dtype}"
                for source, _, name, dtype in columns
                if source == feed.name
            )
        )
