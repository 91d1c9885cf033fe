"""Ingest source CSV into typed Parquet tables partitioned by state."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventimpact.sources import files
from eventimpact.sources.feeds import Feed, parse_header, write_lines_as_csv
from eventimpact.sources.lines import read_lines
from eventimpact.sources.staging import stage_sources
from eventimpact.sources.tables import LINES_SCHEMA, read_with_schema

_TABLE_ENTRY_PREFIXES = ("state=", "_SUCCESS", "_temporary")


def landed_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's landed table."""
    severity_type = "int" if feed.numeric_severity else "string"
    timestamp_fields = "start_time timestamp_ntz, end_time timestamp_ntz"
    return f"type string, severity {severity_type}, {timestamp_fields}, city string, state string"


def landed_path(work_dir: str, feed: Feed) -> str:
    """Return the path of a feed's landed table."""
    return f"{work_dir}/{feed.name}_parquet"


def read_landed(spark: SparkSession, feed: Feed, table_path: str) -> DataFrame:
    """Read a landed table. The explicit schema prevents a state such as ``01`` from being inferred as a number."""
    return spark.read.schema(landed_schema(feed)).parquet(table_path)


def land(df: DataFrame, table_path: str) -> None:
    """Overwrite a landed table. Raise ``FileExistsError`` if the directory contains anything else.

    Rebalancing produces one file for each small state and splits large states across tasks.
    """
    if not all(
        name.startswith(_TABLE_ENTRY_PREFIXES)
        for name in files.list_folder(df.sparkSession, table_path)
    ):
        raise FileExistsError(
            f"{table_path} holds something other than a landed table."
        )
    writer = df.hint("rebalance", "state").write.mode("overwrite").partitionBy("state")
    writer.options(compression="snappy", partitionOverwriteMode="static").parquet(
        table_path
    )


def stage_and_land(
    spark: SparkSession, sources: Mapping[Feed, str], work_dir: str, run_id: str
) -> list[DataFrame]:
    """Stage each feed's source under ``work_dir`` unless already staged, land it, and return the landed tables.

    A source is a lines table if its path ends in ``.parquet``, and otherwise a CSV file or a directory of CSV files.
    """
    writers = {
        feed.name: partial(_write_csv, spark, feed, source)
        for feed, source in sources.items()
    }
    staged_copies = stage_sources(spark, f"{work_dir}/staged", writers, run_id)

    def land_feed(feed: Feed, source: str) -> DataFrame:
        staged_path = staged_copies[feed.name].path
        table_path = landed_path(work_dir, feed)
        resolved_feed = (
            feed
            if _is_lines_table(source)
            else _with_staged_header(spark, feed, staged_path)
        )
        # Staged files use LF line endings, so any carriage return is part of the data.
        land(
            resolved_feed.read(spark.read.option("lineSep", "\n"), staged_path),
            table_path,
        )
        return read_landed(spark, feed, table_path)

    with ThreadPoolExecutor() as pool:
        return list(pool.map(land_feed, sources, sources.values()))


def _is_lines_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _write_csv(spark: SparkSession, feed: Feed, source: str, folder: str) -> None:
    if _is_lines_table(source):
        write_lines_as_csv(read_with_schema(spark, source, LINES_SCHEMA), feed, folder)
        return
    lines_df = read_lines(spark, source)
    resolved_feed = feed.with_header_in(lines_df)
    for header_row in (
        lines_df.filter("line_no = 1").select("line").distinct().toLocalIterator()
    ):
        if parse_header(header_row.line) != resolved_feed.header:
            raise ValueError(
                f"A file in {source} has the header {header_row.line!r}, not {','.join(resolved_feed.header)!r}."
            )
    write_lines_as_csv(lines_df, resolved_feed, folder)


def _with_staged_header(spark: SparkSession, feed: Feed, folder: str) -> Feed:
    header_row = spark.read.text(folder).first()
    return replace(feed, header=parse_header(header_row.value)) if header_row else feed
