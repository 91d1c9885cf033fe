"""Replay historical data through a streaming job, to backfill it or to validate it against the batch result.

The data is written to the job's input directory in several deliveries. After each one, the job resumes
from its checkpoint, processes the available data and stops, just as in a scheduled run. Each delivery
is one micro-batch, so the number of deliveries scales with the input to keep batch sizes bounded.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.functions.clock import timestamp_ntz_literal
from eventimpact.session import session_settings
from eventimpact.sources.feeds import Feed, write_lines_as_csv
from eventimpact.streaming.job import StreamJob

NUM_DELIVERIES = 3
BATCH_ROWS_PER_CORE = 2_000_000


def replay_reports(
    job: StreamJob, tables: Sequence[DataFrame], deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the report tables together in ``reported_at`` order and return the job's result."""
    input_dirs = [f"{job.folder}/inbox/{i}" for i in range(len(tables))]
    report_times = reduce(
        DataFrame.union, (table.select("reported_at") for table in tables)
    )
    with _override_replay_settings(job.spark):
        for period_filter in _build_period_filters(
            report_times, _get_delivery_count(report_times, deliveries)
        ):
            for table, path in zip(tables, input_dirs):
                table.filter(period_filter).write.mode("append").parquet(path)
            job.catch_up(
                *(
                    job.spark.readStream.schema(t.schema).parquet(path)
                    for t, path in zip(tables, input_dirs)
                )
            )
    return job.read()


def replay_files(
    job: StreamJob, lines: DataFrame, feed: Feed, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the CSV files of a lines table in batches and return the job's result."""
    input_dir = f"{job.folder}/inbox"
    deliveries = _get_delivery_count(lines, deliveries)
    file_bucket = F.pmod(F.xxhash64("file_name"), F.lit(deliveries))
    for delivery in range(deliveries):
        write_lines_as_csv(lines.filter(file_bucket == delivery), feed, input_dir)
        job.catch_up(feed.read(job.spark.readStream.option("lineSep", "\n"), input_dir))
    return job.read()


def _get_delivery_count(df: DataFrame, min_deliveries: int) -> int:
    rows_per_batch = (
        BATCH_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return max(min_deliveries, math.ceil(df.count() / rows_per_batch))


def _build_period_filters(reports: DataFrame, count: int) -> Iterator[Column]:
    """Yield filters that split the entire timeline into periods with roughly equal report counts."""
    fractions = [i / count for i in range(count)]
    quantiles = (
        reports.agg(F.percentile_approx("reported_at", fractions, 300 * count)).first()[
            0
        ]
        or []
    )
    start_filters = [
        F.col("reported_at") >= timestamp_ntz_literal(boundary)
        for boundary in sorted(set(quantiles[1:]))
    ]
    for current_started, next_started in pairwise(
        [F.lit(True), *start_filters, F.lit(False)]
    ):
        yield current_started & ~next_started


def _override_replay_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies the Spark settings for a replay.

    AQE cannot tune a stateful stream, so shuffle partitions default to one per core unless already set.
    No-data micro-batches are disabled, so expired state is evicted with the next delivery instead.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    return session_settings(
        spark,
        {
            partitions_key: spark.conf.get(partitions_key, None)
            or str(spark.sparkContext.defaultParallelism),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        },
    )
