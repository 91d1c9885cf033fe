"""Running aggregates and run merging without a single window over a key's full history.

A window partitioned by key alone sorts all rows of a hot key in one task. These operators process
days in parallel, and only one or two summary rows per day pass through a window over the key.
Rows must have non-null keys and a non-null timestamp ``at``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY, time_bin

Aggregate = Callable[[str], Column]


def compute_running_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Aggregate rows per key and timestamp, and add each aggregate over all earlier timestamps as ``<name>_before``.

    ``aggregates`` maps columns to ``F.sum`` (0 before the first row) or ``F.max`` (null before it).
    """
    with_day = df.withColumn("_day", time_bin("at", DAY))
    per_timestamp = with_day.groupBy("_day", *keys, "at").agg(
        *_build_aggregate_columns(aggregates)
    )

    # Seed each day with a null-timestamp row that carries over the aggregates of all prior days.
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        with_day.groupBy("_day", *keys)
        .agg(*_build_aggregate_columns(aggregates))
        .withColumns(
            {
                name: aggregate(name).over(prior_days)
                for name, aggregate in aggregates.items()
            }
        )
    )

    day_window = Window.partitionBy("_day", *keys).orderBy(F.asc_nulls_first("at"))
    prior_rows = day_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_timestamp.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {
                f"{name}_before": aggregate(name).over(prior_rows)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("at IS NOT NULL")
        .fillna(
            0,
            [
                f"{name}_before"
                for name, aggregate in aggregates.items()
                if aggregate is F.sum
            ],
        )
        .drop("_day")
    )


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    is_start_col: str,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Aggregate each run of consecutive rows, where the boolean ``is_start_col`` marks the first row of a run.

    Start rows sort last among rows with the same timestamp. ``aggregates`` maps columns to ``F.sum``,
    ``F.min`` or ``F.max``. A day's first and last runs may cross midnight, so they are merged in one
    window partition per key (null ``_lane``); all other runs stay partitioned by day.
    """
    day_window = Window.partitionBy("_day", *keys)
    daily_runs = (
        df.withColumn("_day", time_bin("at", DAY))
        .withColumn(
            "_run",
            F.count_if(is_start_col).over(day_window.orderBy("at", is_start_col)),
        )
        .groupBy("_day", *keys, "_run")
        .agg(*_build_aggregate_columns(aggregates))
        .withColumn("_last_run", F.max("_run").over(day_window))
        .withColumn("_lane", F.expr("IF(_run IN (0, _last_run), NULL, _day)"))
    )
    merge_window = Window.partitionBy("_lane", *keys).orderBy("_day", "_run")
    return (
        daily_runs.withColumn(
            "_stitched", F.count_if(F.col("_run") > 0).over(merge_window)
        )
        .groupBy("_lane", *keys, "_stitched")
        .agg(*_build_aggregate_columns(aggregates))
        .drop("_lane", "_stitched")
    )


def _build_aggregate_columns(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    return [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
