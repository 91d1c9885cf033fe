"""Build a timeline of the highest-ranked active span.

A running sum can count active spans, but cannot identify the next best when the top-ranked span ends.
That requires a range-maximum sweep, implemented in NumPy on rows that Spark has split by day and sorted.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.operators.spans import DAY_BINS
from eventimpact.operators.timeline import Timeline, build_timeline


def build_best_span_timeline(
    spans: DataFrame,
    keys: Sequence[str],
    merit: Sequence[Column],
    values: Sequence[str],
    total: str,
) -> Timeline:
    """Build a timeline of the ``values`` of the active span with the highest ``merit``, plus the active span count.

    Keys and values must not be null.
    """
    group = [DAY_BINS.column, *keys]
    rank = (
        F.row_number().over(Window.partitionBy(*group).orderBy("_best")).alias("_rank")
    )

    def sweep(daily_spans: DataFrame) -> DataFrame:
        ranked = (
            daily_spans.groupBy(*group, "span_start", "span_end")
            .agg(F.max("_best").alias("_best"), F.count("*").alias(total))
            .select(
                *group,
                "span_start",
                "span_end",
                *(f"_best.{name}" for name in values),
                total,
                rank,
            )
            .sortWithinPartitions(*group)
        )
        return ranked.mapInPandas(
            partial(_sweep_batches, group, total), ranked.drop("_rank").schema
        )

    candidates = spans.withColumn(
        "_best", F.struct(F.struct(*merit).alias("merit"), *values)
    )
    return build_timeline(DAY_BINS.cut(candidates), keys, sweep)


def _sweep_batches(
    group: list[str], total: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Sweep sorted batches, buffering the last group of each because it may continue in the next batch."""
    buffered = None
    for batch in batches:
        rows = pd.concat([buffered, batch], ignore_index=True)
        group_ids = rows.groupby(group, sort=False).ngroup().to_numpy()
        is_last_group = group_ids == group_ids[-1]
        buffered = rows[is_last_group]
        if not is_last_group.all():
            yield _sweep(rows[~is_last_group], group_ids[~is_last_group], total)
    if buffered is not None:
        yield _sweep(buffered, np.zeros(len(buffered), dtype=np.int64), total)


def _sweep(spans: pd.DataFrame, group_ids: np.ndarray, total: str) -> pd.DataFrame:
    """Split each group's timeline at every span boundary and select the highest-ranked span covering each segment."""
    timestamps, time_indices = np.unique(
        np.concatenate([spans["span_start"], spans["span_end"] + 1]),
        return_inverse=True,
    )
    boundaries, positions = np.unique(
        np.tile(group_ids, 2) * len(timestamps) + time_indices, return_inverse=True
    )
    starts, stops = np.split(positions, 2)

    active_counts = np.zeros(len(boundaries), dtype=np.int64)
    np.add.at(active_counts, starts, spans[total].to_numpy())
    np.subtract.at(active_counts, stops, spans[total].to_numpy())
    active_counts = active_counts.cumsum()

    rank_order = np.argsort(spans["_rank"].to_numpy(), kind="stable")
    covered = np.flatnonzero(active_counts)
    best_indices = rank_order[
        _find_last_covering_range(
            starts[rank_order], stops[rank_order], len(boundaries)
        )[covered]
    ]
    boundary_times = timestamps[boundaries % len(timestamps)]
    segments = spans.iloc[best_indices].drop(columns="_rank")
    return segments.assign(
        span_start=boundary_times[covered],
        span_end=boundary_times[covered + 1] - 1,
        **{total: active_counts[covered]},
    )


def _find_last_covering_range(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return the index of the last range ``[start, stop)`` that contains each position below ``size``.

    Each range is the union of two blocks of power-of-two length, as in a sparse table. Blocks are
    processed from longest to shortest, and each propagates its maximum index to its two halves.
    """
    levels = np.log2(stops - starts).astype(np.int64)
    max_indices = np.full(size, -1)
    for level in range(levels.max(), -1, -1):
        block_size = 1 << level
        max_indices[block_size:] = np.maximum(
            max_indices[block_size:], max_indices[:-block_size]
        )
        range_indices = np.flatnonzero(levels == level)
        np.maximum.at(max_indices, starts[range_indices], range_indices)
        np.maximum.at(max_indices, stops[range_indices] - block_size, range_indices)
    return max_indices
