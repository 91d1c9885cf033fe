"""Flatten overlapping spans into non-overlapping segments with a sweep-line algorithm.

Most point-in-time lookups need only an aggregate of the spans, such as a count or a maximum. A
timeline provides it with one match per point, whereas a join to the spans would return one row per span.
Each key's spans are swept per day, so a hot key can be spread over as many tasks as it has days.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY
from eventimpact.functions.columns import all_not_null
from eventimpact.operators.interval_join import join_within_slots
from eventimpact.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    fits_broadcast,
    estimate_row_bytes,
)
from eventimpact.operators.spans import DAY_BINS, CyclicTimeBins, explode_span_edges
from eventimpact.scratch import materialize

# A point is compared with every span of the same key and day. A day with more spans than this is *busy* (skewed).
BUSY_DAY_SPANS = 128

# A busy day is split into as many equal ``_parts`` as it has segments, which roughly doubles its row count.
_DAY_PARTS = CyclicTimeBins(
    "_day_part", width=f"({DAY} DIV _parts + 1)", slots="_parts"
)

# Estimated size of a segment's bounds and numeric values, excluding its keys.
_SEGMENT_BYTES = 72

# Target size of the segments that one sweep task produces. The task needs a few times as much memory.
SWEEP_TASK_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Timeline:
    """A lookup table of ``segments``: spans with values that are disjoint within each key and ``day_slot``.

    A segment is valid only for the days in its slot, even if its bounds extend beyond them. ``small``
    means the segments were measured as small enough to broadcast. ``busy_days`` lists the skewed days
    that are split into parts, if any.
    """

    segments: DataFrame
    keys: Sequence[str]
    small: bool = False
    busy_days: DataFrame | None = None

    def look_up(
        self,
        points: DataFrame,
        at: Column,
        *,
        how: str = "left",
        distinct: bool = False,
    ) -> DataFrame:
        """Join each point to the values in effect at time ``at``, or nulls. ``points`` may be a streaming DataFrame.

        Unless the points are known to be ``distinct``, they are first checked for skew caused by duplicates.
        """
        binned_points = DAY_BINS.place(points.withColumn("_at", at), "_at")
        slot_cols = [DAY_BINS.column]
        if self.busy_days is not None:
            slot_cols.append(_DAY_PARTS.column)
            binned_points = _DAY_PARTS.place(
                _with_day_part_counts(binned_points, self.busy_days), "_at"
            ).select(*points.columns, "_at", *slot_cols)
        return join_within_slots(
            binned_points,
            self.segments,
            self.keys,
            slot_cols,
            how=how,
            broadcast=self.small,
            salt_hot=not distinct,
        )

    def stored(self) -> "Timeline":
        """Materialize the timeline and check whether it can be broadcast, for reuse across streaming micro-batches."""
        segments = materialize(self.segments, "timeline")
        return replace(
            self, segments=segments, small=self.small or fits_broadcast(segments)
        )


class DailySpanStats(NamedTuple):
    """Whether any key has a busy day, and the estimated ``size`` in bytes at two segments per fragment."""

    is_busy: bool
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast limit."""
        return self.size <= BROADCAST_LIMIT_BYTES


def compute_daily_span_stats(
    fragments: DataFrame, keys: Sequence[str]
) -> DailySpanStats:
    """Count span fragments per key and day, to choose the sweep and join strategies."""
    daily_counts = fragments.groupBy(DAY_BINS.column, *keys).count()
    size = 2 * F.col("count") * (estimate_row_bytes(daily_counts) + _SEGMENT_BYTES)
    max_count, total_size = daily_counts.agg(F.max("count"), F.sum(size)).first()
    return DailySpanStats(
        is_busy=(max_count or 0) > BUSY_DAY_SPANS, size=total_size or 0
    )


def build_timeline(
    fragments: DataFrame,
    keys: Sequence[str],
    sweep: Callable[[DataFrame], DataFrame],
    split_by: Sequence[str] = (),
) -> Timeline:
    """Measure ``fragments`` and apply ``sweep`` to turn them into segments, at most two per fragment.

    A sweep first aggregates identical fragments or edges and then sorts them within each day. Without
    busy days, both steps share one shuffle. Otherwise the aggregation keeps its own shuffle, so that
    duplicates are combined map-side before they reach a single task, and the busy days are split into parts.
    """
    fragments = fragments.filter(all_not_null(*keys))
    stats = compute_daily_span_stats(fragments, [*keys, *split_by])
    if not stats.is_busy:
        # AQE would size the partitions by compressed bytes, and fragments compress extremely well.
        num_partitions = max(
            fragments.sparkSession.sparkContext.defaultParallelism,
            stats.size // SWEEP_TASK_BYTES + 1,
        )
        group_cols = [DAY_BINS.column, *keys, *split_by]
        partitioned = (
            fragments.repartition(*group_cols)
            if stats.is_small
            else fragments.repartition(num_partitions, *group_cols)
        )
        return Timeline(sweep(partitioned), keys, small=stats.is_small)

    segments = materialize(sweep(fragments), "timeline")
    busy_day_counts = (
        segments.groupBy(DAY_BINS.column, *keys)
        .count()
        .filter(F.col("count") > BUSY_DAY_SPANS)
    )
    busy_days = materialize(
        busy_day_counts.withColumnRenamed("count", "_parts"), "busy-days"
    )
    segments = _DAY_PARTS.spread(_with_day_part_counts(segments, busy_days)).select(
        *segments.columns, _DAY_PARTS.column
    )
    return Timeline(segments, keys, small=fits_broadcast(segments), busy_days=busy_days)


def build_sum_timeline(
    fragments: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, str],
    split_by: Sequence[str] = (),
) -> Timeline:
    """Build a timeline of the summed ``weights`` of active fragments, omitting segments where every sum is 0.

    Each ``split_by`` group is summed separately, so a lookup returns one row per group that covers the point.
    """
    group_cols = [DAY_BINS.column, *keys, *split_by]
    ordered_window = Window.partitionBy(*group_cols).orderBy("at")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def sweep(df: DataFrame) -> DataFrame:
        deltas = (
            explode_span_edges(df, group_cols, weights)
            .groupBy(*group_cols, "at")
            .agg(*(F.sum(c).alias(c) for c in weights))
        )
        return deltas.select(
            *group_cols,
            F.col("at").alias("span_start"),
            (F.lead("at").over(ordered_window) - 1).alias("span_end"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in weights),
        ).filter(" OR ".join(f"{name} != 0" for name in weights))

    return build_timeline(fragments, keys, sweep, split_by)


def build_count_timeline(
    spans: DataFrame,
    keys: Sequence[str],
    total: str,
    subsets: Mapping[str, str],
    split_by: Sequence[str] = (),
) -> Timeline:
    """Build a timeline of active span counts, overall (column ``total``) and for each condition in ``subsets``."""
    return build_sum_timeline(
        DAY_BINS.cut(spans), keys, {total: "1", **subsets}, split_by
    )


def build_max_end_timeline(
    spans: DataFrame, keys: Sequence[str], memory: int
) -> Timeline:
    """Build a timeline of ``reach``, the latest end of any span started so far, kept ``memory`` microseconds past it."""
    group_cols = [DAY_BINS.column, *keys]
    ordered_window = Window.partitionBy(*group_cols).orderBy("span_start")
    max_end = F.max("reach").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def sweep(df: DataFrame) -> DataFrame:
        starts = df.groupBy(*group_cols, "span_start").agg(
            F.max("reach").alias("reach")
        )
        segment_end = F.least(
            F.lead("span_start").over(ordered_window) - 1, max_end + memory
        )
        return starts.select(
            *group_cols,
            "span_start",
            segment_end.alias("span_end"),
            max_end.alias("reach"),
        )

    extended_spans = spans.withColumns(
        {"reach": F.col("span_end"), "span_end": F.col("span_end") + memory}
    )
    return build_timeline(DAY_BINS.cut(extended_spans), keys, sweep)


def build_coverage_timeline(spans: DataFrame, keys: Sequence[str]) -> Timeline:
    """Build a timeline whose only value, ``covered``, is true wherever any span is active."""
    fragments = DAY_BINS.cut(spans)
    return build_timeline(
        fragments,
        keys,
        lambda df: merge_overlapping_spans(df, keys).withColumn("covered", F.lit(True)),
    )


def merge_overlapping_spans(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping fragments per key and day, using a session window with each fragment's length as the gap."""
    gap_seconds = F.expr("CAST(span_end + 1 - span_start AS DECIMAL(18, 0)) * 0.000001")
    session = F.session_window(
        F.timestamp_micros("span_start"), F.make_interval(secs=gap_seconds)
    )
    bounds = (
        "unix_micros(session_window.start) AS span_start",
        "unix_micros(session_window.end) - 1 AS span_end",
    )
    return (
        fragments.groupBy(DAY_BINS.column, *keys, session)
        .count()
        .selectExpr(DAY_BINS.column, *keys, *bounds)
    )


def _with_day_part_counts(df: DataFrame, busy_days: DataFrame) -> DataFrame:
    return df.join(busy_days, busy_days.drop("_parts").columns, "left").fillna(
        1, ["_parts"]
    )
