"""Binned range join between points in time and the spans that contain them.

Joining on the key alone would compare every point of a key with every span of that key, all in one
task. Adding the time bin to the join key distributes a hot key over as many tasks as it has bins,
and compares each point only with the spans in its bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from eventimpact.functions.clock import HOUR
from eventimpact.operators.joins import fits_broadcast, join_in_buckets
from eventimpact.operators.spans import CyclicTimeBins

# Few rain showers last longer than one bin, and the slots take more than five years to wrap around.
INTERVAL_JOIN_BINS = CyclicTimeBins("_slot", 6 * HOUR, slots=8192)


def join_points_to_spans(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    timestamp: Column,
    *,
    how: str = "left",
    broadcast: bool | None = None,
) -> DataFrame:
    """Join each point to every span that has the same ``keys`` and contains its ``timestamp``.

    The result has the point columns plus the span columns other than keys and bounds. A point belongs
    to one slot and a span appears at most once per slot, so no pair is duplicated and a left join keeps
    each unmatched point exactly once. Null keys and timestamps never match.

    If ``broadcast`` is None, the spans are measured and broadcast if they are small enough. When they
    are not broadcast, the points' hot buckets are salted.
    """
    binned_spans = INTERVAL_JOIN_BINS.spread(spans)
    binned_points = INTERVAL_JOIN_BINS.place(points.withColumn("_at", timestamp), "_at")
    if broadcast is None:
        broadcast = fits_broadcast(binned_spans)
    return join_within_slots(
        binned_points,
        binned_spans,
        keys,
        [INTERVAL_JOIN_BINS.column],
        how=how,
        broadcast=broadcast,
        salt_hot=True,
    )


def join_within_slots(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    slot_cols: Sequence[str],
    *,
    how: str,
    broadcast: bool,
    salt_hot: bool,
) -> DataFrame:
    """Join points to the spans containing their ``_at`` timestamp. Both sides must already have ``slot_cols``."""
    in_span = "_at >= span_start AND _at <= span_end"
    joined = join_in_buckets(
        points,
        spans,
        [*keys, *slot_cols],
        in_span,
        how=how,
        broadcast=broadcast,
        salt_hot=salt_hot,
    )
    return joined.drop("_at", *slot_cols, "span_start", "span_end")
