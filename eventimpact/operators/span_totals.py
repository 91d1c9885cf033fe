"""Per-span aggregates: time covered by other spans, and sums over the points within each span."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.columns import all_not_null
from eventimpact.operators.interval_join import join_within_slots
from eventimpact.operators.joins import join_in_buckets
from eventimpact.operators.spans import DAY_BINS, explode_span_edges, to_half_open_spans
from eventimpact.operators.timeline import (
    compute_daily_span_stats,
    merge_overlapping_spans,
    build_sum_timeline,
    build_timeline,
)
from eventimpact.scratch import materialize

_MAX_TIME_MICROS = 2**62


def with_covered_time(
    periods: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``covered_micros``, the time in each period covered by at least one span with the same keys.

    ``periods`` must be distinct rows with span columns. End bounds are exclusive here, so duration is
    end minus start. Overlapping spans are merged per day. Single-day periods stay as one row
    throughout; only multi-day periods are exploded by day and re-aggregated.
    """
    daily_spans = DAY_BINS.cut(to_half_open_spans(spans.filter(all_not_null(*keys))))
    merged_spans = materialize(merge_overlapping_spans(daily_spans, keys), "cover")
    stats = compute_daily_span_stats(merged_spans, keys)
    if stats.is_busy:
        return _compute_coverage_from_running_totals(periods, merged_spans, keys)

    day_keys = [*keys, DAY_BINS.column]
    merged_spans = merged_spans.selectExpr(
        *day_keys, "span_start AS _since", "span_end + 1 AS _until"
    )
    periods = materialize(periods, "periods")
    is_single_day = F.expr(
        f"pmod(span_start, {DAY_BINS.width}) + span_end - span_start <= {DAY_BINS.width}"
    )
    return _compute_single_day_coverage(
        periods.filter(is_single_day), merged_spans, day_keys, stats.is_small
    ).unionByName(
        _compute_multi_day_coverage(
            periods.filter(~is_single_day), merged_spans, day_keys, stats.is_small
        )
    )


def _compute_single_day_coverage(
    periods: DataFrame,
    merged_spans: DataFrame,
    day_keys: Sequence[str],
    broadcast: bool,
) -> DataFrame:
    """Compute coverage by joining each period to an array of its day's spans, avoiding a post-join aggregation."""
    spans_by_day = merged_spans.groupBy(*day_keys).agg(
        F.collect_list(F.struct("_since", "_until")).alias("_cover")
    )
    overlap_sql = (
        "greatest(least(_one._until, span_end) - greatest(_one._since, span_start), 0)"
    )
    coverage_sql = f"coalesce(aggregate(_cover, 0L, (_sum, _one) -> _sum + {overlap_sql}), 0) AS covered_micros"
    joined = join_in_buckets(
        DAY_BINS.place(periods, "span_start"),
        spans_by_day,
        day_keys,
        how="left",
        broadcast=broadcast,
    )
    return joined.selectExpr(*periods.columns, coverage_sql)


def _compute_multi_day_coverage(
    periods: DataFrame,
    merged_spans: DataFrame,
    day_keys: Sequence[str],
    broadcast: bool,
) -> DataFrame:
    """Explode each period by day, join it to the overlapping spans and sum the overlap durations."""
    join_condition = "_since < span_end AND span_start < _until"
    overlap_micros = DAY_BINS.time_in_slot(
        "greatest(_since, span_start)", "least(_until, span_end)"
    )
    return (
        join_in_buckets(
            DAY_BINS.spread(periods),
            merged_spans,
            day_keys,
            join_condition,
            how="left",
            broadcast=broadcast,
        )
        .groupBy(*periods.columns)
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("_since").isNotNull(), overlap_micros)), F.lit(0)
            ).alias("covered_micros")
        )
    )


def _compute_coverage_from_running_totals(
    periods: DataFrame, merged_spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute coverage when a day has too many merged spans for a pairwise join.

    For each day of a period, look up the running total of covered time at both endpoints, so the cost
    does not depend on how many spans lie between them.
    """
    day_window = Window.partitionBy(DAY_BINS.column, *keys).orderBy("span_start")
    prior_rows = day_window.rowsBetween(Window.unboundedPreceding, -1)

    def with_running_coverage(daily_spans: DataFrame) -> DataFrame:
        return daily_spans.withColumns(
            {
                "_before": F.sum(
                    DAY_BINS.time_in_slot("span_start", "(span_end + 1)")
                ).over(prior_rows),
                "_cover_start": F.col("span_start"),
                "_cover_end": F.col("span_end") + 1,
                "span_end": F.lead("span_start", default=_MAX_TIME_MICROS).over(
                    day_window
                )
                - 1,
            }
        )

    start_sql = "struct(span_start AS _instant, span_start AS _until, -1 AS _sign)"
    end_sql = "struct(span_end AS _instant, least(span_end + 1, _period.span_end) AS _until, 1 AS _sign)"
    daily_periods = DAY_BINS.cut(
        periods.withColumn("_period", F.struct(*periods.columns))
    )
    endpoints = daily_periods.selectExpr(
        "_period", *keys, f"inline(array({start_sql}, {end_sql}))"
    )
    timeline = build_timeline(merged_spans, keys, with_running_coverage)
    running_total = F.coalesce("_before", F.lit(0)) + DAY_BINS.time_in_slot(
        "_cover_start", "least(_until, _cover_end)"
    )
    return (
        DAY_BINS.place(
            timeline.look_up(endpoints, F.col("_instant"), distinct=True), "_instant"
        )
        .groupBy(*(f"_period.{name}" for name in periods.columns))
        .agg(
            F.coalesce(F.sum(F.col("_sign") * running_total), F.lit(0)).alias(
                "covered_micros"
            )
        )
    )


def sum_points_within_spans(
    spans: DataFrame, points: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each span, sum ``sum_cols`` over the points with the same keys whose timestamp ``at`` falls within it.

    The sums replace the span bounds, so spans must be unique on their remaining columns. ``spans`` is
    read several times. Spans with null keys, or with null or inverted bounds, get zeros.
    """
    group_cols = spans.drop("span_start", "span_end").columns
    daily_spans = DAY_BINS.cut(
        spans.filter(all_not_null(*keys)).filter("span_start <= span_end")
    )
    points = points.select(*keys, "at", *sum_cols)
    stats = compute_daily_span_stats(daily_spans, keys)
    if stats.is_busy:
        partial_sums = _compute_signed_running_totals(
            daily_spans, group_cols, points, keys, sum_cols
        )
    else:
        binned_points = DAY_BINS.place(points.withColumnRenamed("at", "_at"), "_at")
        partial_sums = join_within_slots(
            binned_points,
            daily_spans,
            keys,
            [DAY_BINS.column],
            how="inner",
            broadcast=stats.is_small,
            salt_hot=True,
        )
    return (
        partial_sums.unionByName(spans.select(*group_cols), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols))
    )


def _compute_signed_running_totals(
    daily_spans: DataFrame,
    group_cols: Sequence[str],
    points: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return two signed running totals per daily span that add up to the span's sums.

    Used when a day has too many spans for a pairwise join. Points are pre-aggregated per timeline
    segment, so only the span edges pass through the window.
    """
    day_keys = [DAY_BINS.column, *keys]
    timeline = build_sum_timeline(daily_spans, keys, {"_spans": "1"})
    timeline = replace(
        timeline, segments=timeline.segments.withColumn("_segment", F.col("span_start"))
    )
    matched_points = DAY_BINS.place(
        timeline.look_up(points, F.col("at"), how="inner"), "at"
    )

    edges = explode_span_edges(
        daily_spans, [DAY_BINS.column, *group_cols], {"_sign": "-1"}
    )
    prior_rows = (
        Window.partitionBy(*day_keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        matched_points.selectExpr(*day_keys, "_segment AS at", *sum_cols)
        .unionByName(edges.select(*day_keys, "at"), allowMissingColumns=True)
        .groupBy(*day_keys, "at")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *day_keys,
            "at",
            *(F.sum(name).over(prior_rows).alias(name) for name in sum_cols),
        )
    )
    signed_totals = [(F.col("_sign") * F.col(name)).alias(name) for name in sum_cols]
    return edges.join(running_totals, ["at", *day_keys]).select(
        *group_cols, *signed_totals
    )
