"""Compare interval operators with brute-force results on random spans of varying length with many ties."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY, HOUR
from eventimpact.operators import joins, running, timeline
from eventimpact.operators.best_span import build_best_span_timeline
from eventimpact.operators.interval_join import INTERVAL_JOIN_BINS, join_points_to_spans
from eventimpact.operators.joins import fits_broadcast, join_in_buckets
from eventimpact.operators.peaks import compute_peak_overlap
from eventimpact.operators.span_totals import with_covered_time, sum_points_within_spans
from eventimpact.operators.spans import DAY_BINS
from eventimpact.session import session_settings
from tests.comparison import assert_rows_equal

SLOT_CYCLE_LENGTH = DAY_BINS.width * DAY_BINS.slots
_random = Random(7)


def _instant() -> int:
    """Return a random timestamp at or next to a bin boundary, before or after 1970, often offset by whole slot cycles."""
    return (
        _random.choice([-1, 0, 0, 2]) * SLOT_CYCLE_LENGTH
        + _random.randrange(-60, 60) * HOUR
        + _random.choice([0, 0, 1, -1])
    )


def _make_span(span_id: int) -> Row:
    start = _instant()
    length = _random.choice([0, 1, HOUR, HOUR, 2 * HOUR, 5 * HOUR, DAY])
    key = _random.choice("aab")
    if span_id % 40 == 0:
        key = "b"
        length = _random.choice(
            [
                SLOT_CYCLE_LENGTH - HOUR,
                SLOT_CYCLE_LENGTH,
                SLOT_CYCLE_LENGTH + DAY,
                3 * SLOT_CYCLE_LENGTH,
            ]
        )
    return Row(
        span_id=span_id,
        key=key,
        span_start=start,
        span_end=start + length,
        level=_random.randrange(3),
    )


SPANS = [_make_span(span_id) for span_id in range(160)]
POINTS = [
    Row(point_id=point_id, key=_random.choice("aabc"), at=_instant())
    for point_id in range(600)
]
POINTS += [Row(point_id=-1, key=None, at=0), Row(point_id=-2, key="a", at=None)]


def holds(span: Row, point: Row) -> bool:
    return (
        span.key == point.key
        and point.at is not None
        and span.span_start <= point.at <= span.span_end
    )


def over(point: Row) -> list[Row]:
    return [span for span in SPANS if holds(span, point)]


@pytest.fixture(scope="module")
def spans(spark):
    return spark.createDataFrame(SPANS)


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS)


@pytest.fixture(params=["small", "large", "salted", "busy"])
def every_load(request, monkeypatch):
    """Patch thresholds so the same rows exercise the broadcast, shuffle, salting and busy-day splitting paths."""
    if request.param in ("large", "salted"):
        monkeypatch.setattr(timeline, "BROADCAST_LIMIT_BYTES", 0)
    if request.param == "salted":
        monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    if request.param == "busy":
        monkeypatch.setattr(timeline, "BUSY_DAY_SPANS", 12)


@pytest.mark.parametrize("broadcast", [False, True, None])
def test_join_returns_each_pair_once_and_keeps_unmatched_points(
    points, spans, broadcast
):
    joined_df = join_points_to_spans(
        points, spans, ["key"], F.col("at"), broadcast=broadcast
    )
    expected = [
        (point.point_id, span and span.span_id)
        for point in POINTS
        for span in over(point) or [None]
    ]
    assert_rows_equal(joined_df.select("point_id", "span_id"), expected)


def test_broadcast_check_accounts_for_bin_expansion(spark):
    def make_binned_span(length):
        return INTERVAL_JOIN_BINS.spread(
            spark.createDataFrame([Row(key="a", span_start=0, span_end=length)])
        )

    assert fits_broadcast(make_binned_span(HOUR), limit_bytes=1000)
    assert not fits_broadcast(make_binned_span(30 * DAY), limit_bytes=1000)


def test_broadcast_check_accounts_for_string_size(spark):
    assert not fits_broadcast(
        spark.createDataFrame([Row(key="a" * 1000)]), limit_bytes=1000
    )


def test_bucket_join_does_not_match_on_hash_collisions(spark):
    """The hash function skips nulls, so these distinct keys map to the same bucket."""
    df = spark.createDataFrame([(1, None), (None, 1)], "a bigint, b bigint")
    assert join_in_buckets(
        df, df.withColumn("n", F.lit(1)), ["a", "b"], "n = 1", how="inner"
    ).isEmpty()


def test_bucket_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="id"):
        join_in_buckets(
            spark.range(1),
            spark.range(1).selectExpr("int(id) AS id"),
            ["id"],
            "true",
            how="inner",
        )


@pytest.mark.usefixtures("every_load")
def test_count_timeline(points, spans):
    counts_df = timeline.build_count_timeline(
        spans, ["key"], "n", {"top": "level = 2"}
    ).look_up(points, F.col("at"))
    expected = [
        (p.point_id, len(over(p)), sum(span.level == 2 for span in over(p)))
        for p in POINTS
    ]
    assert_rows_equal(counts_df.select("point_id", "n", "top").fillna(0), expected)


@pytest.mark.usefixtures("every_load")
def test_split_timeline_returns_one_row_per_point_and_matching_group(points, spans):
    counts_df = timeline.build_count_timeline(
        spans, ["key"], "n", {}, split_by=["level"]
    ).look_up(points, F.col("at"))
    level_counts = {
        p.point_id: Counter(span.level for span in over(p)) or {None: None}
        for p in POINTS
    }
    expected = [
        (point_id, *level_count)
        for point_id, counts in level_counts.items()
        for level_count in counts.items()
    ]
    assert_rows_equal(counts_df.select("point_id", "level", "n"), expected)


def test_coverage_timeline(points, spans):
    coverage_df = (
        timeline.build_coverage_timeline(spans, ["key"])
        .stored()
        .look_up(points, F.col("at"))
    )
    assert_rows_equal(
        coverage_df.select("point_id", "covered"),
        [(p.point_id, bool(over(p)) or None) for p in POINTS],
    )


@pytest.mark.usefixtures("every_load")
def test_max_end_timeline_returns_latest_end_within_lookback(points, spans):
    def get_max_end(point):
        started_spans = (
            s
            for s in SPANS
            if s.key == point.key and point.at is not None and s.span_start <= point.at
        )
        return max(
            (
                span.span_end
                for span in started_spans
                if point.at <= span.span_end + 3 * HOUR
            ),
            default=None,
        )

    max_end_df = timeline.build_max_end_timeline(
        spans, ["key"], memory=3 * HOUR
    ).look_up(points, F.col("at"))
    assert_rows_equal(
        max_end_df.select("point_id", "reach"),
        [(point.point_id, get_max_end(point)) for point in POINTS],
    )


def test_count_timeline_is_exact_on_high_volume_day(spark):
    """A cross join of these points and spans would require 90 billion comparisons."""
    num_rows, step = 300_000, 10_000
    points_df = spark.range(num_rows).selectExpr(
        "id", "'a' AS key", f"id * {step} AS at"
    )
    spans_df = points_df.selectExpr(
        "key", "at AS span_start", f"at + {num_rows // 2 * step} - 2 AS span_end"
    )
    counts_df = timeline.build_count_timeline(spans_df, ["key"], "n", {}).look_up(
        points_df, F.col("at")
    )
    assert counts_df.filter(f"n = least(id + 1, {num_rows // 2})").count() == num_rows


@pytest.mark.parametrize("batch_rows", ["50", "10000"])
def test_best_span_timeline_is_independent_of_arrow_batch_size(
    spark, points, spans, batch_rows
):
    best_timeline = build_best_span_timeline(
        spans, ["key"], [F.col("level"), -F.col("span_id")], ["span_id"], "n"
    )
    best_spans = [
        max(over(point), key=lambda span: (span.level, -span.span_id), default=None)
        for point in POINTS
    ]
    expected = [
        (p.point_id, best and best.span_id, len(over(p)) or None)
        for p, best in zip(POINTS, best_spans)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_rows_equal(
            best_timeline.look_up(points, F.col("at")).select(
                "point_id", "span_id", "n"
            ),
            expected,
        )


def test_covered_time_counts_overlaps_once(spans):
    def compute_covered_time(period):
        total, cursor = 0, period.span_start
        for span in sorted(
            (s for s in SPANS[80:] if s.key == period.key), key=lambda s: s.span_start
        ):
            start = max(span.span_start, cursor)
            end = min(span.span_end, period.span_end)
            total = total + max(end - start, 0)
            cursor = max(cursor, end)
        return total

    coverage_df = with_covered_time(
        spans.filter("span_id < 80"), spans.filter("span_id >= 80"), ["key"]
    )
    assert_rows_equal(
        coverage_df.select("span_id", "covered_micros"),
        [(span.span_id, compute_covered_time(span)) for span in SPANS[:80]],
    )


@pytest.mark.parametrize("limit", ["BROADCAST_LIMIT_BYTES", "BUSY_DAY_SPANS"])
def test_covered_time_is_unchanged_by_shuffle_or_busy_day_splitting(
    spans, monkeypatch, limit
):
    monkeypatch.setattr(timeline, limit, 1)
    test_covered_time_counts_overlaps_once(spans)


def test_running_aggregates_carry_forward_across_empty_days(spans):
    df = spans.selectExpr("key", "span_start AS at", "level", "span_end")
    aggregates_df = running.compute_running_aggregates(
        df, ["key"], {"level": F.sum, "span_end": F.max}
    )

    def aggregate_preceding(key, timestamp):
        preceding = [
            span for span in SPANS if span.key == key and span.span_start < timestamp
        ]
        return (
            key,
            timestamp,
            sum(span.level for span in preceding),
            max((span.span_end for span in preceding), default=None),
        )

    expected = {aggregate_preceding(span.key, span.span_start) for span in SPANS}
    assert_rows_equal(
        aggregates_df.select("key", "at", "level_before", "span_end_before"), expected
    )


@pytest.mark.parametrize("run_length", [1, 3, 40])
def test_runs_are_merged_across_day_boundaries(spark, run_length):
    rows = [
        (key, (n - 60) * 5 * HOUR, n % run_length == 0, n, 1)
        for key in "ab"
        for n in range(120)
    ]
    df = spark.createDataFrame(
        rows, "key string, at bigint, opens boolean, first bigint, size bigint"
    )
    runs_df = running.merge_runs(df, ["key"], "opens", {"first": F.min, "size": F.sum})
    assert_rows_equal(
        runs_df,
        [
            (key, first, run_length)
            for key in "ab"
            for first in range(0, 120, run_length)
        ],
    )


@pytest.mark.usefixtures("every_load")
def test_sum_points_within_spans(points, spans):
    sums_df = sum_points_within_spans(spans, points, ["key"], ["point_id"])
    expected = [
        (span.span_id, sum(point.point_id for point in POINTS if holds(span, point)))
        for span in SPANS
    ]
    assert_rows_equal(sums_df.select("span_id", "point_id"), expected)


@pytest.mark.parametrize("stretches", ["1", "50"])
def test_peak_overlap_is_independent_of_partition_count(spark, spans, stretches):
    def find_peak(key):
        starts = sorted(span.span_start for span in SPANS if span.key == key)
        peak_start = max(
            starts, key=lambda timestamp: len(over(Row(key=key, at=timestamp)))
        )
        return key, len(over(Row(key=key, at=peak_start))), peak_start

    concurrent_df = spark.range(90).selectExpr("id", "'c'", "5L", "6L", "0L")
    settings = {
        "spark.sql.shuffle.partitions": stretches,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_rows_equal(
            compute_peak_overlap(spans.union(concurrent_df), ["key"], "span_id"),
            [find_peak("a"), find_peak("b"), ("c", 90, 5)],
        )
