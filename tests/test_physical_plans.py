"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from eventimpact.catalog import all_queries
from eventimpact.functions.clock import DAY
from eventimpact.operators import timeline
from eventimpact.operators.interval_join import join_points_to_spans
from eventimpact.operators.partitioning import repartition_for_parallelism
from eventimpact.operators.span_totals import with_covered_time
from eventimpact.reports import queries as reports
from eventimpact.session import session_settings
from eventimpact.store import queries as store
from eventimpact.studies.timing import compute_onset_profile
from tests.comparison import get_physical_plan, count_exchanged_rows
from tests.made_up import rain, traffic


def test_city_report_pushes_down_filters_prunes_columns_and_scans_traffic_once(
    spark, awkward_dir
):
    plan = get_physical_plan(reports.city_report(spark, awkward_dir))
    traffic_schemas = [
        schema
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        if "severity:int" in schema
    ]
    assert traffic_schemas == [
        "type:string,severity:int,start_time:timestamp_ntz,city:string"
    ]
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 3 and all(
        "In(city, [Aville,Bville,Cville])" in filters for filters in pushed_filters
    )
    assert sum("EqualTo(type,Rain)" in filters for filters in pushed_filters) == 2


def test_rain_is_broadcast_only_within_size_limit(spark, awkward_dir, monkeypatch):
    assert "SortMergeJoin" not in get_physical_plan(
        reports.rain_proportions(spark, awkward_dir)
    )
    monkeypatch.setattr(timeline, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" not in get_physical_plan(
        reports.rain_proportions(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_rain_impact",
        "rain_onset_profile",
        "time_since_rain",
        "matched_week_control",
        "rain_label_audit",
    ],
)
def test_small_weather_table_avoids_shuffle_join(spark, awkward_dir, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin",
            get_physical_plan(all_queries()[name](spark, awkward_dir)),
        )


def test_busy_day_splitting_limits_segments_per_bin(spark):
    spans_df = spark.range(8000).selectExpr(
        "'a' AS key", "id * 10000000 AS span_start", "span_start + 9 AS span_end"
    )
    segments_df = timeline.build_coverage_timeline(spans_df, ["key"]).segments
    assert (
        segments_df.groupBy("day_slot", "_day_part")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3
    )


def test_covered_time_shuffles_single_day_periods_once(spark, monkeypatch):
    monkeypatch.setattr(timeline, "BROADCAST_LIMIT_BYTES", 0)
    periods_df = spark.range(900).selectExpr(
        "id", "'a' AS key", "id * 1000 AS span_start", "span_start + 500 AS span_end"
    )
    assert (
        900
        <= count_exchanged_rows(
            with_covered_time(periods_df, periods_df.filter("id < 10"), ["key"])
        )
        < 1000
    )


def test_onsets_on_low_volume_days_are_not_replicated_per_offset(
    traffic_of, weather_of
):
    weather_df = weather_of(
        *(rain(f"{24 * day}:10", f"{24 * day}:20") for day in range(200))
    )
    assert (
        200
        <= count_exchanged_rows(
            compute_onset_profile(traffic_of(traffic("1:00")), weather_df, ["Accident"])
        )
        < 4 * 200
    )


def test_sweep_parallelism_scales_with_timeline_size(spark, monkeypatch):
    monkeypatch.setattr(timeline, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(timeline, "SWEEP_TASK_BYTES", 200_000)
    spans_df = spark.range(40_000).selectExpr(
        "id AS key", "0L AS span_start", "9L AS span_end"
    )
    partition_counts_df = (
        timeline.build_count_timeline(spans_df, ["key"], "n", {})
        .segments.groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 40_000 and max_partition_rows < 1200


def test_aqe_skew_join_splits_distinct_points_with_same_timestamp(spark, monkeypatch):
    monkeypatch.setattr(timeline, "BROADCAST_LIMIT_BYTES", 0)
    points_df = spark.range(90_000, numPartitions=8).selectExpr(
        "'a' AS key", f"IF(id % 3 = 0, 0, id * {DAY}) AS at", "id"
    )
    spans_df = spark.range(100).selectExpr(
        "'a' AS key", f"id * {DAY} AS span_start", f"id * {DAY} AS span_end"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_settings):
        coverage_df = timeline.build_coverage_timeline(spans_df, ["key"]).look_up(
            points_df, F.col("at"), distinct=True
        )
        totals_df = coverage_df.agg(F.count("covered"), F.max("id"))
        assert totals_df.collect() == [(30_066, 89_999)]
    assert "SortMergeJoin(skew=true)" in get_physical_plan(totals_df)


def test_join_salts_skewed_duplicates_and_returns_each_pair_once(spark):
    ids_df = spark.range(
        300_000, numPartitions=22 * spark.sparkContext.defaultParallelism
    )
    points_df = ids_df.selectExpr("'a' AS key", f"IF(id % 3 = 0, 0, id * {DAY}) AS at")
    spans_df = spark.range(2).selectExpr(
        "'a' AS key", "0L AS span_start", f"id * {DAY} AS span_end", "id AS span_id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_points_to_spans(
            points_df, spans_df, ["key"], F.col("at"), broadcast=False
        )
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("span_id"))
            .collect()
        )
    _, row_counts, match_counts = zip(*partition_counts)
    assert (sum(row_counts), sum(match_counts)) == (400_000, 200_001)
    assert max(row_counts) < 100_000


def test_view_documents_limits_each_collection_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(store.view_documents(spark, awkward_dir)),
    )


def test_repartitions_only_tables_with_fewer_files_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in sorted({1, num_cores}):
        path = str(tmp_path / str(num_files))
        spark.range(1000, numPartitions=num_files).write.parquet(path)
        assert (
            "Exchange"
            in get_physical_plan(
                repartition_for_parallelism(spark.read.parquet(path), "id")
            )
        ) == (num_files < num_cores)
