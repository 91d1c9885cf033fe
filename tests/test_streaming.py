"""Tests for streaming behaviour the SQL comparison cannot cover: mid-batch failures, batch sizes and state eviction."""

from datetime import datetime

import pytest

from eventimpact.definitions import get_sql_definition
from eventimpact.scope import ReportScope
from eventimpact.session import session_settings
from eventimpact.sources.tables import Tables
from eventimpact.streaming import queries, replay
from eventimpact.streaming.event_time import CongestionEpisodes
from eventimpact.streaming.feed_cleaning import ReportRouter
from eventimpact.streaming.live_tables import (
    AccidentSurges,
    LiveCityReport,
    LiveDistribution,
)
from eventimpact.streaming.rain_join import LiveRainJoin
from eventimpact.streaming.replay import replay_reports
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.faults import stop_at_commit
from tests.made_up import parse_time, rain, traffic


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def deliver(job, *input_dfs):
    """Append each DataFrame to its input directory, process all available data, and return the job's state row count."""
    streams = []
    for index, df in enumerate(input_dfs):
        input_dir = f"{job.folder}/inbox/{index}"
        df.coalesce(1).write.mode("append").parquet(input_dir)
        streams.append(job.spark.readStream.schema(df.schema).parquet(input_dir))
    return sum(
        state.numRowsTotal
        for query in job.catch_up(*streams)
        for state in query.lastProgress.stateOperators
    )


def make_congestion_report(start, **overrides):
    return traffic(start, type="Congestion", street="Main St", **overrides)


def test_event_revision_is_applied_once_when_batch_is_retried(
    spark, traffic_of, tmp_path
):
    job = LiveDistribution(spark, str(tmp_path))
    original = traffic("10:00", severity=1)
    deliver(job, traffic_of(original, traffic("10:00", type=None, severity=None)))
    with stop_at_commit(0):
        deliver(
            job,
            traffic_of(original | {"severity": 3, "reported_at": parse_time("11:00")}),
        )
    deliver(job, traffic_of(original))
    assert_rows_equal(job.read(), [("Accident", 3, 1), (None, None, 1)])


def test_failure_between_state_and_table_commits_does_not_double_count(
    spark, traffic_of, weather_of, tmp_path
):
    job = LiveCityReport(
        spark,
        str(tmp_path),
        weather_of(rain("10:00", "11:00")),
        ReportScope(cities=("Aville",)),
    )
    deliver(job, traffic_of(traffic("10:30", severity=4)))
    with stop_at_commit(0):
        deliver(job, traffic_of(traffic("10:40", severity=2)))
    deliver(job, traffic_of(traffic("12:00", severity=1)))
    assert_rows_equal(job.read(), [("Aville", "Accident", 1, 1.0, 2, 3.0, 2.0)])


def test_router_drops_duplicates_regardless_of_lateness(spark, traffic_of, tmp_path):
    job = ReportRouter(spark, str(tmp_path))
    on_time = traffic("0:00", reported_at=parse_time("24:00"))
    late = traffic("0:00", reported_at=parse_time("24:00:01"))
    deliver(job, traffic_of(on_time, on_time, late, traffic("9000:00")))
    deliver(job, traffic_of(on_time, late, traffic(None)))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "main")).select("route"), [("on_time",)] * 2
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "side")).select("route"),
        [("late",), ("undated",)],
    )
    assert (
        job.read().columns
        == spark.read.parquet(str(tmp_path / "main")).columns
        == [*traffic_of().columns, "route"]
    )
    assert any(
        tmp_path.glob("checkpoints/main/state/**/*.changelog")
    ), "the state is not in RocksDB"


def test_router_deduplicates_rows_with_nulls_without_tracking_state_row_count(
    spark, traffic_of, tmp_path
):
    job = ReportRouter(spark, str(tmp_path))
    rows_with_nulls = [
        traffic("1:00", event_id=None),
        traffic("1:00", event_id=1, reported_at=None),
        traffic(None, event_id=1),
    ]
    assert (
        deliver(job, traffic_of(*rows_with_nulls, *rows_with_nulls)) <= 0
    ), "counting the state looks up each new key twice"
    deliver(job, traffic_of())
    deliver(job, traffic_of(*rows_with_nulls))
    assert_rows_equal(
        job.read().select("event_id", "route"),
        [(None, "on_time"), (1, "on_time"), (1, "undated")],
    )


def test_surge_alert_is_updated_when_revised_accident_matches_rain(
    spark, traffic_of, weather_of, tmp_path
):
    job = AccidentSurges(spark, str(tmp_path), weather_of(rain("10:20", "10:25")))
    accidents = [traffic("10:00"), traffic("10:30"), traffic("10:59:59")]
    deliver(job, traffic_of(*accidents))
    assert_rows_equal(job.read(), [("Aville", parse_time("10:00"), 3, 0)])
    deliver(
        job,
        traffic_of(
            accidents[0],
            accidents[1]
            | {"start_time": parse_time("10:25"), "reported_at": parse_time("99:00")},
        ),
    )
    assert_rows_equal(job.read(), [("Aville", parse_time("10:00"), 3, 1)])


def test_rain_join_buffers_both_sides_and_evicts_expired_state(
    spark, traffic_of, weather_of, tmp_path
):
    job = LiveRainJoin(spark, str(tmp_path))
    long_rain = rain("0:00", "900:00", event_id=1, city="Bville")
    early_traffic = traffic("47:00", event_id=3, reported_at=parse_time("23:00"))
    deliver(
        job,
        traffic_of(traffic("0:00", event_id=1), early_traffic),
        weather_of(long_rain),
    )
    assert job.waiting().count() == 3

    late_rain = rain("0:00", "0:00", event_id=2, reported_at=parse_time("24:00"))
    deliver(
        job,
        traffic_of(traffic("900:00", event_id=2, city="Bville")),
        weather_of(late_rain),
    )
    deliver(job, traffic_of(traffic("2000:00")), weather_of(rain("2001:00", "2001:00")))
    assert job.waiting().count() == 2
    assert_rows_equal(
        job.read().select("event_id", "weather_event_id"), [(1, 2), (2, 1)]
    )
    with pytest.raises(Exception, match="behind the watermark"):
        deliver(job, traffic_of(traffic("10:00")), weather_of())


def test_open_ended_rain_uses_one_state_row_and_retry_does_not_duplicate_matches(
    spark, traffic_of, weather_of, tmp_path
):
    job = LiveRainJoin(spark, str(tmp_path))
    weather_df = weather_of(
        rain("9:00", "12:00", event_id=1),
        rain("9:00", datetime(9999, 12, 31), event_id=2),
    )
    replay_reports(
        job, [traffic_of(traffic("10:00", event_id=1)), weather_df], deliveries=1
    )
    with stop_at_commit(0):
        deliver(job, traffic_of(traffic("11:00", event_id=2)), weather_of())
    deliver(
        job,
        traffic_of(traffic("90000:00", event_id=3)),
        weather_of(rain("90100:00", None, type="Fog")),
    )
    assert_rows_equal(
        job.read().select("event_id", "weather_event_id"),
        [(1, 1), (1, 2), (2, 1), (2, 2), (3, 2)],
    )
    assert_rows_equal(job.waiting().select("weather_event_id"), [(2,)])


def test_long_history_is_replayed_in_bounded_batches(
    spark, traffic_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "BATCH_ROWS_PER_CORE", 2)
    batch_size = 2 * spark.sparkContext.defaultParallelism
    history_df = traffic_of(
        *(make_congestion_report(f"{hour}:00") for hour in range(5 * batch_size))
    )
    assert (
        replay_reports(CongestionEpisodes(spark, str(tmp_path)), [history_df]).count()
        == 5 * batch_size
    )
    assert len(list(tmp_path.glob("checkpoints/episodes/commits/[0-9]*"))) == 5


def test_late_report_merges_episodes_and_closed_episode_is_evicted(
    spark, traffic_of, tmp_path
):
    job = CongestionEpisodes(spark, str(tmp_path))
    assert (
        deliver(
            job,
            traffic_of(
                make_congestion_report("10:00"), make_congestion_report("11:00")
            ),
        )
        == job.read().count()
        == 2
    )
    late_report = make_congestion_report(
        "10:30", severity=4, reported_at=parse_time("34:30")
    )
    assert (
        deliver(
            job,
            traffic_of(late_report, make_congestion_report("500:00", severity=None)),
        )
        == 1
    )
    assert_rows_equal(
        job.read().drop("city", "street"),
        [
            (parse_time("10:00"), parse_time("11:00"), 3, 4),
            (parse_time("500:00"), parse_time("500:00"), 1, None),
        ],
    )
    with pytest.raises(RuntimeError, match="behind the watermark"):
        deliver(job, traffic_of(make_congestion_report("10:00")))


def test_episodes_are_independent_of_batch_size_and_state_store_provider(
    spark, awkward_dir, tmp_path
):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        job = CongestionEpisodes(spark, str(tmp_path))
        episodes_df = replay_reports(
            job, [Tables(spark, awkward_dir).traffic], deliveries=7
        )
    assert_matches_sql(
        episodes_df, get_sql_definition(queries.stream_congestion_episodes), awkward_dir
    )
