"""Test that stateful jobs produce the same results after interruptions, retries and out-of-order batches."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventimpact.definitions import get_sql_definition
from eventimpact.operators.partitioning import build_range_filter
from eventimpact.operators.timeline import Timeline
from eventimpact.plans import incremental_report, incremental_sums, queries
from eventimpact.plans.analysis_run import AnalysisRun
from eventimpact.plans.current_traffic import CurrentTraffic
from eventimpact.plans.incremental_report import IncrementalRainReport
from eventimpact.plans.incremental_sums import IncrementalSums
from eventimpact.plans.run_summary import summarize_store
from eventimpact.scope import ReportScope
from eventimpact.scratch import new_scratch_path
from eventimpact.session import session_settings
from eventimpact.sources.tables import Tables
from eventimpact.sources.versioned_table import VersionedTable
from eventimpact.store.document_store import DocumentStore
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    with_row_counter,
    get_physical_plan,
)
from tests.faults import stop_at_commit
from tests.made_up import parse_time, rain, traffic


def track_row_counts(monkeypatch, target, func_name):
    """Patch a function to count the rows evaluated from its results, and return a list that gets one counter per call."""
    original_func = getattr(target, func_name)
    counters = []

    def wrapper(*args, **kwargs):
        df, counter = with_row_counter(original_func(*args, **kwargs))
        counters.append(counter)
        return df

    monkeypatch.setattr(target, func_name, wrapper)
    return counters


def test_run_interrupted_at_each_commit_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    store = DocumentStore(spark, str(tmp_path / "store"))
    store.load(tables.read("stored_documents"), "stored")
    messages = []

    def run_analysis():
        run = AnalysisRun(
            spark, str(tmp_path / "work"), store, "run", report=messages.append
        )
        run.analyse(tables.traffic, tables.weather, tables.report_scope())
        for analysis_type in run.pending_analyses()[:-1]:
            run.store_analyses([analysis_type])
        return run.finish()

    for commits_before_failure in (0, 1, 1, 1):
        with stop_at_commit(commits_before_failure):
            run_analysis()
    assert run_analysis() == 6
    summary_df = summarize_store(store.documents(), "run")
    assert_matches_sql(
        summary_df, get_sql_definition(queries.resume_analysis_run), awkward_dir
    )

    paths_before_retry = sorted(tmp_path.rglob("*"))
    assert run_analysis() == 6
    assert sorted(tmp_path.rglob("*")) == paths_before_retry
    assert messages[-1] == "Documents stored: 6"


def test_retrying_completed_run_does_not_overwrite_later_run(
    spark, traffic_of, weather_of, tmp_path
):
    store = DocumentStore(spark, str(tmp_path / "store"))
    for run_id in "ABA":
        run = AnalysisRun(
            spark, str(tmp_path / "work"), store, run_id, report=len, all_weather=True
        )
        run.analyse(
            traffic_of(traffic("10:00")),
            weather_of(),
            ReportScope(cities=("Aville",), impact_cities=()),
        )
        run.finish()
    assert_rows_equal(
        store.documents().groupBy("origin").agg(F.count_distinct("collection")),
        [("B", 4)],
    )


def test_single_revision_rewrites_only_affected_id_range(spark, traffic_of, tmp_path):
    current_traffic = CurrentTraffic(spark, str(tmp_path), ids_per_range=10)
    current_traffic.load(
        traffic_of(*(traffic("10:00", event_id=n) for n in range(100)))
    )
    paths_before = set(tmp_path.rglob("*.parquet"))
    current_traffic.merge(traffic_of(traffic("11:00", event_id=42)))
    assert [
        pq.read_metadata(path).num_rows
        for path in set(tmp_path.rglob("*.parquet")) - paths_before
    ] == [10]


def test_ledger_is_clustered_by_day_and_day_filter_is_pushed_down(
    spark, traffic_of, weather_of, tmp_path
):
    history_df = traffic_of(
        *(traffic(f"{hour}:00", event_id=hour * 7 % 960) for hour in range(960))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        IncrementalRainReport(spark, str(tmp_path)).refresh(history_df, weather_of())
    ledger_df = spark.read.parquet(f"{tmp_path}/ledgers/traffic/*")
    day_df = ledger_df.filter(
        build_range_filter(ledger_df.filter("event_id = 500"), "start_day")
    )
    assert (
        day_df.count() == 24
        and "GreaterThanOrEqual(start_day," in get_physical_plan(day_df)
    )
    assert (
        day_df.select("_metadata.file_name").distinct().count()
        <= len(ledger_df.inputFiles()) / 4
    )


def test_merge_removes_stale_row_when_state_column_changes(spark, traffic_of, tmp_path):
    current_traffic = CurrentTraffic(spark, str(tmp_path))
    current_traffic.load(
        traffic_of(
            *(
                traffic("10:00", event_id=n, state=state)
                for n, state in enumerate(["S1", None, "S3"])
            )
        )
    )
    batch_df = traffic_of(
        traffic("11:00", event_id=0, state=""),
        traffic("11:00", event_id=1, state="S2"),
        traffic("09:00", event_id=2, state="S4"),
    )
    assert current_traffic.merge(batch_df)
    assert not current_traffic.merge(batch_df)
    assert_rows_equal(
        current_traffic.read().select("event_id", "state"),
        [(0, None), (1, "S2"), (2, "S3")],
    )


def test_merge_reads_batch_once_and_cleans_up_scratch_files(
    spark, traffic_of, tmp_path
):
    current_traffic = CurrentTraffic(spark, str(tmp_path))
    current_traffic.load(traffic_of(traffic("10:00", event_id=1)))
    scratch_dir = Path(new_scratch_path(spark, "unused")).parent
    paths_before = set(scratch_dir.glob("eventimpact-*"))
    batch_df, rows_read = with_row_counter(
        traffic_of(traffic("11:00", event_id=1), traffic("11:00", event_id=2))
    )
    assert current_traffic.merge(batch_df)
    assert rows_read.value == 2
    assert set(scratch_dir.glob("eventimpact-*")) == paths_before


def test_merge_handles_empty_batches_duplicates_nulls_and_extreme_ids(
    spark, traffic_of, tmp_path
):
    min_id, max_id = -(2**63), 2**63 - 1
    current_traffic = CurrentTraffic(spark, str(tmp_path))
    current_traffic.load(
        traffic_of(*(traffic("10:00", event_id=n) for n in (min_id, 1, max_id)))
    )
    assert not current_traffic.merge(traffic_of())
    assert not current_traffic.merge(traffic_of(traffic("11:00")).filter("false"))
    assert not current_traffic.merge(
        traffic_of(*(traffic("11:00", event_id=n, reported_at=None) for n in (1, 2)))
    )
    assert current_traffic.merge(traffic_of(traffic("11:00", event_id=None)))
    null_updates = [
        traffic("11:00", event_id=n, city=None, state=None) for n in (min_id, max_id)
    ]
    assert current_traffic.merge(traffic_of(*null_updates, *null_updates))
    assert_rows_equal(
        current_traffic.read().select("event_id", "city", "state"),
        [
            (min_id, None, None),
            (1, "Aville", "S1"),
            (max_id, None, None),
            (None, "Aville", "S1"),
        ],
    )


def test_late_arriving_and_revised_rain_reclassifies_events(
    spark, traffic_of, weather_of, tmp_path
):
    report = IncrementalRainReport(spark, str(tmp_path))
    report.refresh(
        traffic_of(traffic("10:00", severity=4), traffic("58:00", severity=0)),
        weather_of(),
    )
    assert_rows_equal(report.read(), [("Aville", "Accident", 2, 2.0, 0, None)])

    rain_event = rain("09:00", "11:00")
    with stop_at_commit(0):
        report.refresh(traffic_of(), weather_of(rain_event))
    assert report.refresh(traffic_of(), weather_of(rain_event, rain_event))
    assert_rows_equal(report.read(), [("Aville", "Accident", 1, 0.0, 1, 4.0)])

    assert report.refresh(
        traffic_of(),
        weather_of(rain_event | {"type": "Fog", "reported_at": parse_time("99:00")}),
    )
    assert not report.refresh(traffic_of(), weather_of(rain_event))
    assert_rows_equal(report.read(), [("Aville", "Accident", 2, 2.0, 0, None)])


def test_refresh_evaluates_changes_and_existing_rain_once(
    spark, traffic_of, weather_of, tmp_path, monkeypatch
):
    report = IncrementalRainReport(spark, str(tmp_path))
    report.refresh(
        traffic_of(traffic("8:00", event_id=1)), weather_of(rain("9:00", "11:00"))
    )
    change_counters = track_row_counts(
        monkeypatch, incremental_sums, "revision_changes"
    )
    rain_counters = track_row_counts(monkeypatch, incremental_report, "_rain_pieces")
    assert report.refresh(traffic_of(traffic("10:00", event_id=1)), weather_of())
    assert [
        sum(counter.value for counter in counters)
        for counters in (change_counters, rain_counters)
    ] == [2, 1]
    assert_rows_equal(report.read(), [("Aville", "Accident", 0, None, 1, 2.0)])


def test_refresh_skips_existing_traffic_unaffected_by_rain_changes(
    spark, traffic_of, weather_of, tmp_path, monkeypatch
):
    report = IncrementalRainReport(spark, str(tmp_path))
    report.refresh(
        traffic_of(traffic("8:00"), traffic("10:00")), weather_of(rain("9:00", "11:00"))
    )
    lookup_counters = track_row_counts(monkeypatch, Timeline, "look_up")
    assert report.refresh(
        traffic_of(traffic("10:30", severity=4)), weather_of(rain("58:00", "59:00"))
    )
    assert [counter.value for counter in lookup_counters] == [1]
    assert_rows_equal(report.read(), [("Aville", "Accident", 1, 2.0, 2, 3.0)])


def test_refresh_handles_empty_batches_duplicates_and_nulls(
    spark, traffic_of, weather_of, tmp_path
):
    report = IncrementalRainReport(spark, str(tmp_path))
    assert not report.refresh(traffic_of(), weather_of())
    assert report.refresh(
        traffic_of(*(traffic("10:00", event_id=n) for n in range(4))), weather_of()
    )
    assert not report.refresh(traffic_of(), weather_of())
    null_updates = [
        traffic("11:00", event_id=n, **{name: None})
        for n, name in enumerate(["city", "type", "start_time"])
    ]
    assert report.refresh(
        traffic_of(*null_updates, *null_updates),
        weather_of(rain("9:00", "12:00", city=None)),
    )
    assert report.refresh(
        traffic_of(), weather_of(rain("9:00", None), rain("9:00", "12:00"))
    )
    assert_rows_equal(report.read(), [("Aville", "Accident", 1, 2.0, 1, 2.0)])


def test_ledger_compaction_preserves_latest_reports(spark, traffic_of, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "severity int, sign bigint")
    sums = IncrementalSums(
        table,
        ["severity"],
        {"feed": ["severity"]},
        lambda feed: feed.added["severity", "sign"],
        max_pages=1,
    )
    first, second, third = (
        traffic(f"1{n}:00", event_id=1, severity=n) for n in (1, 2, 3)
    )
    sums.refresh(feed=traffic_of(first, traffic("10:00", event_id=2, severity=1)))
    sums.refresh(feed=traffic_of(second))
    assert not sums.refresh(feed=traffic_of(first, second))
    sums.refresh(feed=traffic_of(third))
    assert_rows_equal(table.read(), [(1, 1), (3, 1)])
    assert len(table.note) == 1


def test_out_of_order_batches_match_full_rebuild(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    current_traffic = CurrentTraffic(spark, str(tmp_path / "current"))
    report = IncrementalRainReport(spark, str(tmp_path / "report"))
    for batch_id in range(3):
        batch_filter = F.pmod(F.hash("event_id", "reported_at"), F.lit(3)) == batch_id
        current_traffic.merge(tables.traffic.filter(batch_filter))
        report.refresh(
            tables.traffic.filter(batch_filter), tables.weather.filter(batch_filter)
        )
    assert_matches_sql(
        current_traffic.read(),
        get_sql_definition(queries.traffic_latest_upsert),
        awkward_dir,
    )
    assert_matches_sql(
        report.read(),
        get_sql_definition(queries.incremental_report_refresh),
        awkward_dir,
    )
