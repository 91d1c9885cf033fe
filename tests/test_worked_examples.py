"""Test queries on small synthetic datasets against hand-calculated expected results."""

import hashlib
from datetime import date

import pytest

from eventimpact.catalog import all_queries
from eventimpact.sources.feeds import TRAFFIC_FEED
from tests.comparison import assert_rows_equal
from tests.made_up import (
    parse_time,
    document,
    make_csv_lines,
    rain,
    traffic,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, traffic_rows=(), weather_rows=(), **tables):
        data_dir = write_tables(
            tmp_path, traffic_events=traffic_rows, weather_events=weather_rows, **tables
        )
        return all_queries()[name](spark, data_dir)

    return run_query


def events(start, severities, **overrides):
    return [traffic(start, severity=severity, **overrides) for severity in severities]


def test_weather_documents_preserve_weather_type_variants(run):
    weather = [
        rain("9:00", "11:00", type=weather_type)
        for weather_type in ("Rain", "rain", "Drizzle")
    ]
    (city_doc,) = run(
        "weather_documents", [traffic("10:00"), traffic("12:00")], weather
    ).collect()
    assert set(city_doc.severity_by_weather["Accident"]) == {
        "Rain",
        "rain",
        "Drizzle",
        "No Weather Event",
    }


def test_sensitivity_compares_effect_direction_only_with_sufficient_data(run):
    rows = [
        *events("10:00", [4]),
        *events("12:00", [1]),
        *events("10:00", [4], type="Event", state="Namesake"),
        *events("10:00", [1], type="Event"),
        *events("12:00", [1], type="Event"),
        *events("12:00", [3], type="Congestion"),
        *events("10:00", [0], type="Construction"),
        *events("12:00", [2], type="Construction"),
    ]
    result_df = run("report_sensitivity", rows, [rain("9:00", "11:00")]).drop("city")
    null_effect_rows = [
        (event_type, None, None, None) for event_type in ("Congestion", "Construction")
    ]
    assert_rows_equal(
        result_df,
        [("Accident", 3.0, 3.0, True), ("Event", 1.5, -1.5, False), *null_effect_rows],
    )


def test_label_audit_counts_null_start_times_separately(run):
    rows = [
        traffic(start) for start in (None, "0:00", "10:00", "30:00", "45:00", "99:00")
    ]
    weather = [
        rain("9:00", "11:00"),
        rain("9:00", "40:00"),
        rain("50:00", "51:00", type="Fog"),
    ]
    assert_rows_equal(
        run("rain_label_audit", rows, weather), [("Aville", 6, 2, 1, 2, 1)]
    )


def test_station_agreement_measures_rain_interval_overlap(run):
    weather = [
        *(
            rain(*interval, station_id=1)
            for interval in [("22:00", "24:00"), ("24:00", "26:00"), ("23:00", "25:00")]
        ),
        *(
            rain(*interval, station_id=2)
            for interval in [("25:00", "27:30"), ("9:00", "8:00"), (None, "8:00")]
        ),
        *(
            rain("1:00", "2:00", station_id=station_id, type="Fog")
            for station_id in (3, 4)
        ),
        rain("1:00", "2:00", station_id=5, state="Namesake"),
    ]
    result_df = run("station_rain_agreement", weather_rows=weather).drop(
        "city", "state"
    )
    wet_dry_pairs = [
        (wet, dry, 0.0, hours, 0.0, 0.0)
        for wet, hours in [(1, 4.0), (2, 2.5)]
        for dry in (3, 4)
    ]
    assert_rows_equal(
        result_df,
        [(1, 2, 1.0, 3.0, 1.5, 1 / 5.5), *wet_dry_pairs, (3, 4, 0.0, 0.0, 0.0, None)],
    )


def test_onset_profile_counts_event_for_each_nearby_onset(run):
    weather = [
        rain("10:00", "10:05"),
        rain("10:05", "10:10"),
        rain("10:20", "10:25"),
        rain("16:30", "17:00"),
    ]
    profile_df = run(
        "rain_onset_profile",
        [*events("10:30", [4, None]), *events("10:10", [1])],
        weather,
    )
    assert_rows_equal(
        profile_df.filter("event_count > 0").drop("type"),
        [(0, 5, 3.0), (-1, 1, 1.0), (-6, 2, 4.0)],
    )


def test_time_since_rain_phases_have_inclusive_upper_bounds(run):
    rows = [
        traffic(start)
        for start in ("8:00", "11:00", "12:00", "12:00:01", "35:00", "35:00:01")
    ]
    phases = [
        "no_earlier_rain",
        "raining",
        "within_1h",
        "within_6h",
        "within_24h",
        "over_24h",
    ]
    result_df = run("time_since_rain", rows, [rain("9:00", "11:00")])
    assert_rows_equal(
        result_df.select("phase", "event_count"), [(phase, 1) for phase in phases]
    )


def test_rain_spells_merge_adjacent_intervals(run):
    weather = [rain("22:00", "24:00"), rain("24:00", "26:00"), rain("27:00", "28:00")]
    spells_df = run("rain_spells", weather_rows=weather).select(
        "spell_start", "spell_end", "dry_seconds_before"
    )
    assert_rows_equal(
        spells_df,
        [
            (parse_time("22:00"), parse_time("26:00"), None),
            (parse_time("27:00"), parse_time("28:00"), 3600.0),
        ],
    )


def test_first_rain_effect_groups_by_preceding_dry_days(run):
    weather = [rain("0:00", "1:00"), rain("73:00", "75:00"), rain("76:00", "80:00")]
    rows = [
        *events("0:30", [4]),
        *events("74:00", [1, 2, 3]),
        *events("77:00", [4], type="Congestion"),
    ]
    result_df = run("first_rain_effect", rows, weather).drop("city")
    assert_rows_equal(result_df, [(3, 1, 2.0, 3, 1.5, 2.0), (0, 1, 4.0, 1, 0.0, 4.0)])


def test_exposure_rates_use_hours_between_first_and_last_event_start(run):
    rows = [traffic(start) for start in ("0:00", "5:00", "9:00", "9:30", "10:00")]
    result_df = run(
        "rain_exposure_rates", rows, [rain("8:00", "12:00"), rain("9:00", "9:30")]
    )
    assert_rows_equal(result_df, [("Aville", "Accident", 2.0, 8.0, 3, 2, 6.0)])


def test_control_windows_are_one_week_earlier_and_within_observation_period(run):
    weather = [rain("1:00", "3:00"), rain("170:00", "173:00")]
    rows = [
        traffic(start)
        for start in ("168:30", "169:00", "170:30", "172:00", "173:00", "180:00")
    ]
    assert_rows_equal(
        run("matched_week_control", rows, weather), [("Accident", 1, 2, 1, 1, 2.0)]
    )


def test_previous_difference_requires_consecutive_months(run):
    wet_severity_by_start = {"0:00": 3, "800:00": 2, "2300:00": 4}
    rows = [
        traffic(start, severity=severity)
        for start, severity in wet_severity_by_start.items()
    ]
    rows += [traffic(f"{start}:01", severity=1) for start in wet_severity_by_start]
    result_df = run(
        "monthly_rain_impact",
        rows,
        [rain(start, start) for start in wet_severity_by_start],
    )
    expected = [
        (date(2020, 1, 1), 2.0, None),
        (date(2020, 2, 1), 1.0, 2.0),
        (date(2020, 4, 1), 3.0, None),
    ]
    assert_rows_equal(
        result_df.select("month_start", "difference", "previous_difference"), expected
    )


def test_local_time_conversion_can_shift_to_previous_day(run):
    rows = [
        traffic("3:00", time_zone="America/Chicago"),
        traffic("5:00", time_zone="unknown", severity=4),
    ]
    result_df = run("local_hour_profile", rows, [rain("2:00", "4:00")])
    assert_rows_equal(
        result_df, [(2, 21, 1, 0, 2.0, None), (None, None, 0, 1, None, 4.0)]
    )


def test_quality_profile_distinguishes_duplicates_from_superseded_reports(run):
    original = traffic("10:00", "9:00", severity=9)
    result_df = run(
        "event_quality_profile",
        [
            original,
            original,
            original | {"reported_at": parse_time("34:00:01"), "city": None},
        ],
    )
    expected = [
        ("inverted", 3),
        ("odd_severity", 3),
        ("null_city", 1),
        ("late", 1),
        ("copy", 1),
        ("superseded", 2),
    ]
    assert_rows_equal(
        result_df.filter("bad_rows > 0").select("rule", "bad_rows"), expected
    )


def test_daily_panel_fills_missing_dates(run):
    result_df = run(
        "daily_city_panel",
        [traffic("1:00"), traffic("49:00", type="Event")],
        [rain("23:00", "26:30")],
    )
    expected = [
        (date(2020, 1, 1), 1, 1, 1.0),
        (date(2020, 1, 2), 0, 0, 2.5),
        (date(2020, 1, 3), 1, 0, 0.0),
    ]
    assert_rows_equal(
        result_df.select("event_date", "event_count", "accidents", "rain_hours"),
        expected,
    )


def test_stored_counts_require_known_type_and_valid_body(run):
    bodies = ['{"n": 1}', '{"n": 2}', "{}", "[1]", '{"n"', None]
    batch = [
        *(document(n, "analyze_city", body) for n, body in enumerate(bodies)),
        document(9, "Analyze_City"),
    ]
    assert_rows_equal(
        run("stored_counts", incoming_documents=batch),
        [("city_analysis", 2), ("total", 2)],
    )


def test_report_drift_uses_storage_order_and_skips_null_effects(run):
    body_template = (
        '{"traffic_type_analysis": {"Accident": {"severity_difference": %s}}}'
    )
    common_fields = {"collection": "traffic_weather_analysis", "city": "Aville"}
    effects = {3: 0.25, 1: 0.5, 2: -1, 4: "null"}
    stored_docs = [
        document(n, "analyze_city", body_template % effect, **common_fields)
        for n, effect in effects.items()
    ]
    assert_rows_equal(
        run("stored_report_drift", stored_documents=stored_docs),
        [("Aville", "Accident", 3, 0.5, 0.25, True)],
    )


def test_schema_inference_widens_column_types_across_source_files(run):
    records_by_file = {"a": ["1,,2", "2,,"], "b": ["3000000000,,2.5"], "c": []}
    lines = [
        line
        for name, records in records_by_file.items()
        for line in make_csv_lines(TRAFFIC_FEED, records, name)
    ]
    result_df = run("csv_inferred_types", traffic_lines=lines).filter(
        "column_no IN (1, 3)"
    )
    id_types = [
        ("a", 1, "int", "bigint"),
        ("b", 1, "bigint", "bigint"),
        ("c", 1, "string", "bigint"),
    ]
    severity_types = [
        ("a", 3, "int", "double"),
        ("b", 3, "double", "double"),
        ("c", 3, "string", "double"),
    ]
    assert_rows_equal(
        result_df.drop("source", "column_name"), id_types + severity_types
    )


def test_canonical_city_spelling_is_most_frequent_across_both_tables(run):
    rows = [traffic("1:00", city=name) for name in ("Café", "CAFÉ ", "Cafe")]
    result_df = run("city_spelling_variants", rows, [rain("1:00", "2:00", city="Café")])
    assert_rows_equal(result_df, [("Café", "Café", 1, 1), ("CAFÉ ", "Café", 1, 0)])


def test_join_fanout_counts_cross_state_matches(run):
    weather = [rain("9:00", "11:00", state=state) for state in ("S1", "S2", None)]
    result_df = run(
        "join_fanout_audit",
        [traffic("10:00"), traffic("12:00"), traffic("10:00", city=None)],
        weather,
    )
    assert_rows_equal(
        result_df, [("Aville", 2, 1, 4, 3, 1, 2.0), (None, 1, 0, 1, 0, 0, 1.0)]
    )


def test_rain_timeline_uses_max_intensity_where_intervals_overlap(run):
    weather = [
        rain("20:00", "24:00"),
        rain("24:00", "30:00"),
        rain("25:00", "26:00", severity="Heavy"),
    ]
    expected = [("20:00", "25:00", 1), ("25:00", "26:00", 3), ("26:00", "30:00", 1)]
    result_df = run("rain_intensity_timeline", weather_rows=weather).drop("city")
    assert_rows_equal(
        result_df,
        [
            (parse_time(start), parse_time(end), intensity)
            for start, end, intensity in expected
        ],
    )


def test_rollup_separates_same_name_cities_by_state_and_computes_grand_total(run):
    rows = [*events("10:00", [4]), *events("10:00", [0, 0], state="S2")]
    result_df = (
        run("city_state_rollup", rows, [rain("9:00", "11:00")])
        .filter("level != 'city'")
        .drop("city", "type")
    )
    state_subtotals = [
        ("state", "S1", 0, None, 1, 4.0, None),
        ("state", "S2", 2, 0.0, 0, None, None),
    ]
    assert_rows_equal(result_df, [*state_subtotals, ("all", None, 2, 0.0, 1, 4.0, 4.0)])


def test_welch_t_test_with_two_observations_per_group(run):
    rows = [*events("10:00", [2, 4]), *events("12:00", [0, 2, None])]
    result_df = run("severity_difference_test", rows, [rain("9:00", "11:00")] * 2)
    assert_rows_equal(
        result_df, [("Aville", "Accident", 2, 2, 2.0, 2**0.5, 2**0.5, 2.0)]
    )


def test_chi_square_includes_zero_count_cells(run):
    rows = [
        *events("10:00", [4, 4]),
        *events("12:00", [1, 4]),
        *events("12:00", [1], type="Event"),
    ]
    result_df = run("severity_intensity_association", rows, [rain("9:00", "11:00")])
    assert_rows_equal(
        result_df, [("Accident", 4, 4 / 3, 1, 3**-0.5), ("Event", 1, 0.0, 0, None)]
    )


def test_adjusted_difference_is_zero_when_only_event_type_mix_changes(run):
    accidents = [*events("10:00", [4, 4, 4]), *events("12:00", [4])]
    other_events = [
        *events("10:00", [0], type="Event"),
        *events("12:00", [0, 0, 0], type="Event"),
    ]
    assert_rows_equal(
        run(
            "mix_adjusted_difference", accidents + other_events, [rain("9:00", "11:00")]
        ),
        [("Aville", 2, 2.0, 0.0)],
    )


def test_streets_rank_by_rain_accident_count_then_name(run):
    rows = [
        *(traffic("10:00", street=name) for name in "zzfedcb"),
        *(traffic("12:00", street=name) for name in "ab"),
    ]
    weather = [rain("9:00", "11:00")]
    ranked_df = run("rain_accident_streets", rows, weather).select(
        "street", "street_rank", "wet_share"
    )
    assert_rows_equal(
        ranked_df,
        [("z", 1, 1.0), ("b", 2, 0.5), ("c", 3, 1.0), ("d", 4, 1.0), ("e", 5, 1.0)],
    )
    frequent_df = run("frequent_rain_streets", rows, weather).drop("city")
    assert_rows_equal(frequent_df, [("z", 2, 7), *((name, 1, 7) for name in "bcdef")])


def test_stratified_sample_selects_fifty_smallest_hashes_per_stratum(run):
    rows = [
        *(traffic("12:00", event_id=n) for n in range(75)),
        traffic("10:00", event_id=99),
    ]
    sampled_ids = sorted(
        range(75), key=lambda n: hashlib.sha256(str(n).encode()).digest()
    )[:50]
    result_df = run("stratified_traffic_sample", rows, [rain("9:00", "11:00")]).select(
        "event_id", "weight"
    )
    assert_rows_equal(result_df, [(99, 1.0), *((n, 1.5) for n in sampled_ids)])


def test_storm_systems_link_neighbours_transitively_and_exclude_overlong_events(run):
    showers = [
        ("1:00", "2:00", 40.1),
        ("2:00", "3:00", 40.3),
        ("3:00", "4:00", 40.6),
        ("5:00", "6:00", 40.6),
    ]
    weather = [
        rain(start, end, event_id=n, station_id=n, lat=lat, lng=-74.0)
        for n, (start, end, lat) in enumerate([*showers, ("0:00", "25:00", 40.6)])
    ]
    expected = [
        (0, parse_time("1:00"), parse_time("4:00"), 3, 3, 1),
        (3, parse_time("5:00"), parse_time("6:00"), 1, 1, 1),
    ]
    assert_rows_equal(run("storm_systems", weather_rows=weather), expected)


def test_accident_zones_merge_diagonally_adjacent_dense_cells(run):
    points = (
        [("10:00", 1.005)] * 3
        + [("12:00", 1.015)] * 3
        + [("12:00", 1.025)] * 2
        + [("12:00", 1.035)] * 3
    )
    result_df = run(
        "accident_zones",
        [traffic(start, lat=coord, lng=coord) for start, coord in points],
        [rain("9:00", "11:00")],
    )
    assert_rows_equal(result_df, [(100, 100, 2, 6, 3), (103, 103, 1, 3, 0)])


def test_late_arriving_rain_event_does_not_overwrite_newer_station_conditions(run):
    fog = rain("10:00", None, event_id=1, station_id=7, type="Fog")
    result_df = run(
        "stream_station_conditions",
        [],
        [fog, rain("8:00", "9:00", station_id=7, reported_at=parse_time("99:00"))],
    )
    assert_rows_equal(
        result_df,
        [(7, 1, "Fog", "Light", parse_time("10:00"), None, parse_time("9:00"))],
    )


def test_streaming_csv_ingestion_preserves_duplicates_and_rows_with_null_state(run):
    record = "T-1,Accident,3,,2020-01-01 10:00:00,,,Aville,S1"
    lines = [
        *make_csv_lines(TRAFFIC_FEED, [record, " "], "a"),
        *make_csv_lines(TRAFFIC_FEED, [record, "T-2,Event,high"], "b"),
    ]
    expected = [
        ("S1", 2, 6, parse_time("10:00"), parse_time("10:00")),
        (None, 1, None, None, None),
    ]
    assert_rows_equal(run("stream_land_traffic_csv", traffic_lines=lines), expected)
