"""Tests for reports, documents and rendered tables, using a synthetic dataset small enough to verify by hand."""

import json
from datetime import datetime

import pytest

from eventimpact.rain.matching import join_traffic_to_rain
from eventimpact.reports import documents, queries, severity
from eventimpact.reports.display import IMPACT_TABLE
from eventimpact.reports.tally import build_report_grid
from eventimpact.scope import STANDARD_TYPES, ReportScope
from eventimpact.scratch import materialize
from eventimpact.sources.tables import Tables
from eventimpact.store.document_store import DocumentStore
from tests.comparison import assert_rows_equal
from tests.made_up import CITIES, rain, traffic, write_tables

RUN_TIME = datetime(2021, 5, 6, 7, 8, 9)

TRAFFIC = [
    traffic("10:00", event_id=1, severity=2),
    traffic("11:00", event_id=2, severity=4),
    traffic("11:00:01", event_id=3, severity=3),
    traffic("10:30", event_id=4, severity=2),
    traffic("12:00", event_id=5, type="Congestion", severity=0),
    traffic("10:50", event_id=6, type="Congestion", severity=1),
    traffic("12:00", event_id=7, type="Event", severity=None),
    traffic(None, event_id=8, type="Construction"),
    traffic("10:10", event_id=9, type="Debris", severity=1),
    traffic("10:10", event_id=10, severity=1, city="Bville", state="S2"),
    traffic("10:10", event_id=11, severity=1, state="S9"),
    traffic("10:10", event_id=12, severity=1, city=None),
    traffic("15:10", event_id=13, type="Flow-Incident"),
]
WEATHER = [
    rain("10:00", "11:00", event_id=1),
    rain("10:30", "10:45", event_id=2, severity="Heavy"),
    rain("11:00", "13:00", event_id=3, type="Snow", severity="Severe"),
    rain("15:00", "16:00", event_id=4, severity="UNK"),
    rain("10:00", None, event_id=5, severity="Moderate"),
    rain("10:00", "11:00", event_id=6, severity="Moderate", city=None),
    rain("14:00", "13:00", event_id=7, severity="Heavy"),
]


@pytest.fixture(scope="module")
def morning(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("morning")
    return Tables(
        spark, write_tables(data_dir, traffic_events=TRAFFIC, weather_events=WEATHER)
    )


@pytest.fixture(scope="module")
def grid(morning):
    return materialize(
        build_report_grid(morning.traffic, morning.weather, CITIES, STANDARD_TYPES),
        "test",
    )


def collect_by_city(df):
    return {row.city: row.asDict(recursive=True) for row in df.collect()}


def make_rain_percentages(light, moderate, heavy):
    return {
        "light_rain_percent": light,
        "moderate_rain_percent": moderate,
        "heavy_rain_percent": heavy,
    }


def test_rain_join_includes_both_bounds_keeps_all_matches_and_ignores_state(morning):
    joined_df = join_traffic_to_rain(morning.traffic, morning.weather)
    matched = [
        (1, 1, 1),
        (2, 1, 1),
        (4, 1, 1),
        (4, 2, 3),
        (6, 1, 1),
        (9, 1, 1),
        (11, 1, 1),
        (13, 4, 0),
    ]
    unmatched = [
        (event_id, None, None, "No Weather Event") for event_id in (3, 5, 7, 8, 10, 12)
    ]
    assert_rows_equal(
        joined_df["event_id", "weather_event_id", "rain_code", "weather_type"],
        [(*row, "Rain") for row in matched] + unmatched,
    )


def test_city_report_lists_all_types_for_cities_with_traffic(grid):
    report = severity.city_report(grid).orderBy("row_no").collect()
    assert [(row.city, row.type) for row in report] == [
        (city, name) for city in CITIES[:2] for name in STANDARD_TYPES
    ]
    assert_rows_equal(
        [row[1:] for row in report[:3]],
        [
            ("Accident", 1, 3.0, 5, 2.2, -0.8, 1),
            ("Broken-Vehicle", 0, None, 0, None, None, 2),
            ("Congestion", 1, None, 1, 1.0, None, 3),
        ],
    )


def test_city_report_optionally_preserves_zero_mean(grid):
    congestion = (
        severity.city_report(grid, zero_is_missing=False).filter("row_no = 3").first()
    )
    assert (congestion.no_weather_avg, congestion.severity_difference) == (0.0, 1.0)


def test_impact_table_distinguishes_zero_from_missing_data(grid):
    cville, aville = IMPACT_TABLE.render(grid, ["Cville", "Aville"])
    assert aville.splitlines()[:6] == [
        "Aville: mean severity by rain intensity (11 traffic reports, 5 rain reports)",
        "Traffic Type         No Weather   Light Rain   Mod Rain     Heavy Rain  ",
        "-" * 72,
        "Accident             3.000        2.250        No data      2.000       ",
        "Broken-Vehicle       No data      No data      No data      No data     ",
        "Congestion           0.000        1.000        No data      No data     ",
    ]
    assert cville.count("No data") == 4 * len(STANDARD_TYPES)


def test_city_report_display_flags_notable_differences(spark, morning):
    lines = {
        row[:2]: row.line.rstrip()
        for row in queries.city_report_display(spark, morning.folder).collect()
    }
    assert len(lines) == 2 * len(STANDARD_TYPES)
    assert (
        lines["Aville", "Accident"]
        == "Accident             3.000 (n=1)          2.200 (n=5)          -0.800 ↓"
    )
    assert (
        lines["Bville", "Accident"]
        == "Accident             1.000 (n=1)          No data              No data"
    )


def test_proportion_documents_omit_types_with_zero_denominator(spark, morning, capsys):
    docs_by_city = collect_by_city(queries.proportion_documents(spark, morning.folder))
    assert docs_by_city["Aville"]["including_no_weather"] == {
        "Accident": make_rain_percentages(66.67, 0, 16.67),
        "Congestion": make_rain_percentages(50, 0, 0),
        **dict.fromkeys(
            ["Construction", "Event", "Flow-Incident"], make_rain_percentages(0, 0, 0)
        ),
    }
    assert docs_by_city["Aville"]["excluding_no_weather"] == {
        "Accident": make_rain_percentages(80, 0, 20),
        "Congestion": make_rain_percentages(100, 0, 0),
        "Flow-Incident": make_rain_percentages(0, 0, 0),
    }
    assert (
        docs_by_city["Cville"]["including_no_weather"]
        == docs_by_city["Cville"]["excluding_no_weather"]
        == {}
    )
    assert (
        datetime.fromisoformat(docs_by_city["Cville"]["analysis_timestamp"])
        <= documents.current_run_time()
    )
    stdout = capsys.readouterr().out
    assert "Accident             80.00%          0.00%           20.00%" in stdout
    assert "Event                No data         No data         No data" in stdout


def test_city_document_counts_include_all_traffic_and_invalid_rain_events(
    spark, morning
):
    docs_by_city = collect_by_city(queries.city_documents(spark, morning.folder))
    assert {
        city: (doc["traffic_events"], doc["weather_events"])
        for city, doc in docs_by_city.items()
    } == {
        "Aville": (11, 5),
        "Bville": (1, 0),
    }
    entries = docs_by_city["Aville"]["traffic_type_analysis"]
    assert set(entries) == set(STANDARD_TYPES)
    assert entries["Congestion"] == {
        "no_weather": {"avg_severity": None, "count": 1},
        "rain": {"avg_severity": 1.0, "count": 1},
        "severity_difference": None,
    }


def test_distribution_document_counts_nulls_under_none_key(traffic_of):
    traffic_df = traffic_of(
        *TRAFFIC,
        traffic("1:00", type=None, severity=-1),
        traffic("1:00", type="None", severity=None)
    )
    assert documents.build_distribution_document(
        traffic_df, RUN_TIME
    ).first().asDict() == {
        "analysis_type": "traffic_types_distribution",
        "analysis_timestamp": "2021-05-06T07:08:09",
        "type_distribution": {"Accident": 7, "Congestion": 2, "None": 2}
        | dict.fromkeys(["Construction", "Debris", "Event", "Flow-Incident"], 1),
        "severity_distribution": {
            "None": 2,
            "-1": 1,
            "0": 1,
            "1": 5,
            "2": 4,
            "3": 1,
            "4": 1,
        },
        "total_events": 15,
    }


def test_distribution_document_handles_empty_input(spark, empty_dir):
    assert queries.distribution_document(spark, empty_dir).first()[2:] == ({}, {}, 0)


def test_all_documents_are_numbered_in_print_order_and_preserve_nulls(spark, morning):
    batch = queries.all_documents(spark, morning.folder).orderBy("doc_id").collect()
    assert [row[:3] for row in batch] == [
        (1, "traffic_types_distribution", None),
        *(
            (doc_id, "rain_severity_proportion", city)
            for doc_id, city in enumerate(CITIES, start=2)
        ),
        (5, "analyze_city", "Aville"),
        (6, "analyze_city", "Bville"),
    ]
    entries = json.loads(batch[-1].body)["traffic_type_analysis"]
    assert tuple(entries) == STANDARD_TYPES
    assert entries["Event"]["rain"] == {"avg_severity": None, "count": 0}


def test_city_documents_handle_empty_type_list(morning):
    grid = build_report_grid(morning.traffic, morning.weather, ["Aville"], [])
    assert documents.city_documents(grid, RUN_TIME).first()[3:] == (11, 5, {})


def test_unselected_weather_types_count_as_no_weather(morning):
    accidents_df = morning.traffic.filter("city = 'Aville' AND type = 'Accident'")
    severity_df = severity.severity_by_weather(
        accidents_df, morning.weather, weather_types=["Snow"]
    )
    assert_rows_equal(
        severity_df.drop("city", "type"),
        [("Snow", 2, 3.5), ("No Weather Event", 3, 5 / 3)],
    )


def test_weather_documents_nest_severity_stats_and_route_to_dedicated_collection(
    spark, morning, tmp_path
):
    store = DocumentStore(spark, str(tmp_path))
    store.replace_by_type(
        documents.to_document_batch(
            [queries.weather_documents(spark, morning.folder)], CITIES
        ),
        "test",
    )
    aville, bville = store.documents().orderBy("doc_id").collect()
    assert (aville.city, bville.city, aville.collection) == (
        "Aville",
        "Bville",
        "weather_impact_analysis",
    )
    by_type = json.loads(aville.body)["severity_by_weather"]
    assert "Debris" not in by_type
    assert by_type["Accident"] == {
        "Rain": {"avg_severity": 2.2, "count": 5},
        "Snow": {"avg_severity": 3.5, "count": 2},
    }
    assert by_type["Construction"] == {
        "No Weather Event": {"avg_severity": 2.0, "count": 1}
    }


def test_proportion_display_covers_all_configured_cities_and_types(spark, morning):
    lines = {
        row[:2]: row.line
        for row in queries.proportion_display(spark, morning.folder).collect()
    }
    assert len(lines) == len(CITIES) * len(STANDARD_TYPES)
    assert (
        lines["Aville", "Accident"]
        == "Accident             80.00%          0.00%           20.00%         "
    )
    assert (
        lines["Cville", "Accident"]
        == "Accident             No data         No data         No data        "
    )


def test_report_scope_rejects_duplicate_cities():
    with pytest.raises(ValueError, match="twice"):
        ReportScope(cities=("Aville", "Aville"))
