"""Verify every query that has a SQL definition against DuckDB's result for that SQL."""

import re

import pytest

from eventimpact.catalog import all_queries
from eventimpact.definitions import get_sql_definition
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.made_up import rain, traffic, write_tables

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_sql_definition(query)
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result, get_sql_definition(QUERIES_WITH_SQL[name]), data_dir)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize(
    "name",
    [
        "city_report",
        "traffic_types_by_weather",
        "join_fanout_audit",
        "strongest_rain_per_event",
        "traffic_per_rain_event",
        "rain_overlap_seconds",
        "time_since_rain",
        "severity_intensity_association",
        "incremental_report_refresh",
        "incident_clusters",
        "stream_city_report",
        "stream_rain_join",
    ],
)
def test_query_matches_sql_definition_on_high_volume_days(spark, crowded_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, crowded_dir),
        get_sql_definition(QUERIES_WITH_SQL[name]),
        crowded_dir,
    )


@pytest.mark.parametrize("name", ["rain_onset_profile", "rain_overlap_seconds"])
def test_query_matches_sql_definition_with_many_disjoint_rain_intervals(
    spark, tmp_path, name
):
    start_minutes = [-90, *range(0, 24 * 60, 5), 25 * 60, 27 * 60]
    rain_rows = [rain(f"0:{minute}", f"0:{minute + 1}") for minute in start_minutes]
    traffic_rows = [
        traffic(f"0:{minute}", f"0:{minute + 99}", severity=minute % 7 or None)
        for minute in range(-8 * 60, 34 * 60, 6)
    ]
    data_dir = write_tables(
        tmp_path, traffic_events=traffic_rows, weather_events=rain_rows
    )
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_sql_definition(QUERIES_WITH_SQL[name]),
        data_dir,
    )
