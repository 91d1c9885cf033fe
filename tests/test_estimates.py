"""Test that sketch and bootstrap estimates stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from eventimpact.studies import bootstrap, queries
from tests.brute_force import load_traffic_with_rain
from tests.comparison import assert_rows_equal
from tests.made_up import rain, traffic


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = (
        load_traffic_with_rain(folder)
        .query("minutes >= 0")
        .groupby(["city", "type", "wet"])["minutes"]
    )
    rows = queries.approx_duration_quantiles(spark, folder).collect()
    assert {row[:3]: row.event_count for row in rows} == groups.size().to_dict()
    for row in rows:
        minutes = np.sort(groups.get_group(row[:3]))
        n = row.event_count
        for p, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            low, high = np.clip(
                [math.floor((p - 0.005) * n), math.ceil((p + 0.005) * n) + 1], 1, n
            )
            assert minutes[low - 1] <= estimate <= minutes[high - 1]


def test_approx_distinct_street_counts_are_within_five_percent(spark, folder):
    wet = load_traffic_with_rain(folder).query("wet").dropna(subset=["state", "street"])
    monthly = wet.assign(month=wet["start_time"].dt.strftime("%Y-%m-01"))
    groups = pd.concat([monthly, wet.assign(month="None")]).groupby(["state", "month"])
    rows = {
        (row.state, str(row.month_start)): row
        for row in queries.approx_affected_streets(spark, folder).collect()
    }
    assert {key: row.wet_events for key, row in rows.items()} == groups.size().to_dict()
    for key, events in groups:
        assert rows[key].streets == pytest.approx(
            len(events.drop_duplicates(["city", "street"])), rel=0.05, abs=2
        )


def test_bootstrap_bounds_match_row_level_resampling(spark, folder):
    events = load_traffic_with_rain(folder).dropna(subset=["severity"])
    samples = {
        key: (group[group.wet].severity, group[~group.wet].severity)
        for key, group in events.groupby(["city", "type"])
    }
    rows = queries.bootstrap_difference_interval(spark, folder).collect()
    assert (
        {row[:2] for row in rows}
        == {key for key, pair in samples.items() if min(map(len, pair)) >= 10}
        != set()
    )
    rng = np.random.default_rng(1)
    for row in rows:
        wet, dry = samples[row[:2]]
        assert row[2:5] == (len(wet), len(dry), pytest.approx(wet.mean() - dry.mean()))
        wet_means, dry_means = (
            rng.choice(sample, (6000, len(sample))).mean(axis=1)
            for sample in (wet, dry)
        )
        bounds = np.quantile(wet_means - dry_means, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_constant_groups_have_zero_width_confidence_interval(traffic_of, weather_of):
    traffic_df = traffic_of(
        *[traffic("10:00", severity=3)] * 10, *[traffic("12:00", severity=1)] * 49
    )
    intervals = bootstrap.bootstrap_difference_intervals(
        traffic_df, weather_of(rain("10:00", "11:00"))
    )
    assert_rows_equal(intervals, [("Aville", "Accident", 10, 49, 2.0, 2.0, 2.0)])
