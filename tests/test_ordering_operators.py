"""Tests for row numbering, quantiles and report revisions."""

from random import Random

import numpy as np
from pyspark.sql import functions as F

from eventimpact.operators.quantiles import compute_exact_quantiles
from eventimpact.operators.ranking import with_group_row_number, with_row_number
from eventimpact.operators.revisions import get_latest_reports, revision_changes
from eventimpact.session import session_settings
from tests.comparison import assert_rows_equal
from tests.made_up import parse_time, traffic

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_row_number(spark.range(1000), [F.desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(numbered_df, [(n, 1000 - n) for n in range(1000)])


def test_row_numbers_restart_in_each_group(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_group_row_number(
            spark.range(300).selectExpr("id", "id % 3 AS key"), "key", ["id"], "n"
        )
    assert_rows_equal(numbered_df, [(n, n % 3, n // 3 + 1) for n in range(300)])


def test_exact_quantiles_match_numpy(spark):
    rng = Random(3)
    groups = {
        "one": [5.0],
        "ties": [0.0] * 50 + [7.0] * 50,
        "one band": [1000 + n / 1e6 for n in range(77)],
        "wide": [rng.lognormvariate(3, 4) for _ in range(500)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, v double")
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    quantiles_df = compute_exact_quantiles(
        df.groupBy("key", "v").count(), ["key"], "v", "count", probabilities
    )
    assert_rows_equal(
        quantiles_df,
        [
            (key, *np.quantile(values, [*probabilities.values()]))
            for key, values in groups.items()
        ],
    )


def test_latest_report_preserves_null_values(traffic_of):
    original = traffic("10:00", event_id=1, severity=4)
    revised = original | {"severity": None, "reported_at": parse_time("12:00")}
    assert_rows_equal(
        get_latest_reports(traffic_of(revised, original, revised), ["severity"]),
        [(1, None)],
    )


def test_revision_changes_ignore_duplicate_and_stale_reports(traffic_of):
    existing = [traffic("10:00", event_id=n, severity=1) for n in (1, 2, 3)]
    batch = [
        existing[0],
        traffic("09:00", event_id=2, severity=2),
        traffic("11:00", event_id=3, severity=2),
        traffic("12:00", event_id=3, severity=3),
        traffic("08:00", event_id=4, severity=4),
    ]
    changes_df = revision_changes(
        traffic_of(*existing), traffic_of(*batch), ["severity"]
    )
    assert_rows_equal(
        changes_df.drop("reported_at"), [(3, 1, -1), (3, 3, 1), (4, 4, 1)]
    )
