"""Compare fitted models with row-level reference fits, and predictive models with baselines on holdout data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventimpact.models import causal, city_clusters, event_models, forecast, queries
from eventimpact.models.glm import fit_glm, logistic
from eventimpact.scope import STANDARD_TYPES
from eventimpact.sources.tables import Tables
from tests.brute_force import load_traffic_with_rain
from tests.comparison import assert_rows_equal
from tests.made_up import MIDNIGHT, rain, traffic

CONDITIONS = ["Light", "Moderate", "Heavy", "Unknown"]
HOLDOUT = "start_time >= '2020-12-01'"


@pytest.fixture(scope="module")
def sample(sample_dir):
    return load_traffic_with_rain(sample_dir)


def one_hot_encode(values, levels):
    return np.column_stack([values == level for level in levels]).astype(float)


def improvement_over_baseline(events_df, target_col, predictions):
    """Return the relative reduction in holdout MSE compared with predicting the training mean for each event type."""
    current_df = events_df.query("is_current")
    train_df = current_df.query("start_time < '2020-12-01'")
    holdout_df = current_df.query(HOLDOUT)
    assert (
        sorted(predictions.index) == sorted(holdout_df["event_id"])
        and np.isfinite(predictions).all()
    )
    baseline = (
        holdout_df["type"]
        .map(train_df.groupby("type")[target_col].mean())
        .fillna(train_df[target_col].mean())
    )
    predicted = holdout_df["event_id"].map(predictions)
    return (
        1
        - ((holdout_df[target_col] - predicted) ** 2).mean()
        / ((holdout_df[target_col] - baseline) ** 2).mean()
    )


def test_intensity_effects_match_ridge_regression_with_fixed_effects(
    spark, awkward_dir
):
    df = load_traffic_with_rain(awkward_dir).dropna(subset=["city", "type", "severity"])
    group_ids = df.groupby(["city", "type"]).ngroup()
    design = np.hstack(
        [
            one_hot_encode(df["condition"], CONDITIONS),
            one_hot_encode(group_ids, group_ids.unique()),
        ]
    )
    coefficients = np.linalg.lstsq(
        np.vstack([design, np.eye(4, design.shape[1])]), [*df["severity"], 0, 0, 0, 0]
    )[0]
    expected = zip(CONDITIONS, design.sum(axis=0).astype(int).tolist(), coefficients)
    assert_rows_equal(queries.severity_regression(spark, awkward_dir), expected)


def test_intensity_effects_are_zero_for_empty_input(spark, empty_dir):
    assert_rows_equal(
        queries.severity_regression(spark, empty_dir),
        [(name, 0, 0.0) for name in CONDITIONS],
    )


def test_accident_odds_fit_has_zero_gradient_for_each_state(spark, awkward_dir):
    odds_df = (
        queries.accident_odds_model(spark, awkward_dir)
        .toPandas()
        .set_index(["state", "term"])
    )
    state_groups = (
        load_traffic_with_rain(awkward_dir)
        .dropna(subset=["type", "start_time"])
        .groupby("state")
    )
    assert len(odds_df) == 6 * len(state_groups)
    for state, df in state_groups:
        terms_df = odds_df.loc[state].loc[["intercept", *CONDITIONS, "weekend"]]
        is_weekend = df["start_time"].dt.weekday >= 5
        design = np.column_stack(
            [np.ones(len(df)), one_hot_encode(df["condition"], CONDITIONS), is_weekend]
        )
        coefficients = np.log(terms_df["odds_ratio"].to_numpy())
        errors = (
            1 / (1 + np.exp(-design @ coefficients))
            - (df["type"] == "Accident").to_numpy()
        )
        assert design.T @ errors + coefficients == pytest.approx(0, abs=1e-8)
        assert terms_df["event_count"].tolist() == design.sum(axis=0).tolist()


def test_glm_converges_with_large_counts_and_perfect_separation():
    design = np.array([[1, 0], [1, 1]])
    successes = np.array([0, 1e9])
    trials = np.array([1e12, 1e9])
    coefficients = fit_glm(design, successes, trials, logistic)
    gradient = (
        design.T @ (trials * logistic(design @ coefficients)[0] - successes)
        + coefficients
    )
    assert gradient == pytest.approx(0, abs=1e-4)


def test_severity_predictions_outperform_per_type_base_rate(spark, sample_dir, sample):
    scored_df = (
        queries.severe_event_classifier(spark, sample_dir)
        .toPandas()
        .set_index("event_id")
    )
    labelled_df = sample.assign(
        severe=(sample["severity"] >= 3).astype(float).where(sample["severity"].notna())
    )
    assert scored_df["probability"].between(0, 1).all()
    assert (
        improvement_over_baseline(labelled_df, "severe", scored_df["probability"])
        > 0.03
    )
    expected = (
        labelled_df.query("is_current")
        .set_index("event_id")
        .loc[scored_df.index, "severe"]
    )
    assert scored_df["severe"].astype(float).equals(expected)


def test_duration_predictions_outperform_per_type_mean(spark, sample_dir, sample):
    scored_df = (
        queries.clearance_time_model(spark, sample_dir).toPandas().set_index("event_id")
    )
    labelled_df = sample.assign(
        log_minutes=np.log(sample["minutes"].where(sample["minutes"] > 0))
    )
    assert (
        improvement_over_baseline(
            labelled_df, "log_minutes", np.log(scored_df["predicted_minutes"])
        )
        > 0.03
    )
    expected = (
        labelled_df.query("is_current")
        .set_index("event_id")
        .loc[scored_df.index, "log_minutes"]
    )
    np.testing.assert_allclose(np.log(scored_df["actual_minutes"]), expected)


def test_forecast_outperforms_per_city_mean(spark, sample_dir, sample):
    daily_df = (
        sample.groupby(["city", sample["start_time"].dt.date.rename("day")])
        .size()
        .rename("n")
        .reset_index()
    )
    train_df = (
        daily_df[daily_df["day"] < queries.HOLDOUT_START]
        .groupby("city")
        .filter(lambda group: len(group) >= 14)
    )
    city_groups = train_df.groupby("city")
    means = city_groups["n"].sum() / city_groups["day"].min().map(
        lambda first_day: (queries.HOLDOUT_START - first_day).days
    )

    forecast_df = queries.daily_volume_forecast(spark, sample_dir).toPandas()
    counts = daily_df.set_index(["city", "day"])["n"].to_dict()
    expected_keys = [
        (city, date(2020, 12, day)) for city in means.index for day in range(1, 32)
    ]
    assert_rows_equal(
        forecast_df.iloc[:, :3].itertuples(index=False),
        [(*key, counts.get(key, 0)) for key in expected_keys],
    )
    actual = forecast_df["actual_events"]
    assert (actual - forecast_df["predicted_events"]).abs().mean() < 0.95 * (
        actual - forecast_df["city"].map(means)
    ).abs().mean()


@pytest.mark.parametrize(
    ("predict", "hidden"),
    [
        (
            event_models.predict_severe,
            ["severity", "end_time", "distance_mi", "description"],
        ),
        (event_models.predict_duration, ["end_time"]),
        (forecast.forecast_month, ["city"]),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, sample_dir, predict, hidden
):
    tables = Tables(spark, sample_dir)
    masked_df = tables.traffic.withColumns(
        {name: F.expr(f"IF({HOLDOUT}, NULL, {name})") for name in hidden}
    )
    results = (
        predict(df, tables.weather, queries.HOLDOUT_START)
        for df in (tables.traffic, masked_df)
    )
    expected, actual = (
        [row[-1] for row in result_df.orderBy(result_df.columns[:-2]).collect()]
        for result_df in results
    )
    assert actual == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("history", [[], [traffic("1:00", "2:00", severity=1)]])
def test_events_are_scored_with_little_or_no_training_data(
    traffic_of, weather_of, history
):
    traffic_df = traffic_of(
        *history, traffic("30:00", type=None, severity=None, city="Elsewhere")
    )
    (severity_row,) = event_models.predict_severe(
        traffic_df, weather_of(), date(2020, 1, 2)
    ).collect()
    (duration_row,) = event_models.predict_duration(
        traffic_df, weather_of(), date(2020, 1, 2)
    ).collect()
    assert severity_row.severe is None and 0 <= severity_row.probability <= 0.5
    assert (
        duration_row.actual_minutes is None and 0 < duration_row.predicted_minutes < 100
    )


def test_event_models_learn_simulated_rain_effect(traffic_of, weather_of):
    days = [MIDNIGHT + timedelta(days=day) for day in range(62)]
    rain_df = weather_of(
        *(rain(day, day + timedelta(hours=1), severity="Heavy") for day in days[::2])
    )
    wet_events = [
        traffic(day, day + timedelta(minutes=90), severity=4 if n else 1)
        for day in days[::2]
        for n in range(10)
    ]
    dry_events = [
        traffic(day, day + timedelta(minutes=10), severity=1 if n else 4)
        for day in days[1::2]
        for n in range(10)
    ]
    for predict, expected in [
        (event_models.predict_severe, (0.9, 0.1)),
        (event_models.predict_duration, (90, 10)),
    ]:
        predictions = {
            row[0]: row[-1]
            for row in predict(
                traffic_of(*wet_events, *dry_events), rain_df, days[60].date()
            ).collect()
        }
        actual = (
            predictions[wet_events[-1]["event_id"]],
            predictions[dry_events[-1]["event_id"]],
        )
        assert actual == pytest.approx(expected, rel=0.1, abs=0.04)


def test_city_clusters_are_a_fixed_point_of_k_means(spark, sample_dir, sample):
    clusters_df = (
        queries.city_profile_clusters(spark, sample_dir).toPandas().sort_values("city")
    )
    eligible_df = sample.groupby("city").filter(lambda group: len(group) >= 30)
    features_df = pd.DataFrame(
        np.column_stack(
            [one_hot_encode(eligible_df["type"], STANDARD_TYPES), eligible_df["wet"]]
        )
    )
    profiles = np.stack(clusters_df["profile"])
    np.testing.assert_allclose(
        profiles, features_df.groupby(eligible_df["city"].to_numpy()).mean()
    )

    centroids = np.stack(
        [
            profiles[clusters_df["cluster_id"] == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == clusters_df["cluster_id"].tolist()
    np.testing.assert_allclose(
        distances.min(axis=1), clusters_df["distance"], atol=1e-9
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, distinct):
    profiles_df = spark.createDataFrame(
        [([n / 10],) for n in range(distinct)] * 20, "profile array<double>"
    )
    clusters_df = city_clusters.cluster_profiles(profiles_df, 4)
    assert {row.cluster_id for row in clusters_df.collect()} == set(
        range(min(distinct, 4))
    )


def test_causal_estimate_recovers_simulated_effect_under_confounding(
    traffic_of, weather_of
):
    """Rain adds 0.5 to severity and raises the share of freeway events; freeways add 2 regardless of weather."""
    rng = Random(11)
    days = [MIDNIGHT + timedelta(days=day) for day in range(120)]
    rainy_days = days[::3]
    events = [traffic("10:00", city="Dryville")]
    for day in days * 25:
        is_wet = day in rainy_days
        is_freeway = rng.random() < (0.8 if is_wet else 0.2)
        severity = 2 * is_freeway + (rng.random() < 0.25 + 0.5 * is_wet)
        start = day + timedelta(hours=rng.uniform(1, 23))
        events.append(
            traffic(
                start,
                severity=severity,
                street="North Fwy" if is_freeway else "Main St",
            )
        )
    rain_df = weather_of(*(rain(day, day + timedelta(days=1)) for day in rainy_days))

    aville, dryville = (
        causal.estimate_rain_effect(traffic_of(*events), rain_df)
        .orderBy("city")
        .collect()
    )
    assert aville.crude_difference == pytest.approx(1.7, abs=0.1)
    assert aville.ci_low < 0.5 < aville.ci_high and aville.std_error == pytest.approx(
        0.021, rel=0.4
    )
    assert (aville.wet_events, aville.dry_events, aville.wet_days) == (1000, 2000, 40)
    assert dryville.effect is None and dryville.ci_low is None


def test_causal_estimate_finds_no_effect_when_rain_only_shifts_street_or_hour(
    traffic_of, weather_of
):
    rng = Random(5)
    days = [MIDNIGHT + timedelta(days=day) for day in range(120)]
    streets = ("Main St", "Oak St")
    shifts_by_city = {"By street": (0.6, 0), "By hour": (0, 0.6)}
    rows = []
    for city, shifts in shifts_by_city.items():
        for day in days * 15:
            is_wet = day in days[::3]
            on_oak, is_later = (rng.random() < 0.2 + shift * is_wet for shift in shifts)
            rows.append(
                (
                    city,
                    day,
                    is_wet,
                    on_oak,
                    is_later,
                    2 * on_oak + is_later + (rng.random() < 0.5),
                )
            )
    events = [
        traffic(
            day + timedelta(hours=10.5 + 4 * is_later),
            city=city,
            severity=severity,
            street=streets[on_oak],
        )
        for city, day, _, on_oak, is_later, severity in rows
    ]
    rain_events = [
        rain(day, day + timedelta(hours=23), city=city)
        for day in days[::3]
        for city in shifts_by_city
    ]

    for estimate in causal.estimate_rain_effect(
        traffic_of(*events), weather_of(*rain_events)
    ).collect():
        city_data = np.array(
            [
                (*rest, 1, day.month > 2)
                for city, day, *rest in rows
                if city == estimate.city
            ],
            float,
        )
        ols_effect = np.linalg.lstsq(np.delete(city_data, 3, axis=1), city_data[:, 3])[
            0
        ][0]
        assert (
            estimate.crude_difference > 0.5 and estimate.ci_low < 0 < estimate.ci_high
        )
        assert estimate.effect == pytest.approx(ols_effect, abs=1e-9)
