"""Bootstrap confidence intervals for the wet-minus-dry difference in mean severity.

Resampling n rows with replacement is equivalent to drawing multinomial counts from their histogram.
Spark aggregates each group into a small severity histogram, so the resampling cost is independent of n.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.rain.matching import WET_DRY_FILTERS, with_wet_flag
from eventimpact.studies.significance import filter_complete_traffic

MIN_ROWS = 10
RESAMPLES = 2000
_CI_QUANTILES = (0.025, 0.975)


def bootstrap_difference_intervals(
    traffic: DataFrame, weather: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return the difference and its 95% percentile interval for each city and type with enough wet and dry rows.

    Each group's seed is derived from its key, so reruns and task retries produce the same bounds.
    """
    wet_mean, dry_mean = (
        F.expr(f"try_divide(sum(severity * {label}_n), sum({label}_n))")
        for label in WET_DRY_FILTERS
    )
    histograms = (
        with_wet_flag(filter_complete_traffic(traffic), weather)
        .groupBy("city", "type", "severity")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {label}_n")
                for label, condition in WET_DRY_FILTERS.items()
            )
        )
        .groupBy("city", "type")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(array(severity, wet_n, dry_n)))) AS histogram"
            ),
            (wet_mean - dry_mean).alias("difference"),
            F.sum("wet_n").alias("wet_n"),
            F.sum("dry_n").alias("dry_n"),
        )
        .where(f"wet_n >= {MIN_ROWS} AND dry_n >= {MIN_ROWS}")
    )

    @F.pandas_udf("ci_low double, ci_high double")
    def compute_interval(histogram: pd.Series, group_seed: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(partial(_bootstrap_interval, resamples), histogram, group_seed),
            columns=["ci_low", "ci_high"],
        )

    bounds = compute_interval(
        "histogram", F.shiftrightunsigned(F.xxhash64("city", "type", F.lit(seed)), 1)
    )
    # Repartition explicitly: the histograms are so small that AQE would coalesce all resampling into one task.
    repartitioned = histograms.repartition(
        traffic.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.withColumn("bounds", bounds).select(
        "city", "type", "wet_n", "dry_n", "difference", "bounds.*"
    )


def _bootstrap_interval(resamples: int, histogram: np.ndarray, seed: int) -> np.ndarray:
    severities, *counts = histogram.reshape(-1, 3).T
    rng = np.random.default_rng(seed)
    wet_means, dry_means = (
        rng.multinomial(n.sum(), n / n.sum(), resamples) @ severities / n.sum()
        for n in counts
    )
    return np.quantile(wet_means - dry_means, _CI_QUANTILES, method="inverted_cdf")
