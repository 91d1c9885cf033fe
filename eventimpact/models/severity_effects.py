"""Estimate the effect of each rain intensity on severity, with a fixed effect per (city, type) pair."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.rain.matching import RAIN_CONDITIONS, with_rain_condition
from eventimpact.studies.significance import filter_complete_traffic

RIDGE_PENALTY = 1.0


def estimate_intensity_effects(
    traffic: DataFrame, weather: DataFrame, ridge: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each rain condition's effect relative to dry roads by ridge regression, penalising only those effects.

    Demeaning every variable within its (city, type) group absorbs any number of fixed effects
    (the Frisch-Waugh-Lovell theorem). Spark aggregates the four remaining normal equations in one pass.
    """
    conditions = list(RAIN_CONDITIONS.values())
    group_stats = (
        with_rain_condition(filter_complete_traffic(traffic), weather)
        .groupBy("city", "type")
        .agg(
            F.count("*").alias("n"),
            F.avg("severity").alias("mean"),
            *(
                F.expr(f"count_if(condition = '{name}') AS n_{name}")
                for name in conditions
            ),
            *(
                F.expr(f"sum(IF(condition = '{name}', severity, 0)) AS sum_{name}")
                for name in conditions
            ),
        )
    )

    def build_sums_sql(terms: list[str]) -> str:
        return f"array({', '.join(f'coalesce(sum({term}), 0)' for term in terms)})"

    counts, cross_products, moments = group_stats.selectExpr(
        build_sums_sql([f"n_{a}" for a in conditions]),
        build_sums_sql(
            [
                f"n_{a} * ({int(a == b)} - n_{b} / n)"
                for a in conditions
                for b in conditions
            ]
        ),
        build_sums_sql([f"sum_{a} - n_{a} * mean" for a in conditions]),
    ).first()

    identity = np.eye(len(conditions))
    effects = np.linalg.solve(
        np.reshape(cross_products, identity.shape) + ridge * identity, moments
    )
    effect_rows = F.arrays_zip(
        F.lit(conditions), F.lit(counts).cast("array<bigint>"), F.lit(effects.tolist())
    )
    result = traffic.sparkSession.range(1, numPartitions=1).select(
        F.inline(effect_rows)
    )
    return result.toDF("condition", "event_count", "effect")
