"""Significance tests and event type mix adjustment for the severity difference between wet and dry traffic.

Unlike the reports, these studies count each traffic row once, regardless of how many rain spans it matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.columns import all_not_null
from eventimpact.rain.matching import (
    DRY,
    RAIN_CONDITIONS,
    WET_DRY_FILTERS,
    with_rain_condition,
    with_wet_flag,
)


def filter_complete_traffic(traffic: DataFrame) -> DataFrame:
    """Return the rows with a non-null city, type and severity."""
    return traffic.filter(all_not_null("city", "type", "severity"))


def welch_test(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Run Welch's t-test on mean severity for each city and type with at least two wet and two dry rows."""
    moments = []
    for label, condition in WET_DRY_FILTERS.items():
        severity = f"IF({condition}, severity, NULL)"
        # Force zero variance for constant groups: merging partial variances introduces floating-point error.
        variance = f"IF(min({severity}) = max({severity}), 0, var_samp({severity}))"
        moments += [
            f"count({severity}) AS {label}_n",
            f"avg({severity}) AS {label}_avg",
            f"try_divide({variance}, count({severity})) AS {label}_noise",
        ]
    dof_denominator = " + ".join(
        f"try_divide({label}_noise * {label}_noise, {label}_n - 1)"
        for label in WET_DRY_FILTERS
    )
    return (
        with_wet_flag(filter_complete_traffic(traffic), weather)
        .groupBy("city", "type")
        .agg(*map(F.expr, moments))
        .filter("wet_n >= 2 AND dry_n >= 2")
        .selectExpr(
            "*", "wet_avg - dry_avg AS difference", "wet_noise + dry_noise AS noise"
        )
        .selectExpr(
            "city",
            "type",
            "wet_n",
            "dry_n",
            "difference",
            "sqrt(noise) AS std_error",
            "try_divide(difference, sqrt(noise)) AS t_value",
            f"try_divide(noise * noise, {dof_denominator}) AS dof",
        )
    )


def mix_adjusted_difference(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each city's wet-minus-dry difference, both pooled across types and with the type mix held fixed.

    Rain brings more accidents, which are severe in any weather; the adjusted difference controls for this.
    """
    agg_exprs = [
        F.expr(sql)
        for label, condition in WET_DRY_FILTERS.items()
        for sql in (
            f"count_if({condition}) AS {label}_n",
            f"sum(IF({condition}, severity, 0)) AS {label}_sum",
        )
    ]
    type_difference = "(wet_sum / wet_n - dry_sum / dry_n)"
    return (
        with_wet_flag(filter_complete_traffic(traffic), weather)
        .groupBy("city", "type")
        .agg(*agg_exprs)
        .filter("wet_n > 0 AND dry_n > 0")
        .groupBy("city")
        .agg(
            F.count("*").cast("int").alias("types_used"),
            F.expr(
                "sum(wet_sum) / sum(wet_n) - sum(dry_sum) / sum(dry_n) AS crude_difference"
            ),
            F.expr(
                f"sum({type_difference} * (wet_n + dry_n)) / sum(wet_n + dry_n) AS adjusted_difference"
            ),
        )
    )


def compute_intensity_association(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between severity and rain condition for each type.

    Conditions are pivoted into columns, so empty cells of the contingency table need no rows of their own.
    """
    conditions = [DRY, *RAIN_CONDITIONS.values()]
    observed = (
        with_rain_condition(traffic.filter(all_not_null("type", "severity")), weather)
        .groupBy("type", "severity")
        .agg(
            *(
                F.expr(f"count_if(condition = '{name}') AS {name}")
                for name in conditions
            )
        )
        .withColumn("of_severity", F.expr(" + ".join(conditions)))
    )
    marginal_totals = (
        observed.groupBy("type")
        .agg(
            *(F.sum(name).alias(f"all_{name}") for name in conditions),
            F.sum("of_severity").alias("event_count"),
            F.count("*").alias("severities"),
        )
        .withColumn(
            "conditions",
            F.expr(" + ".join(f"IF(all_{name} > 0, 1, 0)" for name in conditions)),
        )
    )

    def build_chi_square_term(name: str) -> str:
        expected = f"(all_{name} / event_count * of_severity)"
        return f"coalesce(try_divide(pow({name} - {expected}, 2), {expected}), 0)"

    return (
        observed.join(marginal_totals, "type")
        .groupBy("type", "event_count", "conditions", "severities")
        .agg(
            F.expr(
                f"sum({' + '.join(map(build_chi_square_term, conditions))}) AS statistic"
            )
        )
        .withColumn("dof", F.expr("CAST((conditions - 1) * (severities - 1) AS INT)"))
        .selectExpr(
            "type",
            "event_count",
            "IF(dof = 0, 0, statistic) AS chi_square",
            "dof",
            "sqrt(try_divide(statistic, event_count * (least(conditions, severities) - 1))) AS cramers_v",
        )
    )
