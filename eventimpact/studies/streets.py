"""Street-level analysis of traffic events in rain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import month_start
from eventimpact.functions.columns import all_not_null
from eventimpact.operators.ranking import top_k_per_group
from eventimpact.rain.matching import with_wet_flag
from eventimpact.scratch import materialize
from eventimpact.traffic import IS_ACCIDENT

TOP_STREETS_PER_CITY = 5
MIN_SUPPORT_DENOMINATOR = 1000

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14


def find_top_accident_streets(
    traffic: DataFrame, weather: DataFrame, top_k: int = TOP_STREETS_PER_CITY
) -> DataFrame:
    """Return each city's ``top_k`` streets by number of accidents in rain."""
    counts = (
        with_wet_flag(
            traffic.filter(IS_ACCIDENT).filter(all_not_null("city", "street")), weather
        )
        .groupBy("city", "street")
        .agg(F.count("*").alias("accidents"), F.count_if("wet").alias("wet_accidents"))
        .filter("wet_accidents > 0")
    )
    return top_k_per_group(
        counts, ["city"], [F.desc("wet_accidents"), "street"], top_k, "street_rank"
    ).selectExpr(
        "city",
        "street",
        "street_rank",
        "accidents",
        "wet_accidents",
        "wet_accidents / accidents AS wet_share",
    )


def estimate_affected_streets(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate the distinct streets with events in rain per state and month, plus a state total with a null month.

    State totals are computed by merging the monthly sketches, so the rows are read and shuffled only once.
    """
    return (
        with_wet_flag(traffic.filter(all_not_null("state", "street")), weather)
        .filter("wet")
        .groupBy("state", month_start("start_time").alias("month_start"))
        .agg(
            F.count("*").alias("wet_events"),
            F.hll_sketch_agg(F.xxhash64("city", "street"), _HLL_PRECISION).alias(
                "sketch"
            ),
        )
        .groupingSets([["state", "month_start"], ["state"]], "state", "month_start")
        .agg(
            F.sum("wet_events").alias("wet_events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("streets"),
        )
    )


def find_frequent_streets(
    traffic: DataFrame,
    weather: DataFrame,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return the streets that account for at least ``1 / support_denominator`` of all events in rain.

    Counts are combined map-side and partitioned by street, so exact counting costs about as much as a sketch.
    """
    counts = materialize(
        with_wet_flag(traffic.filter("street IS NOT NULL"), weather)
        .filter("wet")
        .groupBy("city", "street")
        .agg(F.count("*").alias("wet_events")),
        "streets",
    )
    total = counts.agg(F.sum("wet_events")).first()[0] or 0
    return counts.filter(f"wet_events * {support_denominator} >= {total}").withColumn(
        "total_wet_events", F.lit(total).cast("long")
    )
