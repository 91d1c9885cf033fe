"""Merge overlapping station reports into continuous rain intervals per city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import SECOND, from_epoch_micros
from eventimpact.operators.running import compute_running_aggregates, merge_runs
from eventimpact.operators.spans import explode_span_edges, to_half_open_spans
from eventimpact.rain.events import CODE_COUNTS, max_active_rain_code, build_rain_spans


def find_rain_onsets(weather: DataFrame) -> DataFrame:
    """Return the city and start time (``at``) of each rain spell."""
    return _flag_rain_onsets(weather).filter("is_onset").select("city", "at")


def rain_spells(weather: DataFrame) -> DataFrame:
    """Merge each city's overlapping or adjacent rain intervals into spells and compute the dry gap before each."""
    starts = _flag_rain_onsets(weather).selectExpr(
        "*", "at AS onset", "IF(is_onset, at - reach_before, NULL) AS dry_micros"
    )
    spells = merge_runs(
        starts,
        ["city"],
        "is_onset",
        {
            "onset": F.min,
            "reach": F.max,
            "reports": F.sum,
            "peak_code": F.max,
            "dry_micros": F.max,
        },
    )
    return spells.select(
        "city",
        from_epoch_micros("onset").alias("spell_start"),
        from_epoch_micros("reach").alias("spell_end"),
        "reports",
        "peak_code",
        (F.col("dry_micros") / SECOND).alias("dry_seconds_before"),
    )


def build_intensity_intervals(weather: DataFrame) -> DataFrame:
    """Build the maximal intervals over which a city's highest rain intensity is constant.

    Input and output intervals are half-open, ``[start, end)``, so adjacent intervals merge without gaps or overlap.
    """
    edges = explode_span_edges(
        to_half_open_spans(build_rain_spans(weather)), ["city"], CODE_COUNTS
    )
    old_code = max_active_rain_code(lambda name: F.col(f"{name}_before"))
    new_code = max_active_rain_code(lambda name: F.col(f"{name}_before") + F.col(name))
    transitions = (
        compute_running_aggregates(edges, ["city"], dict.fromkeys(CODE_COUNTS, F.sum))
        .select("city", "at", old_code.alias("old"), new_code.alias("new"))
        .filter("old IS DISTINCT FROM new")
    )
    # Each transition closes the old code's interval and opens one for the new code.
    bounds = transitions.selectExpr(
        "city",
        "at",
        "at AS first",
        "at AS last",
        "inline(array(struct(old AS rain_code, false AS opens), struct(new AS rain_code, true AS opens)))",
    ).filter("rain_code IS NOT NULL")
    intervals = merge_runs(
        bounds, ["city"], "opens", {"first": F.min, "last": F.max, "rain_code": F.max}
    )
    return intervals.select(
        "city",
        from_epoch_micros("first").alias("from_time"),
        from_epoch_micros("last").alias("to_time"),
        "rain_code",
    )


def _flag_rain_onsets(weather: DataFrame) -> DataFrame:
    """Return one row per city and rain start time, flagged as an onset if all earlier rain ended before it."""
    starts = build_rain_spans(weather).selectExpr(
        "city",
        "span_start AS at",
        "span_end AS reach",
        "1 AS reports",
        "rain_code AS peak_code",
    )
    running_aggs = compute_running_aggregates(
        starts, ["city"], {"reach": F.max, "reports": F.sum, "peak_code": F.max}
    )
    return running_aggs.withColumn(
        "is_onset", F.expr("reach_before IS NULL OR reach_before < at")
    )
