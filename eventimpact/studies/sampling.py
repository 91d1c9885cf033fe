"""Reproducible stratified sampling for exploratory analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.operators.ranking import top_k_per_group
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.rain.matching import with_wet_flag
from eventimpact.scratch import materialize

SAMPLES_PER_STRATUM = 50


def stratified_sample(
    traffic: DataFrame, weather: DataFrame, per_stratum: int = SAMPLES_PER_STRATUM
) -> DataFrame:
    """Sample up to ``per_stratum`` latest reports per city, type and wet flag, weighted to represent the stratum.

    Events with the lowest SHA-256 hash of their ID are selected, so the result needs no seed and ignores row order.
    """
    strata_cols = ["city", "type", "wet"]
    latest_reports = get_latest_reports(
        traffic, ["city", "type", "severity", "start_time"]
    )
    flagged = with_wet_flag(latest_reports, weather, distinct=True)
    events = materialize(flagged.select("event_id", *strata_cols, "severity"), "strata")
    sample = top_k_per_group(
        events.withColumn("digest", F.sha2(F.col("event_id").cast("string"), 256)),
        strata_cols,
        ["digest"],
        per_stratum,
    )
    # Use a struct as a null-safe join key, since a null city or type is also a valid stratum.
    stratum_sizes = (
        events.groupBy(*strata_cols)
        .count()
        .select(F.struct(*strata_cols).alias("stratum"), "count")
    )
    return sample.join(
        stratum_sizes, F.struct(*strata_cols) == F.col("stratum")
    ).selectExpr(*events.columns, f"count / least(count, {per_stratum}) AS weight")
