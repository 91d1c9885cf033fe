"""Peak number of concurrent traffic events per city."""

from pyspark.sql import DataFrame

from eventimpact.functions.clock import from_epoch_micros
from eventimpact.operators.peaks import compute_peak_overlap
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.operators.spans import to_spans, to_half_open_spans
from eventimpact.rain.matching import with_coverage_flag, build_rain_coverage


def find_peak_concurrent_events(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each city's peak concurrent event count, when it was first reached, and whether it was raining.

    Only the latest report of each event is used. End times are exclusive.
    """
    events = get_latest_reports(traffic, ["city", "start_time", "end_time"]).filter(
        "city IS NOT NULL"
    )
    peaks = compute_peak_overlap(
        to_half_open_spans(to_spans(events)), ["city"], "event_id"
    )
    city_peaks = peaks.select(
        "city",
        peaks["peak"].alias("peak_events"),
        from_epoch_micros("at").alias("peak_time"),
    )
    return with_coverage_flag(
        city_peaks, build_rain_coverage(weather), "peak_time", "raining", distinct=True
    )
