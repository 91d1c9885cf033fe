"""Check the reports' assumption that rain at one station means rain across the whole city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import HOUR
from eventimpact.functions.columns import all_not_null
from eventimpact.operators.joins import fits_broadcast, join_in_buckets
from eventimpact.operators.spans import DAY_BINS, to_half_open_spans
from eventimpact.operators.timeline import merge_overlapping_spans
from eventimpact.rain.events import build_rain_spans
from eventimpact.scratch import materialize

_LOCATION_KEYS = ["city", "state"]
_STATION_KEYS = [*_LOCATION_KEYS, "station_id"]
_STATION_PAIR_KEYS = [*_LOCATION_KEYS, "station_a", "station_b"]


def compute_station_agreement(weather: DataFrame) -> DataFrame:
    """For each station pair in a location, compute the rain hours at both and at each alone, and their Jaccard index.

    The overlap is derived by inclusion-exclusion (A + B - union), so intervals only need to be merged,
    never joined to each other. A station's own rain duration comes from pairing it with itself.
    """
    valid_weather = weather.filter(all_not_null(*_STATION_KEYS))
    stations = valid_weather.select(*_STATION_KEYS).distinct()
    pairs = materialize(
        stations.join(stations.toDF(*_LOCATION_KEYS, "partner"), _LOCATION_KEYS),
        "station-pairs",
    )
    pair_columns = {
        "station_a": F.least("station_id", "partner"),
        "station_b": F.greatest("station_id", "partner"),
    }

    spans = materialize(
        merge_overlapping_spans(
            DAY_BINS.cut(to_half_open_spans(build_rain_spans(valid_weather))),
            _STATION_KEYS,
        ),
        "station-rain",
    )
    pair_spans = join_in_buckets(
        spans,
        pairs,
        _STATION_KEYS,
        how="inner",
        broadcast=fits_broadcast(pairs),
        salt_hot=True,
    )
    union_spans = merge_overlapping_spans(
        pair_spans.withColumns(pair_columns), _STATION_PAIR_KEYS
    )
    pair_durations = materialize(
        union_spans.select(
            *_STATION_PAIR_KEYS,
            DAY_BINS.time_in_slot("span_start", "(span_end + 1)").alias("either"),
        )
        .unionByName(
            pairs.withColumns(pair_columns).select(
                *_STATION_PAIR_KEYS, F.lit(0).alias("either")
            )
        )
        .groupBy(*_STATION_PAIR_KEYS)
        .agg(F.sum("either").alias("either")),
        "rain-times",
    )
    station_durations = pair_durations.filter("station_a = station_b").drop("station_b")
    return (
        pair_durations.filter("station_a < station_b")
        .join(
            station_durations.toDF(*_LOCATION_KEYS, "station_a", "at_a"),
            [*_LOCATION_KEYS, "station_a"],
        )
        .join(
            station_durations.toDF(*_LOCATION_KEYS, "station_b", "at_b"),
            [*_LOCATION_KEYS, "station_b"],
        )
        .selectExpr(
            *_STATION_PAIR_KEYS,
            f"(at_a + at_b - either) / {HOUR} AS both_hours",
            f"(either - at_b) / {HOUR} AS only_a_hours",
            f"(either - at_a) / {HOUR} AS only_b_hours",
            "try_divide(at_a + at_b - either, either) AS agreement",
        )
    )
