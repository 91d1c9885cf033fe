"""Per-state logistic regression for the odds that a traffic event is an accident."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import is_weekend
from eventimpact.functions.columns import all_not_null
from eventimpact.models.glm import fit_glm, logistic
from eventimpact.rain.matching import RAIN_CONDITIONS, with_rain_condition
from eventimpact.traffic import IS_ACCIDENT


def compute_odds_ratios(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute per-state odds ratios for the intercept, each rain condition and the UTC weekend flag.

    All terms are binary, so Spark aggregates each state to at most ten cells of counts, regardless of
    its size. Fitting on those cells is exactly equivalent to fitting on the individual rows.
    """
    return (
        with_rain_condition(
            traffic.where(all_not_null("state", "type", "start_time")), weather
        )
        .groupBy("state", "condition", is_weekend("start_time").alias("weekend"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.expr(IS_ACCIDENT)).alias("accidents"),
        )
        .groupBy("state")
        .applyInPandas(
            _fit_state_model,
            "state string, term string, event_count bigint, odds_ratio double",
        )
    )


def _fit_state_model(cells: pd.DataFrame) -> pd.DataFrame:
    rain_terms = {name: cells["condition"] == name for name in RAIN_CONDITIONS.values()}
    terms = pd.DataFrame({"intercept": True, **rain_terms, "weekend": cells["weekend"]})
    design = terms.to_numpy(dtype=np.int64)
    event_counts = cells["events"].to_numpy()
    coefficients = fit_glm(
        design, cells["accidents"].to_numpy(), event_counts, logistic
    )
    return pd.DataFrame(
        {
            "state": cells["state"].iloc[0],
            "term": terms.columns,
            "event_count": event_counts @ design,
            "odds_ratio": np.exp(coefficients),
        }
    )
