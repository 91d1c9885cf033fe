"""Exact quantiles of large groups.

Spark's ``percentile`` keeps all of a group's distinct values in one buffer. Here a coarse histogram
finds the buckets that contain the target ranks, and only those buckets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# On this logarithmic scale a bucket is about 0.4% wide, and all bigint values fit in 11,200 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def compute_exact_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with each named quantile of ``value_col``, interpolated linearly between ranks.

    ``value_counts`` has one row per group and distinct value, and is read twice. Keys and values must
    be non-null, and values must be non-negative.
    """
    histogram = value_counts.selectExpr(
        *keys,
        value_col,
        f"{count_col} AS _rows",
        f"floor(log1p({value_col}) * {_BUCKETS_PER_LOG_UNIT}) AS _band",
    )
    positions = {
        name: f"{fraction!r}D * (_total - 1)" for name, fraction in quantiles.items()
    }
    ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .withColumn(
            "_below",
            F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows"),
        )
        .filter(" OR ".join(map(_contains_rank_sql, ranks)))
        .drop("_rows")
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked = histogram.join(target_buckets, [*keys, "_band"]).withColumn(
        "_below", F.col("_below") + F.sum("_rows").over(bucket_window) - F.col("_rows")
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.expr(_interpolate_sql(value_col, position)).alias(name)
            for name, position in positions.items()
        )
    )


def _contains_rank_sql(rank: str) -> str:
    return f"(_below <= {rank} AND {rank} < _below + _rows)"


def _interpolate_sql(value_col: str, position: str) -> str:
    low, high = (
        f"max(IF({_contains_rank_sql(f'{round_fn}({position})')}, {value_col}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * max({position} - floor({position}))"
