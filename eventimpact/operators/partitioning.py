"""Scan tuning: repartition small scans for parallelism and build data-skipping filters for large ones."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventimpact.functions.columns import any_of
from eventimpact.scratch import materialize

_MAX_RANGES = 32


def repartition_for_parallelism(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition by ``id_col`` across all cores if the scan would use at most half of them.

    Spark sizes scan tasks by compressed bytes, so one task may end up with a large amount of text
    to parse. A table large enough to occupy the cluster is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, id_col)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def build_range_filter(
    df: DataFrame, column: str, bounds: Iterable[int | None] = ()
) -> Column:
    """Build a filter of at most 32 ranges covering every integer in ``column``, for Parquet file and page skipping.

    ``bounds`` is the column's minimum and maximum. Passing it saves one of the two scans.
    """
    non_null = df.filter(F.col(column).isNotNull())
    min_max = (F.min(column), F.max(column))
    min_value, max_value = bounds or non_null.agg(*min_max).first()
    if min_value is None:
        return F.lit(False)
    range_id = F.expr(
        f"(CAST({column} AS DECIMAL(20)) - ({min_value})) DIV {(max_value - min_value) // _MAX_RANGES + 1}"
    )
    return any_of(
        F.col(column).between(low, high)
        for _, low, high in non_null.groupBy(range_id).agg(*min_max).collect()
    )


def materialize_with_ranges(
    df: DataFrame, column: str, label: str
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with a range filter on ``column``, using bounds observed during the write."""
    bounds = Observation()
    materialized = materialize(df.observe(bounds, F.min(column), F.max(column)), label)
    return materialized, build_range_filter(materialized, column, bounds.get.values())
