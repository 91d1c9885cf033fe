"""Find the peak number of concurrent spans and when it occurs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.operators.spans import explode_span_edges


def compute_peak_overlap(
    spans: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each key's maximum number of concurrent spans (``peak``) and the earliest time it occurs (``at``).

    The active count is a running sum over all span edges. Range partitioning splits the edges evenly,
    even when they are skewed towards one key or timestamp. Each partition computes its local peak,
    leaving one row per partition and key, which is then offset by the spans still open from earlier partitions.
    """
    # Ends sort before starts at the same timestamp, so no partial sum exceeds the true count.
    order_by = ["at", "change"]
    local_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_peaks = (
        explode_span_edges(spans, [*keys, id_col], {"change": "1"})
        .repartitionByRange(*order_by, id_col)
        .select(*keys, *order_by, F.spark_partition_id().alias("_stretch"))
        .withColumn("active", F.sum("change").over(local_window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.sum("change").alias("net"),
            F.expr("max(struct(active, -at AS earliness)) AS top"),
        )
    )
    prior_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        local_peaks.withColumn(
            "active",
            F.col("top.active")
            + F.coalesce(F.sum("net").over(prior_partitions), F.lit(0)),
        )
        .groupBy(*keys)
        .agg(F.expr("max(struct(active, top.earliness)) AS top"))
        .selectExpr(*keys, "top.active AS peak", "-top.earliness AS at")
    )
