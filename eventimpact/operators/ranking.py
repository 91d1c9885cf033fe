"""Row numbering and top-k selection without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.columns import ColumnOrName, row_index_in_partition
from eventimpact.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "row_no"
) -> DataFrame:
    """Add a global, 1-based row number in the given order.

    Rows are sorted, indexed within each range partition and offset by the sizes of the preceding
    partitions. The sorted rows are materialized first, so a task retry cannot change the numbering.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_part": F.spark_partition_id(), "_position": row_index_in_partition()}
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_sql = f"array({', '.join(map(str, offsets))})[_part] + _position"
    return sorted_df.selectExpr(
        *df.columns, f"CAST({row_number_sql} AS INT) AS {output_col}"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1.

    Spark optimises this pattern into a window group limit that also runs before the shuffle, so each input task
    emits at most ``k`` rows per group. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    numbered = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.filter(f"{output_col} <= {k}")


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number per non-null ``key`` by subtracting the group's offset from the global row number."""
    numbered = with_row_number(df, [key, *order_by], output_col)
    group_offsets = numbered.groupBy(key).agg(F.min(output_col).alias("_first"))
    return numbered.join(group_offsets, key).selectExpr(
        *df.columns, f"{output_col} - _first + 1 AS {output_col}"
    )
