"""The join shared by all temporal and spatial searches, with size and skew estimates for broadcasting and salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20

# Size of a field in a hash table, excluding string data and including its share of the row overhead.
_FIELD_BYTES = 12

# Sample fraction for detecting hot buckets, and the minimum sampled rows a bucket needs for a reliable estimate.
PROBED_SHARE = 0.001
_MIN_PROBED_ROWS = 20

# Skip salting with fewer input tasks than this: each task already handles about a third of the rows or more.
_MIN_SALTED_TASKS = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes. Supports string, numeric and numeric array columns."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    array_sizes = (
        F.coalesce(F.array_size(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    return F.octet_length(F.concat_ws("", *string_cols)) + _FIELD_BYTES * sum(
        array_sizes, len(df.columns)
    )


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs one aggregation over the data."""
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= limit_bytes


def join_in_buckets(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: str = "true",
    *,
    how: str,
    broadcast: bool = False,
    salt_hot: bool = False,
) -> DataFrame:
    """Equi-join on the ``on`` columns with an additional SQL ``condition``. Null keys never match.

    ``how`` is inner or one of the left joins. The join key is a hash of the columns, the *bucket*,
    since Spark sorts one number much faster than several columns. The columns themselves are compared
    only for the pairs that meet the condition.

    Set ``broadcast`` only after checking the right side's size. Otherwise a sort-merge join is forced,
    because Spark's size estimate ignores the rows added by exploding into bins. Both sides come
    straight from a shuffle, so adaptive query execution (AQE) can split a skewed bucket.

    AQE detects skew by compressed size, so it can miss large numbers of identical rows. Set
    ``salt_hot`` if the left side may contain them; it costs an extra scan of the left side's keys.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"The two sides differ in the type of {', '.join(mismatched_keys)}."
        )

    left, right = (df.withColumn("_bucket", F.xxhash64(*on)) for df in (left, right))
    if salt_hot and not broadcast and not left.isStreaming:
        left, right = _salt_hot_buckets(left, right)

    right_aliases = {name: f"_right_{name}" for name in ("_bucket", *on)}
    keys_match = " AND ".join(f"{name} = {right_aliases[name]}" for name in on)
    joined = left.join(
        right.withColumnsRenamed(right_aliases).hint(
            "broadcast" if broadcast else "merge"
        ),
        F.expr(
            f"_bucket = {right_aliases['_bucket']} AND IF({condition}, {keys_match}, false)"
        ),
        how,
    )
    return joined.drop("_bucket", *right_aliases.values())


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a ``summary`` with one row per key to a DataFrame whose keys may be heavily skewed.

    The summary is materialized and broadcast if it fits. Otherwise the hot keys are salted.
    """
    materialized = materialize(summary, "summary")
    return join_in_buckets(
        df,
        materialized,
        on,
        how=how,
        broadcast=fits_broadcast(materialized),
        salt_hot=True,
    )


def _salt_hot_buckets(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt the left side's hot buckets and replicate the matching right rows for each salt value.

    Duplicate rows differ only in their input partition, so the salt is based on the partition id, and
    duplicates from one partition stay together. Unlike a random salt, it is stable across task retries.
    """
    salt_counts = _estimate_salt_counts(left.select("_bucket"))
    if not salt_counts:
        return left, right
    bucket = F.col("_bucket")
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.when(
        bucket.isin(list(salt_counts)), salt_count_map[bucket]
    ).otherwise(1)
    left = left.withColumn("_salt", F.spark_partition_id() % num_salts)
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_key = bucket.bitwiseXOR(F.col("_salt"))
    return left.withColumn("_bucket", salted_key).drop("_salt"), right.withColumn(
        "_bucket", salted_key
    ).drop("_salt")


def _estimate_salt_counts(buckets: DataFrame) -> dict[int, int]:
    """Estimate how many salts each hot bucket needs so that no split exceeds a quarter of an average task's rows.

    Sizes are estimated from a sample. They affect only the partitioning, never the join result.
    The output is bounded, since fewer than four buckets per shuffle partition can be that large.
    """
    if buckets.rdd.getNumPartitions() < _MIN_SALTED_TASKS:
        return {}
    sample = buckets.sample(PROBED_SHARE, seed=0)
    sample_size = sample.count()
    if sample_size < _MIN_PROBED_ROWS:
        return {}
    num_splits = 4 * int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_buckets = (
        sample.groupBy("_bucket")
        .count()
        .filter(f"count >= {_MIN_PROBED_ROWS} AND {num_splits} * count > {sample_size}")
    )
    return {
        bucket: math.ceil(num_splits * count / sample_size)
        for bucket, count in hot_buckets.collect()
    }
