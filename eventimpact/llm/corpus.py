"""Helpers for reading corpus tables and sampling documents without shuffling the full corpus text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.operators.joins import fits_broadcast
from eventimpact.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    The split is reproducible in any engine.
    """
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def measured(materialized_df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table of strings and numbers: broadcast if it fits, otherwise sort-merge."""
    return materialized_df.hint(
        "broadcast" if fits_broadcast(materialized_df) else "merge"
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize the ``text`` and binary ``label`` of up to ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 or 1 and null texts are dropped. Rows are deduplicated by text, and conflicting labels
    resolve to 1. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string")).filter(
        "text IS NOT NULL"
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return materialize(sample, "labelled-sample").coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
