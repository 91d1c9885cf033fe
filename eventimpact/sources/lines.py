"""Read text files as a lines table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventimpact.operators.joins import join_summary
from eventimpact.scratch import materialize
from eventimpact.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory tree as ``line_id``, ``file_name`` (relative to ``path``), ``line_no`` and ``line``.

    Files may be compressed. A file whose first line ends in CRLF is treated as CRLF throughout; otherwise carriage
    returns are kept as data. The splits of a large file are read in parallel and line numbers are derived from
    per-split line counts, so no single task has to process the whole file.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # IDs are consecutive within a partition. Materialize them so that they no longer depend on how the files are read.
    lines_df = materialize(
        raw_df.selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "value",
        ),
        "lines",
    )
    file_window = Window.partitionBy("uri").orderBy("split")
    splits_df = (
        lines_df.groupBy("uri", "split")
        .agg(
            F.min("line_id").alias("first_id"),
            F.count("*").alias("lines"),
            F.min_by(F.col("value").endswith("\r"), "line_id").alias(
                "starts_with_crlf"
            ),
        )
        .select(
            "uri",
            "split",
            files.relative_path(spark, F.col("uri"), path).alias("file_name"),
            (
                F.sum("lines").over(file_window)
                - F.col("lines")
                - F.col("first_id")
                + 1
            ).alias("shift"),
            F.first("starts_with_crlf").over(file_window).alias("has_crlf"),
        )
    )
    return join_summary(lines_df, splits_df, ["uri", "split"], "inner").selectExpr(
        "line_id",
        "file_name",
        "line_id + shift AS line_no",
        r"IF(has_crlf AND endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
