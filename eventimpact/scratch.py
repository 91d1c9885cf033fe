"""Materialize intermediate results in shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventimpact.session import session_settings
from eventimpact.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PARENT_FOLDER_KEY = "eventimpact.scratch.enclosingFolder"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unused path below ``spark.checkpoint.dir``."""
    parent_dir = spark.conf.get(_PARENT_FOLDER_KEY, None) or _get_checkpoint_dir(spark)
    return f"{parent_dir.rstrip('/')}/eventimpact-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


def materialize_steps(
    spark: SparkSession, build_result: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_result``, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with temporary_scratch(spark):
        return _write_and_reload(build_result(), path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the scratch tables of a ``with`` block in a temporary directory that is deleted on exit.

    Results may read from scratch tables, so collect or write them inside the block.
    """
    scratch_dir = new_scratch_path(spark, "block")
    file_system, hadoop_path = files.locate(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        with session_settings(spark, {_PARENT_FOLDER_KEY: scratch_dir}):
            yield
    finally:
        file_system.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local mode defaults to the temp directory; clusters must set a shared one."""
    if checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir
    if spark.conf.get("spark.master", "").partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()
