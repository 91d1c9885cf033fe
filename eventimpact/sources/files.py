"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON marker file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON marker file atomically. An existing marker is never overwritten."""
    file_system, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}.")


def write_folder_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Create a directory atomically: ``write`` populates a temporary sibling directory, which is then renamed.

    The temporary directory is deleted on failure. A killed job leaves it behind, but Spark's readers ignore its name.
    """
    file_system, hadoop_path = locate(spark, path)
    temp_dir = f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    temp_path = locate(spark, temp_dir)[1]
    file_system.mkdirs(temp_path)
    try:
        write(temp_dir)
        if file_system.exists(hadoop_path) or not file_system.rename(
            temp_path, hadoop_path
        ):
            raise FileExistsError(f"Something else is already at {path}.")
    except BaseException:
        file_system.delete(temp_path, True)
        raise


def relative_path(spark: SparkSession, uri: Column, root: str) -> Column:
    """Return the path of ``uri`` relative to ``root``, or the file name if ``root`` is not a directory."""
    file_system, hadoop_path = locate(spark, root)
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    if not file_system.isDirectory(hadoop_path):
        return F.substring_index(path, "/", -1)
    return F.substr(
        path,
        F.lit(
            len(file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/"))
            + 2
        ),
    )


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path`` via the JVM, as PySpark has no file system API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
