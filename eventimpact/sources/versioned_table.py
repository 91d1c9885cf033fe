"""A versioned Parquet table with atomic partition replacement.

Spark's dynamic partition overwrite deletes before it renames, so a failure in between loses data, and
it cannot truncate a partition. Here each write goes to a new commit directory, and a small manifest,
written last, maps commits to their partitions. Readers see either the old version or the new one, and
unaffected partitions are not rewritten. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventimpact.functions.columns import any_of
from eventimpact.scratch import materialize
from eventimpact.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INITIAL_MANIFEST = {"version": 0, "commits": {}, "note": None}


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path`` with the DDL ``schema``, optionally partitioned by one column.

    As in any partitioned Parquet table, an empty partition value reads back as null. The files of
    a partitioned table are sorted by the ``sort_by`` columns.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been written yet."""
        commits = self._manifest()["commits"]
        reader = self.spark.read.schema(f"{self.schema}, commit string")
        if not commits:
            return reader.parquet().drop("commit")
        df = reader.option("basePath", self._data).parquet(
            *(f"{self._data}/commit={commit_id}" for commit_id in commits)
        )
        if self.partition_by:
            commit_filters = (
                (F.col("commit") == commit_id) & self.in_partitions(partitions)
                for commit_id, partitions in commits.items()
            )
            df = df.filter(any_of(commit_filters))
        return df.select(*self._columns)

    @property
    def note(self) -> Any:
        """The user metadata committed with the current version."""
        return self._manifest()["note"]

    def replace(self, df: DataFrame, note: Any = None) -> None:
        """Overwrite the entire table with ``df``."""
        version = self._manifest()["version"]
        commit_id, written_partitions = self._write(df)
        self._publish(version + 1, {commit_id: written_partitions}, note)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[str | None] = (), note: Any = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``emptied``."""
        manifest = self._manifest()
        new_commit_id, written_partitions = self._write(df)
        replaced_partitions = {*written_partitions, *emptied}
        retained_commits = {
            commit_id: [p for p in partitions if p not in replaced_partitions]
            for commit_id, partitions in manifest["commits"].items()
        }
        self._publish(
            manifest["version"] + 1,
            retained_commits | {new_commit_id: written_partitions},
            note,
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, which must determine the partition. ``updates_df`` is evaluated only once."""
        existing_df = self.read()
        if self.partition_by:
            updates_df = materialize(updates_df, "upserts")
            existing_df = existing_df.filter(
                self.in_partitions(self.partitions_of(updates_df))
            )
        combined_df = existing_df.selectExpr("*", "false AS _is_new").unionByName(
            updates_df.selectExpr("*", "true AS _is_new")
        )
        latest_record = F.max_by(
            F.struct(*existing_df.drop(*keys).columns), "_is_new"
        ).alias("_newest")
        self.replace_partitions(
            combined_df.groupBy(*keys).agg(latest_record).select(*keys, "_newest.*")
        )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the partition values present in ``df``."""
        return [
            value or None
            for (value,) in df.select(self._partition_text).distinct().collect()
        ]

    def in_partitions(self, partitions: Sequence[str | None]) -> Column:
        """Return a filter that prunes the scan to the given partitions."""
        value_filter = self._partition_text.isin(
            [value for value in partitions if value is not None]
        )
        return (
            value_filter | self._partition_text.isNull()
            if None in partitions
            else value_filter
        )

    def superseded_folders(self) -> list[str]:
        """List directories unused by the current version, for a retention job to delete while no writer is active."""
        active_dirs = {
            f"commit={commit_id}" for commit_id in self._manifest()["commits"]
        }
        return [
            f"{self._data}/{name}"
            for name in files.list_folder(self.spark, self._data)
            if name not in active_dirs
        ]

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _partition_text(self) -> Column:
        return F.col(self.partition_by).cast("string")

    def _write(self, df: DataFrame) -> tuple[str, list[str | None]]:
        """Write ``df`` to a new commit directory and return the commit ID and the partitions written."""
        commit_id = uuid.uuid4().hex
        commit_dir = f"{self._data}/commit={commit_id}"
        df = df.select(*self._columns)
        if not self.partition_by:
            df.write.parquet(commit_dir)
            return commit_id, [None]
        sorted_df = df.hint("rebalance", self.partition_by).sortWithinPartitions(
            self.partition_by, *self.sort_by
        )
        sorted_df.write.partitionBy(self.partition_by).parquet(commit_dir)
        partitions = [
            unquote(name.partition("=")[2])
            for name in files.list_folder(self.spark, commit_dir)
            if "=" in name
        ]
        return commit_id, [
            None if value == _NULL_PARTITION else value for value in partitions
        ]

    def _manifest(self) -> dict[str, Any]:
        manifest_files = [
            name
            for name in files.list_folder(self.spark, f"{self.path}/versions")
            if name.endswith(".json")
        ]
        return (
            files.read_marker(self.spark, f"{self.path}/versions/{manifest_files[-1]}")
            if manifest_files
            else _INITIAL_MANIFEST
        )

    def _publish(
        self, version: int, commits: dict[str, list[str | None]], note: Any
    ) -> None:
        active_commits = {
            commit_id: partitions
            for commit_id, partitions in commits.items()
            if partitions
        }
        manifest = {"version": version, "commits": active_commits, "note": note}
        files.write_marker(
            self.spark, f"{self.path}/versions/{version:010d}.json", manifest
        )
