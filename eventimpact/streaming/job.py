"""Base class for streaming jobs, handling output paths, checkpoints and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventimpact.session import session_settings

_POLL_SECONDS = 5

# Defaults for settings that the session leaves unset. State is kept in RocksDB, since it may outgrow the heap.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.numRecentProgressUpdates": "1000",
}


def late_data_error(row_count: int) -> RuntimeError:
    """Build the error for rows that arrived behind the watermark and may be missing from the results."""
    return RuntimeError(
        f"{row_count} rows came behind the watermark; feeds must arrive in reported_at order."
    )


class StreamJob(ABC):
    """A set of streaming queries that store their tables and checkpoints under one ``folder``.

    Restarting a job on the same folder resumes it without data loss or double counting.
    """

    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *feeds: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Build the writers for the given streams, keyed by query name, without starting them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current results from the job's output tables."""

    def run(self, *feeds: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Run the queries, with a trigger such as ``processingTime="5 minutes"``, until they finish or are stopped.

        Raises ``RuntimeError`` if the watermark drops rows in any micro-batch.
        """
        missing_defaults = {
            key: value
            for key, value in _DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        queries = []
        try:
            with session_settings(self.spark, {**missing_defaults, **self.settings}):
                for name, writer in self.writers(*feeds).items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=self.checkpoint(name)
                        )
                    )
            _monitor_queries(queries)
        finally:
            for query in queries:
                query.stop()
        return queries

    def catch_up(self, *feeds: DataFrame) -> list[StreamingQuery]:
        """Process all available data, then stop."""
        return self.run(*feeds, availableNow=True)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return f"{self.folder}/checkpoints/{name}"

    def _append_to(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Build a writer that appends to a Parquet table. The file sink's commit log ensures exactly-once output."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")

    def _read_appended(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")


def _monitor_queries(queries: Sequence[StreamingQuery]) -> None:
    """Await termination and raise on dropped late rows, polling well before ``recentProgress`` can overflow."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]
        progress_updates = (
            progress for query in queries for progress in query.recentProgress
        )
        if dropped_count := sum(
            op.numRowsDroppedByWatermark
            for progress in progress_updates
            for op in progress.stateOperators
        ):
            raise late_data_error(dropped_count)
