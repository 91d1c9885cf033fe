"""Materialized sums over the latest reports, updated incrementally with each batch.

Each feed has a *changelog* of signed reports: 1 when a report becomes current, -1 when a newer one
supersedes it. Any sum over the current reports equals the signed sum over the changelog, so a refresh
only needs to add the contribution of the new entries.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventimpact.operators.revisions import get_latest_reports, revision_changes
from eventimpact.scratch import materialize, temporary_scratch
from eventimpact.sources.versioned_table import VersionedTable


class FeedChangelog(NamedTuple):
    """A feed's changelog entries: those preceding a batch (None for the first batch), and those the batch adds."""

    earlier: DataFrame | None
    added: DataFrame
    added_count: int


@dataclass(frozen=True)
class IncrementalSums:
    """An incrementally maintained ``table`` of integer sums grouped by ``keys``.

    ``feeds`` lists the report columns stored in each feed's changelog, and ``change`` computes a batch's
    delta from the changelogs. Each batch appends one directory, a *page*, to every changelog.
    The table's manifest lists the applied pages, so sums and changelogs are committed atomically.
    Beyond ``max_pages``, the pages are compacted into one, so that a stream cannot accumulate them without bound.

    Each page is sorted by ``event_id``. If ``laid_out_by`` names a changelog column, the page is first
    range-partitioned into files by it. Scans can then skip the files and Parquet pages that a batch does not affect.
    """

    table: VersionedTable
    keys: Sequence[str]
    feeds: Mapping[str, Sequence[str]]
    change: Callable[..., DataFrame]
    max_pages: int = 64
    laid_out_by: str | None = None

    def refresh(self, **deliveries: DataFrame) -> bool:
        """Apply one batch of reports per feed; return whether any contained changes."""
        page_ids = self.table.note or []
        page_id = uuid.uuid4().hex
        changelogs = {
            feed: self._add_page(feed, page_ids, page_id, deliveries[feed])
            for feed in self.feeds
        }
        if not any(changelog.added_count for changelog in changelogs.values()):
            return False

        existing_sums = self.table.read()
        measures = existing_sums.drop(*self.keys).columns
        updated_sums = (
            existing_sums.unionByName(self.change(**changelogs))
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
            .filter(" OR ".join(f"{name} != 0" for name in measures))
        )
        self.table.replace(
            updated_sums,
            note=(
                [*page_ids, page_id]
                if len(page_ids) < self.max_pages
                else [self._merge_pages(changelogs)]
            ),
        )
        return True

    def _add_page(
        self, feed: str, page_ids: Sequence[str], page_id: str, batch: DataFrame
    ) -> FeedChangelog:
        changes = self._as_first_page(feed, batch)
        existing_entries = None
        with temporary_scratch(batch.sparkSession):
            if page_ids:
                existing_entries = self._read(feed, page_ids, changes.schema)
                changes = revision_changes(
                    existing_entries.filter("sign > 0"), batch, self.feeds[feed]
                )
                if self.laid_out_by:
                    changes = _materialize_changes(changes)
            added_count = self._write(feed, page_id, changes)
        return FeedChangelog(
            existing_entries, self._read(feed, [page_id], changes.schema), added_count
        )

    def _merge_pages(self, changelogs: Mapping[str, FeedChangelog]) -> str:
        page_id = uuid.uuid4().hex
        for feed, changelog in changelogs.items():
            self._write(
                feed,
                page_id,
                self._as_first_page(feed, changelog.earlier.union(changelog.added)),
            )
        return page_id

    def _as_first_page(self, feed: str, reports: DataFrame) -> DataFrame:
        return get_latest_reports(
            reports, ["reported_at", *self.feeds[feed]]
        ).withColumn("sign", F.lit(1))

    def _write(self, feed: str, page_id: str, entries: DataFrame) -> int:
        """Write a changelog page and return its row count."""
        partitioned = (
            entries.repartitionByRange(self.laid_out_by, "event_id")
            if self.laid_out_by
            else entries
        )
        sorted_entries, observation = _observe_row_count(
            partitioned.sortWithinPartitions("event_id")
        )
        sorted_entries.write.parquet(self._folder(feed, page_id))
        return observation.get["count"]

    def _read(
        self, feed: str, page_ids: Sequence[str], schema: StructType
    ) -> DataFrame:
        return self.table.spark.read.schema(schema).parquet(
            *(self._folder(feed, page_id) for page_id in page_ids)
        )

    def _folder(self, feed: str, page_id: str) -> str:
        return f"{self.table.path}/ledgers/{feed}/{page_id}"


def _materialize_changes(changes: DataFrame) -> DataFrame:
    """Materialize changes before range partitioning, whose sampling would otherwise rerun the upstream joins.

    If there are no changes, ``limit(0)`` tells the optimizer, so Spark skips both the sampling and the shuffle.
    """
    changes, observation = _observe_row_count(changes)
    materialized = materialize(changes, "changes")
    return materialized if observation.get["count"] else materialized.limit(0)


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("count")), observation
