"""Maintain a table with the latest report for each traffic event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.operators.revisions import get_latest_reports, revision_changes
from eventimpact.scratch import materialize, temporary_scratch
from eventimpact.sources.feeds import TRAFFIC_FEED
from eventimpact.sources.landing import landed_schema
from eventimpact.sources.versioned_table import VersionedTable

_VALUE_COLUMNS = ("type", "severity", "start_time", "end_time", "city", "state")
_SCHEMA = f"event_id bigint, {landed_schema(TRAFFIC_FEED)}, reported_at timestamp_ntz, state_range string"

IDS_PER_RANGE = 2**24
# Range numbers wrap at this limit, so that sparse ids cannot create one partition each.
_RANGES_PER_STATE = 1024


class CurrentTraffic:
    """A table with one row per event. Batches may arrive out of order or be replayed.

    The table is partitioned by state and, within a state, by id range. ``ids_per_range`` must not change
    for the lifetime of the table. As in the landed tables, an empty state is stored as null.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = IDS_PER_RANGE
    ) -> None:
        self.table = VersionedTable(
            spark, path, _SCHEMA, partition_by="state_range", sort_by=["event_id"]
        )
        self._state_range = F.expr(
            f"concat_ws('-', state, pmod(event_id DIV {ids_per_range}, {_RANGES_PER_STATE}))"
        )

    def read(self) -> DataFrame:
        """Return the latest report for each event."""
        return self.table.read().drop("state_range")

    def load(self, reports: DataFrame) -> None:
        """Overwrite the table with the latest report for each event in ``reports``."""
        self.table.replace(
            self._placed(get_latest_reports(reports, [*_VALUE_COLUMNS, "reported_at"]))
        )

    def merge(self, batch: DataFrame) -> bool:
        """Upsert new events and newer reports of existing events; return whether anything changed.

        Only partitions that gain or lose a row are rewritten. They are committed atomically, so an event
        that moves between states is never visible in both or in neither.
        """
        existing = self.table.read()
        with temporary_scratch(batch.sparkSession):
            changes = materialize(
                self._placed(revision_changes(existing, batch, _VALUE_COLUMNS)),
                "changes",
            )
            affected_partitions = self.table.partitions_of(changes)
            if not affected_partitions:
                return False
            superseded = changes.filter("sign < 0")
            added = changes.filter("sign > 0").drop("sign")
            unchanged = existing.filter(
                self.table.in_partitions(affected_partitions)
            ).join(superseded, "event_id", "left_anti")
            self.table.replace_partitions(
                unchanged.unionByName(added), emptied=affected_partitions
            )
        return True

    def _placed(self, reports: DataFrame) -> DataFrame:
        return reports.withColumn("state", F.nullif("state", F.lit(""))).withColumn(
            "state_range", self._state_range
        )
