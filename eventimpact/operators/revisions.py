"""Deduplicate event reports and compute the changes between revisions.

The event tables hold one row per report. An event's current state is its report with the latest
``reported_at``; rows with the same ``event_id`` and ``reported_at`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.operators.partitioning import materialize_with_ranges


def get_latest_reports(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``event_id`` and the given columns from the latest report of each event.

    Using an aggregate deduplicates before the shuffle, however many duplicates an event has.
    """
    latest = F.max_by(F.struct(*columns), "reported_at").alias("_latest")
    return reports.groupBy("event_id").agg(latest).select("event_id", "_latest.*")


def revision_changes(
    existing: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the changelog for a batch: ``sign`` 1 for a report that becomes current, -1 for the one it supersedes.

    Reports that are no newer than an existing one produce no rows, so replaying a batch is a no-op.
    If ``existing`` is stored sorted by id, only the data near the batch's ids is scanned.
    The batch is read once: its latest reports are written to a scratch table that backs the result.
    """
    fields = ["reported_at", *columns]
    report = F.struct(*fields)
    incoming, id_range_filter = materialize_with_ranges(
        get_latest_reports(batch, fields), "event_id", "arrivals"
    )
    current_reports = (
        existing.filter(id_range_filter)
        .join(incoming, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.max_by(report, "reported_at").alias("old"))
    )
    return (
        incoming.filter("reported_at IS NOT NULL")
        .join(current_reports, "event_id", "left")
        .filter("old IS NULL OR reported_at > old.reported_at")
        .withColumn("new", report)
        .selectExpr(
            "event_id",
            "inline(array(struct(new AS report, 1 AS sign), struct(old AS report, -1 AS sign)))",
        )
        .filter("report IS NOT NULL")
        .select("event_id", "report.*", "sign")
    )
