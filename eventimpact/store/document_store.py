"""Collections of result documents, in which a new analysis replaces the previous one of the same type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.sources.versioned_table import VersionedTable
from eventimpact.store.routing import route_valid_documents, target_collection

_SCHEMA = (
    "origin string, doc_id bigint, collection string, analysis_type string, city string, "
    "analysis_timestamp timestamp_ntz, body string, shelf string"
)
_FALLBACK_PARTITION = "other"


class DocumentStore:
    """A file-backed document store, keyed by ``origin`` (the source batch) and ``doc_id``.

    The table is partitioned by ``shelf``. Documents in their analysis type's target collection get one
    partition per type, and all others go to a fallback partition that batches never overwrite. Writing
    a batch is therefore an atomic partition overwrite that reads no existing documents.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, partition_by="shelf")

    def documents(self) -> DataFrame:
        """Return all stored documents."""
        return self.table.read().drop("shelf")

    def load(self, documents: DataFrame, origin: str) -> None:
        """Overwrite the store with ``documents``, such as another store's export, preserving their ``collection``."""
        self.table.replace(_with_origin_and_partition(documents, origin))

    def replace_by_type(
        self, batch: DataFrame, origin: str, completes: Sequence[str] = ()
    ) -> None:
        """Write a batch's valid documents, overwriting those of the same analysis types. Other types are unchanged.

        ``completes`` lists the steps that this batch completes for ``origin``. They are recorded in the same commit.
        """
        progress = self.table.note or {}
        if completes:
            progress[origin] = [*progress.get(origin, []), *completes]
        self.table.replace_partitions(
            _with_origin_and_partition(route_valid_documents(batch), origin),
            note=progress,
        )

    def completed(self, origin: str) -> list[str]:
        """Return the steps that ``origin`` has completed, even if later batches have replaced its documents."""
        return (self.table.note or {}).get(origin, [])


def _with_origin_and_partition(documents: DataFrame, origin: str) -> DataFrame:
    partition_value = F.when(
        F.col("collection") == target_collection(), F.col("analysis_type")
    ).otherwise(_FALLBACK_PARTITION)
    return documents.withColumns({"origin": F.lit(origin), "shelf": partition_value})
