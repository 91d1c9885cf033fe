"""Document store queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.scratch import new_scratch_path
from eventimpact.sources.tables import Tables
from eventimpact.store import flatten, routing, viewer
from eventimpact.store.document_store import DocumentStore

PREVIEW_DOCUMENTS = 10


def store_replace_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's contents after incoming documents overwrite stored ones of the same analysis types."""
    tables = Tables(spark, data_dir)
    store = DocumentStore(spark, new_scratch_path(spark, "store"))
    store.load(tables.read("stored_documents"), origin="stored")
    store.replace_by_type(tables.read("incoming_documents"), origin="incoming")
    return store.documents()


def stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming documents that the store accepts, per analysis type and in total."""
    return routing.stored_counts(Tables(spark, data_dir).read("incoming_documents"))


def list_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored collections with their document count, analysis types and latest timestamp."""
    return viewer.list_collections(Tables(spark, data_dir).read("stored_documents"))


def view_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and first ten documents of each stored collection."""
    return viewer.view_documents(
        Tables(spark, data_dir).read("stored_documents"), limit=PREVIEW_DOCUMENTS
    )


def stored_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored city documents into rows for charts and further analysis."""
    return flatten.flatten_city_documents(
        Tables(spark, data_dir).read("stored_documents")
    )


def stored_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rain effect in the first and last stored documents for each city and type."""
    return flatten.compute_report_drift(
        Tables(spark, data_dir).read("stored_documents")
    )
