"""List and display stored documents."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventimpact.operators.ranking import with_group_row_number, top_k_per_group

_DISPLAY_COLUMNS = ("doc_id", "analysis_type", "city", "analysis_timestamp", "body")
_JSON_OPTIONS = {
    "pretty": "true",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class UnknownCollection(LookupError):
    """Raised when a collection does not exist. The message lists the available collections."""


def parse_limit(limit: int | str | None) -> int | None:
    """Parse the maximum number of documents to show. Return None (unlimited) if ``limit`` is None or 0."""
    if limit is None:
        return None
    if not str(limit).strip().isdecimal():
        raise ValueError(
            f"The limit must be a whole number of at least 0, not {limit!r}."
        )
    return int(limit) or None


def list_collections(documents: DataFrame) -> DataFrame:
    """Return each collection's document count, analysis types and latest analysis timestamp."""
    return documents.groupBy("collection").agg(
        F.count("*").alias("documents"),
        F.sort_array(F.collect_set("analysis_type")).alias("analysis_types"),
        F.max("analysis_timestamp").alias("newest"),
    )


def get_collection_documents(documents: DataFrame, name: str) -> DataFrame:
    """Return the documents in a collection, or raise ``UnknownCollection`` if it does not exist."""
    collection_docs = documents.filter(F.col("collection") == name)
    if collection_docs.isEmpty():
        names = sorted(
            row.collection
            for row in documents.select("collection").distinct().collect()
        )
        raise UnknownCollection(
            f"There is no collection {name!r}. The store has: {', '.join(names) or 'none'}."
        )
    return collection_docs


def view_documents(
    documents: DataFrame, collection: str | None = None, limit: int | str | None = None
) -> DataFrame:
    """Return the first ``limit`` documents of one or every collection as indented JSON, with the collection size."""
    max_docs = parse_limit(limit)
    if collection is not None:
        documents = get_collection_documents(documents, collection)
    if max_docs is None:
        numbered_docs = with_group_row_number(
            documents, "collection", ["doc_id"], "document_no"
        )
    else:
        numbered_docs = top_k_per_group(
            documents, ["collection"], ["doc_id"], max_docs, "document_no"
        )
    collection_sizes = documents.groupBy("collection").agg(
        F.count("*").alias("total_documents")
    )
    doc_json = F.to_json(F.struct(*_DISPLAY_COLUMNS), _JSON_OPTIONS).alias("doc_json")
    return numbered_docs.join(collection_sizes, "collection").select(
        "collection", "document_no", "total_documents", "doc_id", "body", doc_json
    )


def render_collection(
    documents: DataFrame, collection: str, limit: int | str | None = None
) -> Iterator[str]:
    """Yield a header and the formatted documents, fetching one partition at a time so that a pager can stop early."""
    max_docs = parse_limit(limit)
    collection_docs = get_collection_documents(documents, collection)
    yield f"{collection}: {collection_docs.count():,} documents"
    sorted_docs = collection_docs.select(*_DISPLAY_COLUMNS).orderBy("doc_id")
    for number, document in enumerate(
        (sorted_docs.limit(max_docs) if max_docs else sorted_docs).toLocalIterator(),
        start=1,
    ):
        yield f"\n[{number}]\n{_format_document(document)}"


def _format_document(document: Row) -> str:
    """Format a document as indented JSON with its body parsed. A malformed body is kept as a raw string."""
    try:
        body = json.loads(document.body or "null")
    except json.JSONDecodeError:
        body = document.body
    return json.dumps(
        document.asDict() | {"body": body}, indent=2, ensure_ascii=False, default=str
    )
