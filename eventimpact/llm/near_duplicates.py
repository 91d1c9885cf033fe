"""Group near-duplicate documents using bottom-k MinHash sketches of their shingles, and keep one per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.batches import map_texts
from eventimpact.llm.corpus import measured, unique_column_name
from eventimpact.llm.shingles import Similarity
from eventimpact.llm.similarity_graph import (
    SHORT_POSTING_LIST_SIZE,
    find_similarity_components,
)
from eventimpact.operators.joins import join_in_buckets
from eventimpact.scratch import materialize, materialize_steps


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    short_posting_list_size: int = SHORT_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles``, ``component_id``, ``kept``, ``n_rows`` and ``text_hash``.

    ``component_id`` is the smallest ID in the document's connected component, and identifies the document to keep.
    Null or empty text matches nothing. Rows with a null ID are excluded. If an ID appears in multiple rows
    (``n_rows``), the text with the most shingles is used, with ties broken by the largest ``text_hash``.
    Text is not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS node", "xxhash64(text) AS text_hash", "text"
    ).filter("node IS NOT NULL")
    return materialize_steps(
        docs.sparkSession,
        lambda: _build_duplicate_groups(texts, similarity, short_posting_list_size),
        "near-duplicates",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all columns, per group from ``find_near_duplicate_groups``, plus all rows with a null ID."""
    groups = find_near_duplicate_groups(docs, similarity)
    id_col = unique_column_name(docs, "id")
    hash_col = unique_column_name(docs, "text_hash")
    groups = groups.withColumnsRenamed({"doc_id": id_col, "text_hash": hash_col})
    id_matches = F.col("doc_id") == F.col(id_col)
    unique_docs = docs.join(
        measured(groups.filter("NOT kept OR n_rows > 1").select(id_col)),
        id_matches,
        "left_anti",
    )

    duplicate_ids = groups.filter("kept AND n_rows > 1").select(id_col, hash_col)
    if duplicate_ids.isEmpty():
        return unique_docs
    canonical_docs = docs.join(
        measured(duplicate_ids),
        id_matches & (F.xxhash64("text") == F.col(hash_col)),
        "left_semi",
    )
    return unique_docs.unionByName(canonical_docs.dropDuplicates(["doc_id"]))


def _build_duplicate_groups(
    texts: DataFrame, similarity: Similarity, short_posting_list_size: int
) -> DataFrame:
    sketches = map_texts(
        texts,
        "size bigint, digest binary, sketch array<bigint>",
        lambda: similarity.sketches,
    )
    documents = materialize(
        sketches.groupBy("node")
        .agg(
            F.max(F.struct("size", "text_hash", "digest", "sketch")).alias("best"),
            F.count("*").alias("n_rows"),
        )
        .select("node", "n_rows", "best.*"),
        "sketches",
    )
    # Deduplicate identical shingle sets before the shuffle; the smallest ID represents each set in the search.
    distinct_sets = materialize(
        documents.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("node", "text_hash", "size", "sketch")).alias("first"))
        .select("digest", "first.*"),
        "distinct-sets",
    )
    components = distinct_sets.join(
        find_similarity_components(
            distinct_sets, texts, similarity, short_posting_list_size
        ),
        "node",
        "left",
    )
    components_by_digest = components.selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    return join_in_buckets(
        documents, components_by_digest, ["digest"], how="left", salt_hot=True
    ).selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "coalesce(component, node) AS component_id",
        "coalesce(component, node) = node AS kept",
        "n_rows",
        "text_hash",
    )
