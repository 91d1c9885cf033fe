"""Tests for the document store and viewer, using synthetic documents. Some bodies are intentionally malformed."""

import json

import pytest

from eventimpact.store import queries, viewer
from eventimpact.store.document_store import DocumentStore
from eventimpact.store.flatten import flatten_city_documents
from eventimpact.store.routing import (
    CITY_ANALYSIS,
    DISTRIBUTION_ANALYSIS,
    PROPORTION_ANALYSIS,
    ROUTES,
)
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.made_up import document, frame

CITY_COLLECTION = ROUTES[CITY_ANALYSIS].collection
PROPORTION_COLLECTION = ROUTES[PROPORTION_ANALYSIS].collection


@pytest.fixture(scope="module")
def stored(spark):
    return frame(
        spark,
        "stored_documents",
        document(3, CITY_ANALYSIS, collection=CITY_COLLECTION, city="Bville"),
        document(1, None, body='{"cut": ', collection=CITY_COLLECTION),
        document(2, "", body=None, collection=CITY_COLLECTION),
        document(4, CITY_ANALYSIS, collection=PROPORTION_COLLECTION),
        document(5, PROPORTION_ANALYSIS, collection=PROPORTION_COLLECTION),
    )


def test_replace_by_type_is_idempotent_and_scoped_to_type_and_collection(
    spark, stored, tmp_path
):
    store = DocumentStore(spark, str(tmp_path))
    store.load(stored, "old")
    batch_df = frame(
        spark,
        "incoming_documents",
        document(1, CITY_ANALYSIS, city="Aville"),
        document(2, CITY_ANALYSIS, city="Aville"),
        document(3, DISTRIBUTION_ANALYSIS),
        document(4, PROPORTION_ANALYSIS, body="{}"),
        document(5, "unknown"),
    )
    retained = [
        ("old", 1, None),
        ("old", 2, ""),
        ("old", 4, CITY_ANALYSIS),
        ("old", 5, PROPORTION_ANALYSIS),
    ]
    inserted = [
        ("new", 1, CITY_ANALYSIS),
        ("new", 2, CITY_ANALYSIS),
        ("new", 3, DISTRIBUTION_ANALYSIS),
    ]
    for _ in range(2):
        store.replace_by_type(batch_df, "new")
        assert_rows_equal(
            store.documents().select("origin", "doc_id", "analysis_type"),
            retained + inserted,
        )


@pytest.mark.parametrize(
    ("limit", "shown"), [(2, 2), ("2", 2), (9, 3), (0, 3), (None, 3)]
)
def test_limit_truncates_results_without_changing_total_count(stored, limit, shown):
    view_df = viewer.view_documents(stored, CITY_COLLECTION, limit)
    assert_rows_equal(
        view_df.select("document_no", "doc_id", "total_documents"),
        [(n, n, 3) for n in range(1, shown + 1)],
    )


@pytest.mark.parametrize("limit", ["ten", "2.5", "", -1])
def test_invalid_limit_is_rejected(stored, limit):
    with pytest.raises(ValueError, match="limit"):
        viewer.view_documents(stored, CITY_COLLECTION, limit)


def test_unknown_collection_error_lists_available_collections(stored):
    with pytest.raises(
        viewer.UnknownCollection, match=f"{PROPORTION_COLLECTION}, {CITY_COLLECTION}"
    ):
        viewer.view_documents(stored, CITY_COLLECTION.upper())


def test_render_collection_parses_valid_bodies_and_keeps_malformed_ones_as_strings(
    stored,
):
    heading, *rendered_docs = viewer.render_collection(stored, CITY_COLLECTION)
    assert heading == f"{CITY_COLLECTION}: 3 documents"
    assert [json.loads(text.split("\n", 2)[2])["body"] for text in rendered_docs] == [
        '{"cut": ',
        None,
        {"n": 1},
    ]


def test_preview_shows_first_ten_documents_per_collection_as_json(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql("""
        SELECT collection, row_number() OVER (PARTITION BY collection ORDER BY doc_id) AS n,
            count(*) OVER (PARTITION BY collection), doc_id, body, analysis_type, city
        FROM stored_documents QUALIFY n <= 10
        """)
    rows = queries.view_documents(spark, awkward_dir).collect()
    docs = [json.loads(row.doc_json) for row in rows]
    assert_rows_equal(
        [(*row[:5], doc["analysis_type"], doc["city"]) for row, doc in zip(rows, docs)],
        expected.fetchall(),
    )
    assert all(
        "\n  " in row.doc_json and doc["body"] == row.body
        for row, doc in zip(rows, docs)
    )


def test_duplicate_json_keys_flatten_to_single_row(spark):
    entry = '"Event": {"rain": {"count": 4, "count": 4}, "severity_difference": -1e-1}'
    body = f'{{"traffic_type_analysis": {{{entry}, {entry}}}}}'
    documents_df = frame(
        spark,
        "stored_documents",
        document(1, CITY_ANALYSIS, body, collection=CITY_COLLECTION),
    )
    assert_rows_equal(
        flatten_city_documents(documents_df),
        [(1, "Event", None, None, None, None, 4, -0.1)],
    )
