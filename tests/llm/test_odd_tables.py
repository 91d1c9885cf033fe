"""Test that document operators handle null IDs, duplicate rows, column name conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventimpact.llm.bpe import BytePairCodec
from eventimpact.llm.decontamination import compute_benchmark_overlap
from eventimpact.llm.language_model import score_documents, train_language_model
from eventimpact.llm.phrases import resolve_tokenizer_path
from eventimpact.llm.quality import assess_quality, train_quality_model
from eventimpact.llm.secret_scan import scan_secrets
from eventimpact.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns


def make_labels(docs):
    return docs.selectExpr(
        "doc_id",
        "int(nullif(doc_id % 3, 2)) AS quality",
        "int(doc_id % 2) AS toxic",
        "text",
    )


OPERATORS = {
    "secrets": scan_secrets,
    "quality": lambda docs: assess_quality(
        docs, train_quality_model(docs, make_labels(docs))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_labels(docs))
    ),
    "contamination": lambda docs: compute_benchmark_overlap(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "language": lambda docs: score_documents(
        docs, train_language_model(docs, resolve_tokenizer_path("piece_bpe_32k.model"))
    ),
    "bpe": lambda docs: BytePairCodec(
        resolve_tokenizer_path("byte_bpe_50k.json")
    ).encode(docs),
}


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (None, None), (4, "other")] * 2],
    ids=len,
)
@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_identical_results_for_duplicates(
    spark, name, rows
):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    )
    results = OPERATORS[name](docs).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(count % 2 == 0 for count in Counter(map(repr, results)).values())
