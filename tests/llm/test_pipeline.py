"""Test that each pipeline stage filters or transforms its target rows. The insults and credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventimpact.llm.corpus import read_table
from eventimpact.llm.phrases import resolve_tokenizer_path
from eventimpact.scratch import materialize
from tests.llm.texts import with_conflicting_columns


def prose(prefix, n_words=100):
    return " ".join(f"{prefix}{i}" for i in range(n_words))


DOCUMENTS = [
    (1, prose("copied") + ". You stupid idiot, I will kill you."),
    (2, prose("copied")),
    (3, prose("copied") + " and a little more"),
    (4, prose("leaky") + " " + prose("question", 15).upper()),
    (5, prose("config") + " password=not-a-real-one"),
    (6, None),
    (7, ""),
    (8, prose("twice")),
    (8, prose("twice")),
    (9, prose("long", 60_000)),
    (None, prose("nameless")),
]
EXPECTED_IDS_BY_STAGE = {
    "toxicity": [2, 3, 4, 5, 6, 7, 8, 8, 9, None],
    "near_duplicates": [2, 4, 5, 6, 7, 8, 9, None],
}
EXPECTED_FINAL_IDS = [2, 5, 6, 7, 8, 9, None]


@pytest.fixture
def corpus_of(tmp_path):
    def write_corpus(documents):
        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "lang": pa.string(),
                "n_chars": pa.int64(),
            }
        )
        tables = {
            "documents": pa.Table.from_pylist(
                [{"doc_id": doc_id, "text": text} for doc_id, text in documents], schema
            ),
            "labels": pa.table({"doc_id": [2, 5, 7], "toxic": [0, 0, None]}),
            "benchmark": pa.table({"item_id": [0], "text": [prose("question", 20)]}),
        }
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, corpus_of):
    data_dir = corpus_of(DOCUMENTS)
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir), name)
        assert name == "bpe" or result.dtypes == docs.dtypes
        assert sorted(
            (row.doc_id for row in result.collect()), key=str
        ) == EXPECTED_IDS_BY_STAGE.get(name, EXPECTED_FINAL_IDS)
        docs = result

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = dict(DOCUMENTS) | {5: prose("config") + " password=[REDACTED]", 6: ""}
    for row in docs.collect():
        assert (
            row.decodes_back
            and row.token_ids == tokenizer.encode(expected[row.doc_id]).ids
        )


def test_empty_corpus_returns_no_rows(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).collect() == []
