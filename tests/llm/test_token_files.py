"""Test that token IDs round-trip through Simple-8b encoding and token files."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from eventimpact.llm import queries, simple8b
from eventimpact.llm.bulk_tokenizer import BulkTokenizer
from eventimpact.llm.phrases import resolve_tokenizer_path
from eventimpact.llm.token_files import read_token_files, write_token_files
from eventimpact.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_texts

_TOKEN_IDS = (
    st.sampled_from([0, 1, 32766, 32767, 65535, 65536, 2**32 - 1])
    | st.integers(0, 300)
    | st.integers(0, 50_000)
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(_TOKEN_IDS, st.sampled_from([1, 1, 2, 7, 61, 500])), max_size=40
    ),
    st.data(),
)
def test_simple8b_decodes_any_range(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    stream = simple8b.encode(ids)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert len(stream) % 8 == 0
    assert simple8b.decode(stream).tolist() == ids.tolist()
    assert simple8b.decode(stream, start, end).tolist() == ids[start:end].tolist()


def test_large_id_is_escaped_to_preserve_packing_density():
    ids = np.array([6] * 10 + [49_000] + [6] * 9, np.uint32)
    n_ids, n_words, n_escapes, _ = struct.unpack_from("<4Q", simple8b.encode(ids))
    assert (n_ids, n_words, n_escapes) == (20, 1, 1)


@pytest.mark.parametrize(
    "texts", [[], ["."], [" Plain", " wörter", ",", " "], [" plain", " x²y", " last"]]
)
def test_bulk_token_ids_stay_aligned_when_tokenizer_splits_a_word(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in BulkTokenizer(tokenizer.to_str()).encode(texts)
    ]
    assert actual == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize(
    "name, whole",
    [
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", True),
    ],
)
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, name, whole):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(200, [*" \n\u00a0aΣé\u0301漢1.'s"], 40),
        "long text " * 20_000,
    ]
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "b tie"),
        (-5, "b tie"),
        *enumerate(texts),
    ]
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, text string").selectExpr(
        "*", "1 AS start", "2 AS frame"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, f"{tmp_path}/ids", resolve_tokenizer_path(name), 2, whole_texts=whole
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    offset = 0
    stored_rows = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    for row, (doc_id, text) in zip(stored_rows, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, offset, len(ids), ids)
        offset += len(ids)
    assert len(list(tmp_path.glob("ids/part-*"))) > 1


def test_empty_table_round_trips(spark, docs_of, tmp_path):
    write_token_files(
        docs_of([]), f"{tmp_path}/ids", resolve_tokenizer_path("word_bpe_49k.json"), 2
    )
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []


def test_rejects_overwrite_and_detects_truncated_files(spark, docs_of, tmp_path):
    args = (
        docs_of(["some words"]),
        f"{tmp_path}/ids",
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    write_token_files(*args)
    with pytest.raises(AnalysisException):
        write_token_files(*args)
    (tmp_path / "ids" / "part-cut").write_bytes(
        next(tmp_path.glob("ids/part-*")).read_bytes()[:-16]
    )
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, f"{tmp_path}/ids").collect()


def test_sample_checksums_match_reference(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    offset = 0
    stored_rows = sorted(queries.stored_token_ids(spark, sample_dir).collect())
    for row, (doc_id, text) in zip(
        stored_rows, sorted(sample_texts.items()), strict=True
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(row) == (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        offset += len(ids)
