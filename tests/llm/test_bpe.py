"""Test that the trie encoder produces the same token ids as the ``tokenizers`` library."""

import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from eventimpact.llm import queries
from eventimpact.llm.bpe import BytePairCodec
from eventimpact.llm.bpe_trie import MergeRules, TrieEncoder
from eventimpact.llm.phrases import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, generate_random_texts


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_reference_bpe_with_random_merge_rules(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 30:
        pair = (rng.choice(tokens), rng.choice(tokens[:8]))[:: rng.choice([1, -1])]
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = set(generate_random_texts(300, tokens[:12], 12, seed)) - {""}

    encoded = TrieEncoder(MergeRules(vocabulary, merges)).encode(words)
    reference_model = BPE(vocabulary, merges)
    for word in words:
        assert list(memoryview(encoded[word]).cast("I")) == [
            token.id for token in reference_model.tokenize(word)
        ]


def test_edge_case_and_long_texts_match_library_and_round_trip(docs_of, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(300, [*" \n\t\u00a0\u2028aeté漢1.'s", "  ", "'ll"], 40),
        "xy" * 50_000,
    ]
    rows = collect_by_id(codec.decode(codec.encode(docs_of(texts))))
    for doc_id, text in enumerate(texts):
        assert (
            rows[doc_id].token_ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert rows[doc_id].decoded == (text or "")


def test_decoding_partial_utf8_sequences_matches_library(spark, codec, library):
    ids = library.encode("🙂漢 x").ids
    cases = [
        ids[start:end]
        for start in range(len(ids))
        for end in range(start, len(ids) + 1)
    ]
    decoded_df = codec.decode(
        spark.createDataFrame(
            [(case,) for case in [*cases, None]], "token_ids array<int>"
        )
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        *map(library.decode, cases),
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_digests_match_library_on_sample_data(
    spark, sample_dir, sample_texts, library
):
    rows = collect_by_id(queries.bpe_round_trip(spark, sample_dir))
    assert rows.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        assert tuple(rows[doc_id]) == (doc_id, len(ids), *digests)
