"""Test the lattice against a brute-force sum over all segmentations, and the word model against direct counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventimpact.llm.language_model import score_documents, train_language_model
from eventimpact.llm.lattice import Lattice
from eventimpact.llm.phrases import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, generate_random_texts


def enumerate_segmentations(data, pieces):
    if not data:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(pieces) if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(data[len(pieces[piece_id]) :], pieces)
    ]


def tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def test_forward_backward_matches_brute_force_enumeration():
    pieces = [bytes([byte]) for byte in range(256)]
    pieces += [piece.encode() for piece in (" a", "ab", "aba", "é", "bé", "  ")]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))
    words = sorted(set(generate_random_texts(60, "abé", 8)) - {""})
    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for count, word in enumerate(words):
        paths = [
            (path, probabilities[path].prod())
            for path in enumerate_segmentations(f" {word}".encode(), pieces)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / likelihoods[-1])

    lattice = Lattice(pieces, np.log(probabilities))
    np.testing.assert_allclose(
        lattice.log_likelihoods(pa.array(words)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(pa.array(words), np.arange(len(words))), expected_counts
    )
    long_word_log_likelihood = math.log(probabilities[ord(" ")]) + 5000 * math.log(
        probabilities[ord("z")]
    )
    assert lattice.log_likelihoods(pa.array(["z" * 5000]))[0] == pytest.approx(
        long_word_log_likelihood
    )


@pytest.mark.parametrize("n_trained, frequent_words", [(100, 2**20), (100, 6), (0, 6)])
def test_edge_case_scores_match_reference_for_any_frequent_word_limit(
    docs_of, n_trained, frequent_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(150, ["a", "B", "é", " ", " ", "\n"], 40),
        *EDGE_CASE_TEXTS,
    ]
    model = train_language_model(
        docs_of(texts[:n_trained]), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    rows = collect_by_id(score_documents(docs_of(texts), model, frequent_words))

    counts = Counter(
        token for text in texts[:n_trained] for token in [*tokenize(text), None]
    )
    lattice = Lattice(model.pieces, model.log_probabilities)
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        word_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        log_likelihood = (
            lattice.log_likelihoods(pa.array(tokenize(text), pa.string())).sum()
            + model.log_probabilities[0]
        )
        expected = (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            word_score,
            log_likelihood / math.log(10),
        )
        assert tuple(rows[doc_id]) == pytest.approx(expected, abs=1e-9)


def test_each_em_iteration_increases_held_out_likelihood(docs_of, sample_texts):
    texts = list(sample_texts.values())
    held_out = pa.array([word for text in texts[300:340] for word in tokenize(text)])
    models = (
        train_language_model(
            docs_of(texts[:300]), resolve_tokenizer_path("piece_bpe_32k.model"), n
        )
        for n in range(3)
    )
    lattices = (Lattice(model.pieces, model.log_probabilities) for model in models)
    initial_score, first_iter_score, second_iter_score = (
        lattice.log_likelihoods(held_out).sum() for lattice in lattices
    )
    assert initial_score < first_iter_score < second_iter_score < 0
