"""Verify quality metrics against brute force, and classifier accuracy and calibration on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from eventimpact.llm import queries
from eventimpact.llm.corpus import in_fold, read_table
from eventimpact.llm.quality import QualityModel, assess_quality
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, generate_random_texts


def brute_force_quality_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map(text.count, "#*$%&|<>")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def random_model():
    return QualityModel(np.random.default_rng(0).normal(size=2**18))


def test_metrics_match_brute_force_on_random_and_edge_case_texts(
    docs_of, sample_texts, random_model
):
    texts = [
        *generate_random_texts(300, ["a ", "b ", "é# ", "\n", "A\n", "\r"], 80),
        *EDGE_CASE_TEXTS * 2,
        *sample_texts.values(),
    ]
    for doc_id, row in collect_by_id(
        assess_quality(docs_of(texts), random_model).drop("text")
    ).items():
        assert tuple(row)[1:7] == brute_force_quality_metrics(texts[doc_id] or "")
        assert row.kept == (not row.base_failed and row.probability >= 0.5)


def test_scores_are_independent_of_row_order(docs_of, random_model):
    orderings = EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1]
    forward, backward = (
        assess_quality(docs_of(texts), random_model).collect() for texts in orderings
    )
    assert [row.probability for row in forward] == pytest.approx(
        [row.probability for row in reversed(backward)]
    )


def test_predicts_held_out_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels").where(in_fold(2, 4))
    predictions = (
        queries.quality_verdicts(spark, sample_dir).join(labels, "doc_id").toPandas()
    )
    assert ((predictions["probability"] >= 0.5) == predictions["quality"]).mean() > 0.97
    assert ((predictions["probability"] - predictions["quality"]) ** 2).mean() < 0.02
    assert predictions["probability"].mean() == pytest.approx(
        predictions["quality"].mean(), abs=0.04
    )
