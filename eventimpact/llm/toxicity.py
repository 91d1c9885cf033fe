"""Score document toxicity by matching clauses against a weighted finite-state grammar.

Labels are used to learn additional abusive terms and to calibrate the mapping from clause weights to a probability.
Scoring depends only on the text and requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.abuse_grammar import CLAUSE_DELIMITER, AbuseGrammar
from eventimpact.llm.abuse_lexicon import learn_lexicon, normalize_texts
from eventimpact.llm.batches import map_texts
from eventimpact.llm.corpus import labelled_sample, unique_column_name
from eventimpact.llm.fitting import fit_logistic, sigmoid
from eventimpact.scratch import temporary_scratch

MAX_TRAINING_ROWS = 20_000
TOXICITY_THRESHOLD = 0.3

# Added to the word count to avoid inflating the abuse density of very short texts.
_SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and logistic regression weights for the intercept and the total, density and peak of abuse.

    The defaults provide a usable English model without labelled data.
    """

    lexicon: Mapping[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (-4.0, 1.5, 2.5, 1.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int | None = None,
) -> ToxicityModel:
    """Train on up to ``max_rows`` documents with a ``toxic`` label of 0 or 1, keeping the defaults if there are none."""
    with temporary_scratch(docs.sparkSession):
        sample = labelled_sample(docs, labels, "toxic", max_rows)
        lexicon = learn_lexicon(sample, max_terms)
        grammar = AbuseGrammar(lexicon)

        def extract_features(texts: pa.Array) -> tuple:
            return (list(_extract_abuse_features(grammar, texts)),)

        training = (
            map_texts(sample, "evidence array<double>", lambda: extract_features)
            .select("evidence", "label")
            .toArrow()
        )
    prior = np.array(ToxicityModel.weights)
    features = pc.list_flatten(training["evidence"]).to_numpy().reshape(-1, len(prior))
    return ToxicityModel(
        lexicon,
        tuple(fit_logistic(features, training["label"].to_numpy(), prior).tolist()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full ``text`` is toxic.

    Null and empty texts get the same score as any text without abuse. All rows are preserved, including
    duplicates, and empty input produces empty output.
    """
    grammar = AbuseGrammar(model.lexicon)
    weights = np.array(model.weights)
    return map_texts(
        docs,
        f"{output_col} double",
        lambda: lambda texts: (
            sigmoid(_extract_abuse_features(grammar, texts) @ weights),
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _extract_abuse_features(grammar: AbuseGrammar, texts: pa.Array) -> np.ndarray:
    """Return one row per text: an intercept, then log1p of the total, per-100-word and maximum clause weight."""
    texts = normalize_texts(texts)
    trigger_pattern = grammar.trigger_pattern()
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, trigger_pattern)
    )
    clauses = pc.split_pattern_regex(texts.take(candidate_indices), CLAUSE_DELIMITER)
    has_trigger = pc.match_substring_regex(clauses.flatten(), trigger_pattern)
    text_indices = (
        candidate_indices.take(pc.list_parent_indices(clauses).filter(has_trigger))
        .to_numpy()
        .astype(np.int64)
    )
    weights = np.array(
        [
            grammar.weigh(clause)
            for clause in clauses.flatten().filter(has_trigger).to_pylist()
        ]
    )

    total, peak, n_words = np.zeros((3, len(texts)))
    np.add.at(total, text_indices, weights)
    np.maximum.at(peak, text_indices, weights)
    n_words[candidate_indices.to_numpy()] = pc.list_value_length(
        pc.ascii_split_whitespace(texts.take(candidate_indices))
    ).to_numpy()
    density = 100 * total / (n_words + _SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(total), np.log1p(density), np.log1p(peak)]
    )
