"""Classify text quality using heuristic rules and a calibrated logistic regression on hashed n-grams.

Features are the relative frequencies of word 1- and 2-grams and UTF-8 byte 2- and 3-grams, hashed into a fixed
number of buckets. Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010):
AdaGrad runs in parallel over fixed shards of a bounded sample, and weight updates are averaged after each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.batches import (
    Words,
    flatten_bytes,
    map_texts,
    split_words,
    sum_segments,
    iter_text_slices,
    window_hashes,
)
from eventimpact.llm.corpus import labelled_sample
from eventimpact.llm.fitting import fit_logistic, sigmoid
from eventimpact.llm.text_statistics import STATISTICS_SCHEMA, compute_text_statistics
from eventimpact.scratch import temporary_scratch

MAX_TRAINING_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_PROBABILITY = 0.5

_HASH_BUCKET_BITS = 18
# All bigrams of two identical words share this bucket, regardless of the word.
_REPEATED_WORD_BUCKET = 0
_ROWS_PER_SHARD = 2_000
_NUM_EPOCHS = 3
_LEARNING_RATE = 2.0
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket weights, plus the intercept and slope that map a margin to calibrated log-odds of high quality."""

    weights: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0

    def log_odds(
        self, texts: pa.Array, words: Words, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Compute each text's log-odds, given its words and their hashes."""
        margins = sum(
            sum_segments(self.weights[buckets], offsets)
            / np.maximum(np.diff(offsets), 1)
            for buckets, offsets in _hash_ngrams(texts, words, word_hashes)
        )
        return self.intercept + self.slope * margins


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train on at most ``max_rows`` documents whose ``quality`` in ``labels`` is 1 (high quality) or 0.

    One fifth is held out for Platt scaling. With no labelled documents, the model predicts 0.5 for every text.
    """
    with temporary_scratch(docs.sparkSession):
        sample = labelled_sample(docs, labels, "quality", max_rows)
        is_calibration = F.crc32("text") % _CALIBRATION_FOLDS == 0
        train_docs = sample.filter(~is_calibration).withColumn(
            "order", F.xxhash64("text")
        )
        n_train = train_docs.count()
        weights = np.zeros(2**_HASH_BUCKET_BITS, np.float32)
        shards = train_docs.withColumn(
            "share", F.pmod("order", n_train // _ROWS_PER_SHARD + 1)
        ).groupBy("share")
        for _ in range(_NUM_EPOCHS if n_train else 0):
            updates = shards.applyInArrow(
                lambda shard: _run_adagrad_epoch(weights, shard),
                "slot bigint, change double",
            )
            summed_updates = (
                updates.groupBy("slot").agg(F.sum("change").alias("change")).toArrow()
            )
            weights[summed_updates["slot"].to_numpy()] += (
                summed_updates["change"].to_numpy() / n_train
            )

        with_margins = map_texts(
            sample.filter(is_calibration),
            "margin double",
            lambda: partial(_compute_margins, weights),
        )
        return QualityModel(
            weights, *_calibrate(with_margins.select("margin", "label").toArrow())
        )


def assess_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add statistics for the full ``text``, its ``probability`` of being high quality, ``base_failed`` and ``kept``.

    ``n_words`` counts words split on ASCII whitespace, ``word_chars`` their characters, ``n_symbols`` any of
    ``#*$%&|<>``, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in repeated 5-grams. A text fails the base rules if it has fewer than 10 words or more than
    20% repeated words. It is kept if it passes those rules and meets ``min_probability``.

    Null and empty texts have no words and fail. All rows are returned, including duplicates. Input columns are
    preserved unless an output column has the same name. Empty input returns no rows.
    """

    def assess_batch(texts: pa.Array) -> tuple:
        words = split_words(texts)
        word_hashes = words.hashes()
        n_words, *other_stats, n_repeat_words = compute_text_statistics(
            texts, words, word_hashes
        )
        probability = sigmoid(model.log_odds(texts, words, word_hashes))
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        return (
            n_words,
            *other_stats,
            n_repeat_words,
            failed,
            ~failed & (probability >= min_probability),
            probability,
        )

    return map_texts(
        docs,
        f"{STATISTICS_SCHEMA}, base_failed boolean, kept boolean, probability double",
        lambda: assess_batch,
    )


def _hash_ngrams(
    texts: pa.Array, words: Words, word_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket at every position and the per-text offsets."""
    remaining_words = words.words_left()
    shift = np.uint64(64 - _HASH_BUCKET_BITS)
    yield (word_hashes >> shift).view(np.int64), words.bounds
    bigram_buckets = (window_hashes(word_hashes, remaining_words, 2) >> shift).view(
        np.int64
    )
    bigram_buckets[:-1][
        (word_hashes[:-1] == word_hashes[1:]) & (remaining_words[:-1] > 1)
    ] = _REPEATED_WORD_BUCKET
    yield bigram_buckets, words.bounds

    data, offsets = flatten_bytes(texts)
    last_byte_indices = offsets[1:][np.diff(offsets) > 0] - 1
    ngrams = data.astype(np.uint32)
    for length in (2, 3):
        suffixes = np.roll(ngrams, -1)
        suffixes[last_byte_indices] = 0
        ngrams = suffixes << 8 | data
        yield (ngrams | length << 24) * np.uint32(0x9E3779B1) >> (
            32 - _HASH_BUCKET_BITS
        ), offsets


def _run_adagrad_epoch(initial_weights: np.ndarray, shard: pa.Table) -> pa.Table:
    """Run one AdaGrad epoch over a shard and return the weight deltas, scaled by its row count."""
    weights = initial_weights.astype(np.float64)
    squared_gradients = np.full(len(initial_weights), 1e-4)
    for batch, texts in iter_text_slices(shard.sort_by("order").to_batches()):
        words = split_words(texts)
        ngram_features = list(_hash_ngrams(texts, words, words.hashes()))
        for row, label in enumerate(batch["label"].to_pylist()):
            bucket_counts = [
                np.unique(buckets[offsets[row] : offsets[row + 1]], return_counts=True)
                for buckets, offsets in ngram_features
            ]
            buckets = np.concatenate([buckets for buckets, _ in bucket_counts])
            frequencies = np.concatenate(
                [counts / counts.sum() for _, counts in bucket_counts]
            )
            gradient = (sigmoid(weights[buckets] @ frequencies) - label) * frequencies
            np.add.at(squared_gradients, buckets, gradient**2)
            np.subtract.at(
                weights,
                buckets,
                _LEARNING_RATE * gradient / np.sqrt(squared_gradients[buckets]),
            )
    updated_buckets = np.flatnonzero(weights != initial_weights)
    return pa.table(
        {
            "slot": updated_buckets,
            "change": shard.num_rows * (weights - initial_weights)[updated_buckets],
        }
    )


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> tuple:
    words = split_words(texts)
    return (QualityModel(weights).log_odds(texts, words, words.hashes()),)


def _calibrate(scored: pa.Table) -> np.ndarray:
    margins = scored["margin"].to_numpy()
    is_positive = scored["label"].to_numpy() == 1
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    return fit_logistic(
        np.column_stack([np.ones(len(margins)), margins]), targets, np.array([0.0, 1.0])
    )
