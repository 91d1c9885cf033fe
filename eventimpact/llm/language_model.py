"""Score documents with two unigram language models: a word-level model and a subword lattice model.

The subword model samples pieces from an existing vocabulary until it emits the end token. A document's probability
is the sum over all segmentations; since no piece spans two words, it factorizes into one lattice per word. The
vocabulary is fixed. Its scores provide the prior, which EM adapts to the word counts of the corpus.

Word counts stay distributed. A bounded number of frequent words is broadcast, so only rare words
are joined, which removes the hot keys from that join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventimpact.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_texts,
    find_indices,
    split_words,
    sum_segments,
    iter_text_slices,
)
from eventimpact.llm.lattice import Lattice
from eventimpact.scratch import materialize

EM_ITERATIONS = 2
MAX_FREQUENT_WORDS = 2**20

_MAX_FREQUENT_WORD_BYTES = 48
_PRIOR_COUNT = 10_000
_SMOOTHING = 0.5
# The empty piece represents the end-of-document token.
_END_PIECE = b""

_TEXT_TOTALS_SCHEMA = "n_words bigint, n_known bigint, log_counts double, likelihood double, rare array<struct<word: string, n: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """Materialized training word counts (``word``, ``count``), the document count, and piece log-probabilities."""

    word_counts: DataFrame
    n_documents: int
    pieces: list[bytes]
    log_probabilities: np.ndarray


def read_pieces(vocabulary_path: str) -> tuple[list[bytes], np.ndarray]:
    """Load a SentencePiece model's pieces and prior probabilities, adding all single bytes and the end token.

    A unigram model's scores are log-probabilities. A BPE model's scores are integers that only rank the
    pieces by frequency, so they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=vocabulary_path)
    ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    scores = np.array(model.get_score(ids))
    ranks = np.argsort(np.argsort(-scores, kind="stable"))
    weights = (
        1 / (ranks + 1) if np.array_equal(scores, scores.round()) else np.exp(scores)
    )
    prior = dict.fromkeys(
        [_END_PIECE, *(bytes([byte]) for byte in range(256))], weights.min()
    )
    prior.update(
        zip(
            (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)),
            weights,
        )
    )
    return list(prior), np.array(list(prior.values())) / sum(prior.values())


def train_language_model(
    docs: DataFrame, vocabulary_path: str, em_iterations: int = EM_ITERATIONS
) -> LanguageModel:
    """Count all words in ``text`` and fit the piece probabilities with EM. Empty input leaves the prior unchanged."""
    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        _count_words, "word string, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_documents = docs.count()
    pieces, prior = read_pieces(vocabulary_path)
    probabilities = prior
    for _ in range(em_iterations):
        e_step = partial(
            _compute_expected_piece_counts, Lattice(pieces, np.log(probabilities))
        )
        piece_counts = (
            word_counts.mapInArrow(e_step, "piece bigint, count double")
            .groupBy("piece")
            .sum("count")
            .toArrow()
        )
        expected_counts = _PRIOR_COUNT * prior
        expected_counts[piece_counts[0].to_numpy()] += piece_counts[1].to_numpy()
        expected_counts[pieces.index(_END_PIECE)] += n_documents
        probabilities = expected_counts / expected_counts.sum()
    return LanguageModel(word_counts, n_documents, pieces, np.log(probabilities))


def score_documents(
    docs: DataFrame, model: LanguageModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token. ``n_known`` of them occur
    among the ``train_tokens``. ``base_score`` is the log10 probability under the word model with add-0.5 smoothing,
    and ``score`` is its subword counterpart. ``max_frequent_words`` caps the broadcast without affecting results.

    Null or empty text is scored as just the end token. Rows with null or duplicate IDs are scored individually.
    Text is not truncated, other columns are ignored, and empty input returns no rows.
    """
    frequent_words, n_words, n_distinct = _select_frequent_words(
        model.word_counts, max_frequent_words
    )
    lattice = Lattice(model.pieces, model.log_probabilities)
    word_lookup = map_texts(
        frequent_words,
        "likelihood double",
        lambda: lambda words: (lattice.log_likelihoods(words),),
        "word",
    )
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        word_lookup.toArrow().combine_chunks()
    )

    scored = map_texts(
        docs.select("doc_id", "text"),
        _TEXT_TOTALS_SCHEMA,
        lambda: partial(_score_words, lattice, lookup_broadcast),
    )
    # Materialize so the generated row IDs stay stable across downstream task retries.
    scored = materialize(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "word-scores",
    )
    rare_word_totals = (
        scored.select("row", F.inline("rare"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            F.sum("n").alias("n_rare"),
            F.expr(f"sum(n * log10(1 + count / {_SMOOTHING}D)) AS rare_log_counts"),
        )
    )

    train_tokens = n_words + model.n_documents
    has_end_token = int(model.n_documents > 0)
    unseen_log_prob = math.log10(
        _SMOOTHING / (train_tokens + _SMOOTHING * (n_distinct + has_end_token + 1))
    )
    log_counts = F.expr("log_counts + coalesce(rare_log_counts, 0)") + math.log10(
        1 + model.n_documents / _SMOOTHING
    )
    end_log_prob = float(model.log_probabilities[model.pieces.index(_END_PIECE)])
    return scored.join(rare_word_totals, "row", "left").select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.expr("n_known + coalesce(n_rare, 0)") + has_end_token).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts + (F.col("n_words") + 1) * unseen_log_prob).alias("base_score"),
        ((F.col("likelihood") + end_log_prob) / math.log(10)).alias("score"),
    )


def _select_frequent_words(
    word_counts: DataFrame, limit: int
) -> tuple[DataFrame, int, int]:
    """Return up to ``limit`` short words meeting a power-of-two count threshold, plus total and distinct word counts."""
    count_bucket = F.floor(F.log2("count"))
    histogram = sorted(
        word_counts.groupBy(count_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    min_bucket, n_distinct, n_words = 64, 0, 0
    for bucket, bucket_distinct, bucket_total in histogram:
        n_distinct = n_distinct + bucket_distinct
        n_words = n_words + bucket_total
        min_bucket = bucket if n_distinct <= limit else min_bucket
    frequent_words = word_counts.filter(
        (count_bucket >= min_bucket)
        & (F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    )
    return frequent_words, n_words, n_distinct


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches):
        words = split_words(pc.ascii_lower(texts))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _compute_expected_piece_counts(
    lattice: Lattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in iter_text_slices(batches, "word"):
        expected_counts = lattice.expected_counts(words, batch["count"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(expected_counts),
                "count": expected_counts[expected_counts > 0],
            }
        )


def _score_words(lattice: Lattice, shared: Broadcast, texts: pa.Array) -> tuple:
    """Return per-text totals and words missing from the broadcast. Counts sum as ``log10(1 + count / smoothing)``."""
    word_lookup = shared.value
    words = split_words(pc.ascii_lower(texts))
    lookup_indices = find_indices(word_lookup["word"], words.distinct)
    is_rare = lookup_indices < 0
    counts, likelihoods = np.zeros((2, len(lookup_indices)))
    counts[~is_rare] = word_lookup["count"].to_numpy()[lookup_indices[~is_rare]]
    likelihoods[~is_rare] = word_lookup["likelihood"].to_numpy()[
        lookup_indices[~is_rare]
    ]
    likelihoods[is_rare] = lattice.log_likelihoods(words.distinct.filter(is_rare))

    text_word_keys, rare_counts = np.unique(
        (words.owners() << 32 | words.codes)[is_rare[words.codes]], return_counts=True
    )
    rare_words = words.distinct.take(text_word_keys & 0xFFFFFFFF)
    rare_entries = pa.StructArray.from_arrays(
        [rare_words, rare_counts.astype(np.int32)], ["word", "n"]
    )
    word_metrics = (~is_rare, np.log10(1 + counts / _SMOOTHING), likelihoods)
    return (
        np.diff(words.bounds),
        *(sum_segments(values[words.codes], words.bounds) for values in word_metrics),
        to_list_array(
            rare_entries,
            sizes_to_offsets(np.bincount(text_word_keys >> 32, minlength=len(texts))),
        ),
    )
