"""Exact word, symbol and repetition counts for measuring text quality."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventimpact.llm.batches import (
    Words,
    combine_hashes,
    flatten_bytes,
    sum_segments,
    window_hashes,
)

REPEAT_WINDOW = 5
STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def compute_text_statistics(
    texts: pa.Array, words: Words, word_hashes: np.ndarray
) -> tuple:
    """Compute the ``STATISTICS_SCHEMA`` columns from a batch of texts, their words and their word hashes."""
    data, bounds = flatten_bytes(texts)
    return (
        np.diff(words.bounds),
        sum_segments(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.bounds
        ),
        sum_segments(_IS_SYMBOL[data], bounds),
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        sum_segments(_repeated_window_mask(words, word_hashes), words.bounds),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    n_remaining = words.words_left()
    starts = np.flatnonzero(n_remaining >= REPEAT_WINDOW)
    window_keys = combine_hashes(
        window_hashes(word_hashes, n_remaining, REPEAT_WINDOW),
        words.owners().view(np.uint64),
    )[starts]
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
