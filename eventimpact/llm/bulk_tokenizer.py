"""Batch tokenization of short texts using the ``tokenizers`` library, with low per-text overhead."""

import os
import re

import numpy as np
from tokenizers import Tokenizer

from eventimpact.llm.batches import sizes_to_offsets
from eventimpact.llm.phrases import ID_TYPE, pack_ids

_SINGLE_WORD_PATTERN = re.compile(r" [^\W\d_]+")


class BulkTokenizer:
    """Tokenizer built from a ``tokenizer.json``. Does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return each text's token ids as bytes, packed as little-endian unsigned 32-bit integers."""
        if not self._ends_word.any():
            return self._one_by_one(texts)
        is_word = np.fromiter(
            map(_SINGLE_WORD_PATTERN.fullmatch, texts), bool, len(texts)
        )
        results = np.array(texts, object)
        results[is_word] = self._as_one_text(results[is_word].tolist())
        results[~is_word] = self._one_by_one(results[~is_word].tolist())
        return results

    def _as_one_text(self, words: list[str]) -> np.ndarray:
        """Fast path: encode the concatenated words and split the ids at end-of-word tokens.

        Falls back to per-word encoding if the end-of-word count differs from the word count (e.g. a word was split).
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            _pack_id_segments(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )

    def _one_by_one(self, texts: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return _pack_id_segments(
            np.array(encoding.ids, ID_TYPE), sizes_to_offsets(token_counts)
        )


def _pack_id_segments(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return pack_ids(ids, offsets).to_numpy(zero_copy_only=False)
