"""Tokenize each distinct phrase once per worker, and assemble each text's token IDs from the cached phrases."""

import os
import string
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from eventimpact.llm.batches import Words, unflatten_bytes, flatten_bytes, find_indices

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 56 * 2**20

_PHRASES_PER_CALL = 1024
_EMPTY_CACHE = pa.record_batch(
    {"phrase": pa.array([], pa.large_string()), "ids": pa.array([], pa.large_binary())}
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Possible lead bytes of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def split_phrases(texts: pa.Array) -> Words:
    """Split texts before each space that precedes a word, and between an ASCII letter and a period or comma.

    The split is lossless: the phrases concatenate to the original text. No token spans a boundary if the tokenizer
    separates letters from punctuation, and either drops whitespace or attaches a space to the next word.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    is_boundary[offsets] = True
    phrase_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        unflatten_bytes(data, phrase_offsets).view(pa.large_string()),
        np.searchsorted(phrase_offsets, offsets),
    )


def create_phrase_cache(
    spark: SparkSession, limit_bytes: int = MAX_CACHE_BYTES
) -> Broadcast:
    """Create an empty cache of encoded phrases. Each Python worker fills its own copy and reuses it across tasks."""
    return spark.sparkContext.broadcast({"limit_bytes": limit_bytes})


def encode_by_phrase(
    memory: Broadcast, encode: Callable[[list[str]], Iterable[bytes]], texts: pa.Array
) -> pa.Array:
    """Return each text's packed token IDs, calling ``encode`` only for phrases not cached in ``memory``."""
    cache = memory.value.get("known", _EMPTY_CACHE)
    phrases = split_phrases(texts)
    cache_indices = find_indices(cache["phrase"], phrases.distinct)

    # Sort cache misses so phrases with a common prefix are encoded in the same batch.
    cache_misses = np.flatnonzero(cache_indices < 0)
    cache_misses = cache_misses[
        pc.sort_indices(phrases.distinct.take(cache_misses)).to_numpy()
    ]
    cache_indices[cache_misses] = len(cache) + np.arange(len(cache_misses))
    new_phrases = phrases.distinct.take(cache_misses)
    batches = (
        new_phrases[start : start + _PHRASES_PER_CALL]
        for start in range(0, len(new_phrases), _PHRASES_PER_CALL)
    )
    encoded = (
        encode(batch.to_numpy(zero_copy_only=False).tolist()) for batch in batches
    )
    new_ids = pa.array(chain.from_iterable(encoded), pa.large_binary())
    cache = pa.concat_batches(
        [cache, pa.record_batch([new_phrases, new_ids], schema=cache.schema)]
    )
    memory.value["known"] = (
        cache if cache.nbytes <= memory.value["limit_bytes"] else _EMPTY_CACHE
    )

    data, offsets = flatten_bytes(cache["ids"].take(cache_indices).take(phrases.codes))
    return unflatten_bytes(data, offsets[phrases.bounds])


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token IDs and the offsets of each value."""
    data, offsets = flatten_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token IDs into binary values. This is the inverse of ``unpack_ids``."""
    return unflatten_bytes(
        ids.astype(ID_TYPE, copy=False).view(np.uint8), offsets * ID_TYPE.itemsize
    )
