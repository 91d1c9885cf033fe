"""Byte-level BPE encoding and decoding of a corpus, producing the same ids as the ``tokenizers`` library.

No shuffle is required. Each task inserts its uncached words into a trie and encodes them in a single traversal.
"""

import json
import re
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType
from tokenizers.pre_tokenizers import ByteLevel

from eventimpact.llm.batches import (
    TextFunction,
    to_list_array,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
)
from eventimpact.llm.bpe_trie import MergeRules, TrieEncoder
from eventimpact.llm.phrases import encode_by_phrase, create_phrase_cache, unpack_ids

# Kept small because each worker also holds the merge rules and the trie as Python objects.
_PHRASE_CACHE_BYTES = 24 * 2**20

# Byte-level vocabularies map these bytes to the same code point, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_BY_SYMBOL = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class BytePairCodec:
    """Byte-level BPE codec loaded from a ``tokenizer.json``. The file is read once and is not needed on executors.

    Special tokens that appear in a text map to their own ids. Truncation and padding settings are ignored.
    """

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._rules = MergeRules(
            vocabulary,
            (pair.split(" ") if isinstance(pair, str) else pair for pair in merges),
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token_id: _token_to_bytes(token)
            for token, token_id in (vocabulary | self._special).items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )

    def encode(
        self, docs: DataFrame, packed: bool = False, decode_back: bool = False
    ) -> DataFrame:
        """Tokenize each row's full ``text``, adding the ``token_ids`` and ``n_tokens`` columns.

        The ids are an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
        ``decode_back`` also adds the output of ``decode``, without a second Python process per task.

        Null and empty texts produce no ids. All rows are preserved, including duplicates, as are all input
        columns whose names do not collide with an output column.
        """
        output_schema = (
            f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        )
        token_bytes = self._spellings if decode_back else None
        phrase_cache = create_phrase_cache(docs.sparkSession, _PHRASE_CACHE_BYTES)
        encoder_factory = partial(
            _make_encoder, self._rules, self._special, phrase_cache, packed, token_bytes
        )
        return map_texts(
            docs,
            f"{output_schema}, decoded string" if decode_back else output_schema,
            encoder_factory,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` (array or packed binary) into a new ``decoded`` column.

        Null decodes to an empty string and invalid UTF-8 to U+FFFD. An out-of-range token id raises an error.
        """
        input_type = (
            "binary"
            if df.schema["token_ids"].dataType == BinaryType()
            else "array<int>"
        )
        decode_batch = partial(_decode_token_ids, self._spellings)
        return map_texts(
            df,
            "decoded string",
            lambda: decode_batch,
            column="token_ids",
            kind=input_type,
        )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        or not _BYTE_BY_SYMBOL.keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "Only plain byte-level BPE, with all 256 bytes and without a normalizer, is supported."
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_BYTE_BY_SYMBOL.get, token))
        if set(token) <= _BYTE_BY_SYMBOL.keys()
        else token.encode()
    )


def _make_encoder(
    rules: MergeRules,
    special: dict[str, int],
    memory: Broadcast,
    packed: bool,
    spellings: pa.Array | None,
) -> TextFunction:
    trie = TrieEncoder(rules)
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})"
    )
    special_ids = {
        token_id: token_id.to_bytes(4, "little") for token_id in special.values()
    }

    def pre_tokenize(phrase: str) -> list[str | int]:
        """Split a phrase into words in the byte-level alphabet, replacing special tokens with their ids."""
        if not special_pattern.search(phrase):
            return [word for word, _ in split(phrase)]
        parts = special_pattern.split(phrase)
        return [
            word
            for part in parts
            for word in ([special[part]] if part in special else pre_tokenize(part))
        ]

    def encode_phrases(phrases: list[str]) -> list[bytes]:
        pre_tokenized = [pre_tokenize(phrase) for phrase in phrases]
        ids = (
            trie.encode(
                {word for words in pre_tokenized for word in words} - special_ids.keys()
            )
            | special_ids
        )
        return [b"".join([ids[word] for word in words]) for words in pre_tokenized]

    def encode(texts: pa.Array) -> tuple:
        encoded = encode_by_phrase(memory, encode_phrases, texts)
        ids, offsets = unpack_ids(encoded)
        decoded = () if spellings is None else _decode_token_ids(spellings, encoded)
        return (
            encoded if packed else to_list_array(ids.view("<i4"), offsets),
            offsets[1:] - offsets[:-1],
            *decoded,
        )

    return encode


def _decode_token_ids(spellings: pa.Array, encoded: pa.Array) -> tuple:
    if pa.types.is_list(encoded.type):
        ids = encoded.flatten()
        offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())
    else:
        ids, offsets = unpack_ids(encoded)
    data, token_offsets = flatten_bytes(spellings.take(ids))
    texts = unflatten_bytes(data, token_offsets[offsets])
    return ([text.decode(errors="replace") for text in texts.to_pylist()],)
