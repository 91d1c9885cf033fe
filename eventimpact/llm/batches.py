"""Vectorized text processing inside Spark tasks, in slices of a few megabytes and without per-word Python loops."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], Sequence]


def map_texts(
    df: DataFrame,
    added_schema: str,
    make_transform: Callable[[], TextFunction],
    column: str = "text",
    kind: str = "string",
) -> DataFrame:
    """Append the columns declared in the DDL string ``added_schema``, replacing any with the same names.

    Each task calls ``make_transform`` once. The returned function receives slices of ``column``, with nulls
    replaced by empty values, and returns one array or list per added column.

    Sets the session's Arrow batch size to fit one slice unless it is already configured. With Spark's default
    of 64 MiB, every running task would hold twice that amount in off-heap memory.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, 3 * SLICE_BYTES // 4)
    fields = StructType.fromDDL(added_schema).fields
    names = [field.name for field in fields]
    types = [to_arrow_type(field.dataType) for field in fields]
    source_df = df.drop(*names).withColumn(column, F.col(column).cast(kind))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch, values in iter_text_slices(batches, column):
            transform = transform or make_transform()
            results = [
                pa.array(result, type=dtype)
                for result, dtype in zip(transform(values), types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns, *results], names=[*batch.schema.names, *names]
            )

    return source_df.mapInArrow(
        append_columns, StructType([*source_df.schema.fields, *fields])
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield row-aligned batch slices of about ``limit`` bytes, each paired with its null-filled ``column`` values."""
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        values = batch[column].fill_null([] if is_list else "")
        end_offsets = np.cumsum(
            (pc.list_value_length if is_list else pc.binary_length)(values).to_numpy()
        )
        split_points = [
            *np.flatnonzero(np.diff(end_offsets // limit, prepend=-1)),
            len(end_offsets),
        ]
        for start, end in zip(split_points, split_points[1:]):
            yield batch[start:end], values[start:end]
    # Python workers are reused across tasks, so release unused memory rather than holding it while idle.
    pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_indices(values: pa.Array | pa.ChunkedArray, keys: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each of the distinct ``keys``, or -1 if it is missing.

    The hash table is built on ``keys``, which should be the smaller input.
    """
    codes = pc.index_in(values, keys).fill_null(-1).to_numpy()
    indices = np.full(len(keys), -1)
    indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
    return indices


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        """Create an instance by dictionary-encoding ``words``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def words_left(self) -> np.ndarray:
        """Return the number of words remaining in the text at each position, including the current word."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(is_non_empty),
        sizes_to_offsets(sum_segments(is_non_empty, word_lists.offsets.to_numpy())),
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(hashes: np.ndarray, words_left: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words starting at each word, truncated at the end of its text."""
    windows = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        np.copyto(
            windows[:-step],
            combine_hashes(windows[:-step], hashes[step:]),
            where=words_left[:-step] > step,
        )
    return windows
