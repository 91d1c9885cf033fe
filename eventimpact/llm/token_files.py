"""Read and write binary token id files for model training, in ascending ``doc_id`` order.

Each range partition of documents is a *shard*, written by one task as a sequence of frames. Concatenating the files
in name order gives all frames in order. A frame consists of little-endian 64-bit words:

    magic, frame length in words, shard, token offset within the shard, document count, null ``doc_id`` count
    the id of each document
    the end offset of each document's token ids
    the token ids as a Simple-8b stream
    an end marker

Frames are written and committed by Spark's built-in writer, so any file system works and task retries leave no
partial output. ``_manifest.json`` is written last and records the starting token offset of each shard.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventimpact.llm import simple8b
from eventimpact.llm.batches import to_list_array, iter_text_slices
from eventimpact.llm.bulk_tokenizer import BulkTokenizer
from eventimpact.llm.phrases import (
    encode_by_phrase,
    pack_ids,
    create_phrase_cache,
    unpack_ids,
)
from eventimpact.sources import files

FRAME_TEXT_BYTES = 6 * 2**20
FRAMES_PER_FILE = 6

_MAGIC = int.from_bytes(b"S8B-IDS1", "little")
_END_MARKER = "S8B-END\n"
_HEADER_WORDS = 6
_MANIFEST = "_manifest.json"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    whole_texts: bool = False,
    frames_per_file: int = FRAMES_PER_FILE,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to ``output_dir``, which must not exist.

    Null and empty texts produce only ``end_id``. Rows with a null ``doc_id`` come first. Rows with duplicate ids are
    all written, ordered by text. Other columns are ignored. Empty input produces a directory with no frames.

    Each worker tokenizes each distinct word once. Set ``whole_texts`` if tokens can cross the boundaries produced
    by ``phrases.split_phrases``; texts are then passed to the tokenizer unsplit.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokenizer_factory = partial(
        _make_tokenizer,
        tokenizer_json,
        create_phrase_cache(docs.sparkSession),
        whole_texts,
    )
    frames = sorted_docs.mapInArrow(
        partial(_write_frames, tokenizer_factory, end_id),
        "frame binary, shard int, shard_tokens bigint",
    )
    # The text writer outputs each value's bytes unchanged, followed by the line separator.
    observation = Observation()
    shard_total = F.when(F.col("frame").isNull(), F.struct("shard", "shard_tokens"))
    (
        frames.observe(observation, F.collect_set(shard_total).alias("shards"))
        .filter("frame IS NOT NULL")
        .select(F.col("frame").cast("string"))
        .write.option("maxRecordsPerFile", frames_per_file)
        .text(output_dir, compression="none", lineSep=_END_MARKER)
    )
    tokens_per_shard = dict(sorted(observation.get["shards"]))
    shard_starts = list(
        zip(tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0))
    )
    manifest = {
        "end_id": end_id,
        "n_tokens": sum(tokens_per_shard.values()),
        "shard_starts": shard_starts,
    }
    files.write_marker(docs.sparkSession, f"{output_dir}/{_MANIFEST}", manifest)


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    shard_starts = dict(
        files.read_marker(spark, f"{input_dir}/{_MANIFEST}")["shard_starts"]
    )
    return (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select("content")
        .mapInArrow(
            partial(_read_frames, shard_starts, packed),
            f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}",
        )
    )


def _make_tokenizer(
    tokenizer_json: str, memory: Broadcast, whole_texts: bool
) -> Callable[[pa.Array], pa.Array]:
    if "tokenizer" not in memory.value:
        memory.value["tokenizer"] = BulkTokenizer(tokenizer_json)
    tokenizer = memory.value["tokenizer"]
    if whole_texts:
        return lambda texts: pa.array(
            tokenizer.encode(texts.to_pylist()), pa.large_binary()
        )
    return partial(encode_by_phrase, memory, tokenizer.encode)


def _write_frames(
    start_tokenizing: Callable, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per frame, then a summary row with a null frame and the shard's total token count."""
    schema = pa.schema(
        {"frame": pa.binary(), "shard": pa.int32(), "shard_tokens": pa.int64()}
    )
    shard = TaskContext.get().partitionId()
    token_offset = 0
    tokenize = None
    for batch, texts in iter_text_slices(batches, limit=FRAME_TEXT_BYTES):
        tokenize = tokenize or start_tokenizing()
        ids, bounds = unpack_ids(tokenize(texts))
        stream = simple8b.encode(np.insert(ids, bounds[1:], end_id))
        ends = bounds[1:] + np.arange(1, len(bounds))
        n_words = _HEADER_WORDS + 2 * len(ends) + (len(stream) + len(_END_MARKER)) // 8
        header = [
            _MAGIC,
            n_words,
            shard,
            token_offset,
            len(ends),
            batch["doc_id"].null_count,
        ]
        metadata = np.concatenate(
            [header, batch["doc_id"].fill_null(0).to_numpy(), ends]
        ).astype("<i8")
        token_offset += int(ends[-1])
        yield pa.record_batch(
            [[metadata.tobytes() + stream], [shard], [token_offset]], schema=schema
        )
    yield pa.record_batch([[None], [shard], [token_offset]], schema=schema)


def _read_frames(
    shard_starts: dict[int, int], packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in (
        frame
        for batch in batches
        for file in batch["content"]
        for frame in _iter_frames(file.as_buffer())
    ):
        shard, token_offset, n_docs, n_null_ids = frame[2:_HEADER_WORDS].tolist()
        doc_ids, ends, stream = np.split(frame[_HEADER_WORDS:-1], [n_docs, 2 * n_docs])
        ids = simple8b.decode(stream.data)
        bounds = np.append(0, ends)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
                "start": shard_starts[shard] + token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": (
                    pack_ids(ids, bounds).cast(pa.binary())
                    if packed
                    else to_list_array(ids.view("<i4"), bounds)
                ),
            }
        )


def _iter_frames(content: pa.Buffer) -> Iterator[np.ndarray]:
    words = np.frombuffer(content, "<i8")
    while len(words):
        length = words[1] if len(words) > _HEADER_WORDS and words[0] == _MAGIC else 0
        frame, words = words[:length], words[length:]
        if frame[-1:].tobytes() != _END_MARKER.encode():
            raise ValueError("A token file is cut short or damaged.")
        yield frame
