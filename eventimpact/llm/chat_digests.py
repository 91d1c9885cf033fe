"""Content digests for validating formatted conversations against their source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.chat import ChatTemplate, parse_chats


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return checksums and counts for each one.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` characters covered by the loss mask. Partial SHA-256 digests cannot be merged, so a
    multi-part conversation is streamed through a single task, one part at a time.
    """

    def parse_parts(parts: DataFrame) -> DataFrame:
        return parse_chats(parts, template).selectExpr(
            "conv_id",
            "part",
            "bigint(size(turns)) AS n_turns",
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS transcript",
            "bigint(length(loss_text)) AS loss_chars",
            "loss_text",
            "bigint(length(text)) AS formatted_chars",
        )

    single_part = parse_parts(formatted.filter("n_parts = 1")).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part = (
        parse_parts(formatted.filter("n_parts > 1"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(multi_part.mapInArrow(_digest_parts, single_part.schema))


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_struct_array())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in conv_parts:
            transcript_hash.update(part["transcript"].as_py().encode())
            loss_hash.update(part["loss_text"].as_py().encode())
            totals = {
                name: total + part[name].as_py() for name, total in totals.items()
            }
        yield pa.record_batch(
            {
                "conv_id": pa.repeat(conv_id, 1),
                "n_turns": [totals["n_turns"]],
                "turns_sha256": [transcript_hash.hexdigest()],
                "loss_chars": [totals["loss_chars"]],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [totals["formatted_chars"]],
            }
        )
