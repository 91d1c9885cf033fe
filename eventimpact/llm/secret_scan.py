"""Detect and redact plaintext and encoded credentials in a corpus."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.batches import map_texts
from eventimpact.llm.corpus import unique_column_name
from eventimpact.llm.secret_layers import PREFILTER_PATTERN, Finding, find_secrets

PLACEHOLDER = "[REDACTED]"


def scan_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``layers`` of every secret in ``text``.

    The kinds are ``assign`` (a value assigned to a name such as password), ``access`` (a cloud access key), ``hex``
    (24 or more hex digits) and ``opaque`` (a possible decompression bomb). Offsets are zero-based code point
    indices, end exclusive. ``layers`` lists the enclosing encodings and is empty for plaintext. Spans may overlap.
    Set ``with_names`` to make ``assign`` spans cover the whole assignment, including the name.

    Null and empty texts have no secrets. All rows are preserved, including duplicates, as are all columns except
    an existing ``secrets`` column, which is overwritten. Empty input returns no rows.
    """
    added_schema = "secrets array<struct<kind: string, start: int, end: int, layers: array<string>>>"
    return map_texts(
        docs, added_schema, lambda: lambda texts: (_scan_texts(texts, with_names),)
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows, columns and null texts are preserved. If ``n_chars`` exists, it is recomputed for redacted texts.
    """

    def redact_batch(texts: pa.Array) -> tuple:
        pairs = zip(texts, _scan_texts(texts))
        return (
            [
                _redact_text(text.as_py(), findings, placeholder) if findings else None
                for text, findings in pairs
            ],
        )

    redacted_col = unique_column_name(docs, "redacted")
    df = map_texts(docs, f"{redacted_col} string", lambda: redact_batch).withColumn(
        "text", F.coalesce(redacted_col, "text")
    )
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        df = df.withColumn(
            "n_chars", F.coalesce(F.length(redacted_col).cast(n_chars_type), "n_chars")
        )
    return df.drop(redacted_col)


def _scan_texts(texts: pa.Array, with_names: bool = False) -> list[list[Finding]]:
    scan_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py(), with_names) if needs_scan else []
        for text, needs_scan in zip(texts, scan_mask)
    ]


def _redact_text(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], placeholder]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
