"""Test detection of plaintext and encoded secrets. All credentials in this module are synthetic."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from eventimpact.llm import queries, secret_layers
from eventimpact.llm.secret_layers import Finding, find_secrets
from eventimpact.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, generate_random_texts

ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "form": quote_plus,
    "utf-16": lambda text: base64.b64encode(text.encode("utf-16")).decode(),
    "zero-width": lambda text: quote("\u200b".join(text), safe=""),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "references": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "wrapped": lambda text: base64.encodebytes(b"x" * 50 + b" " + text.encode())
    .decode()
    .strip(),
    "gzip": lambda text: base64.urlsafe_b64encode(
        gzip.compress(b"first ") + gzip.compress(text.encode())
    ).decode(),
    "zlib": lambda text: base64.b64encode(
        zlib.compress(zlib.compress(text.encode()))
    ).decode(),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "zstd": lambda text: base64.b64encode(zstandard.compress(text.encode())).decode(),
}


def find_reference_spans(text, group=1):
    assignment_pattern = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (kind, m)
        for kind, pattern, min_len in rules
        for m in re.finditer(pattern, text)
        if len(m[1]) >= min_len
    ]
    return sorted(
        ((kind, *match.span(group)) for kind, match in matches),
        key=lambda span: span[1],
    )


@pytest.mark.parametrize("outer", ENCODERS)
def test_decodes_any_three_nested_encodings(outer):
    for middle, inner in product(ENCODERS, repeat=2):
        blob = ENCODERS[outer](
            ENCODERS[middle](ENCODERS[inner]("Password = 'not-a-real-one'"))
        )
        spans = [
            finding
            for finding in find_secrets(f"é🙂 {blob} end")
            if finding.kind == "assign"
        ]
        assert spans and all(
            3 <= span.start < span.end <= 3 + len(blob) and span.layers
            for span in spans
        )


def test_escaped_secrets_map_to_exact_source_offsets():
    text = "first line\n?a=%20&token%253D%2541bcd%C3ef passwd\uff1aab\u200bcdef rest"
    assert find_secrets(text) == [
        Finding("assign", text.index("ab\u200b"), text.index(" rest"), ("unicode",))
    ]
    text = text.replace("%C3", "")
    assert find_secrets(text)[0] == Finding(
        "assign", text.index("%2541"), text.index(" passwd"), ("url", "url")
    )


@pytest.mark.parametrize(
    "prefix",
    ["example.org/", "example.org/a/", "example.org/ab/", "example.org/abc/", "blob_"],
)
def test_detects_base64_after_path_or_name_prefix(prefix):
    text = prefix + ENCODERS["base64"]("password=not-a-real-one")
    (finding,) = find_secrets(text)
    assert (
        finding.kind == "assign"
        and finding.start <= len(prefix)
        and finding.end == len(text)
    )


@pytest.mark.parametrize("escape", ["%{:02X}", "\\x{:02x}"])
@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
def test_detects_escaped_compressed_data_anywhere_in_line(escape, compress):
    # The credential and the false compression signatures preceding it are synthetic.
    blob = "".join(
        map(
            escape.format,
            compress(b"padding " * 30 + b"password=not-a-real-one" + b" password" * 9),
        )
    )
    text = f"é🙂 x^2 BZh ?d={blob}&e={blob}&page=2"
    spans = {
        tuple(finding[:3])
        for finding in find_secrets(text)
        if "compressed" in finding.layers
    }
    assert {
        ("assign", start, start + len(blob))
        for start in (text.index(blob), text.rindex(blob))
    } <= spans


def folded(text, width, line_break="\n"):
    return line_break.join(
        text[start : start + width] for start in range(0, len(text), width)
    )


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_redacts_base64_wrapped_at_any_width(docs_of, line_break):
    # The credential is synthetic.
    blob = ENCODERS["base64"]("." * 55 + "password=not-a-real-one " + "," * 200)
    texts = [f"see: {folded(blob, width, line_break)} end" for width in range(1, 130)]
    assert {row.text for row in redact_secrets(docs_of(texts)).collect()} == {
        "see: [REDACTED] end"
    }


@pytest.mark.parametrize("width", [50, 80, 100])
def test_detects_wrapped_base64_starting_mid_line(width):
    # The credential is synthetic.
    text = folded(
        "the data: "
        + ENCODERS["base64"]("." * (width * 3 // 4 - 22) + "password=not-a-real-one"),
        width,
    )
    assert Finding("assign", len("the data: "), len(text), ("base64",)) in find_secrets(
        text
    )


def test_base64_span_excludes_words_on_adjacent_lines():
    # The credential is synthetic.
    blob = ENCODERS["base64"]("password=not-a-real-one;")
    assert find_secrets(f"data\n{blob}\nregards") == [
        Finding("assign", 5, 5 + len(blob), ("base64",))
    ]


def test_flags_unterminated_compression_headers():
    # Deliberately corrupt synthetic data: gzip headers with an unterminated file name.
    blob = base64.b64encode(b"\x1f\x8b\x08\x08" * 50_000).decode()
    assert ("opaque", 0, len(blob)) in [
        tuple(finding[:3]) for finding in find_secrets(blob)
    ]


def test_deeply_nested_encoding_decodes_to_fixpoint():
    (finding,) = (
        match
        for match in find_secrets("token%" + "25" * 1500 + "3Dabcdef")
        if match.kind != "hex"
    )
    assert len(finding.layers) == 1501 and finding.end - finding.start == 6


def test_scan_terminates_when_content_decompresses_to_itself(monkeypatch):
    class IdentityDecompressor:
        unused_data = b""

        def decompress(self, data, _):
            return data

    monkeypatch.setitem(secret_layers._DECOMPRESSORS, ("MIRROR",), IdentityDecompressor)
    assert [
        finding.kind
        for finding in find_secrets(ENCODERS["base64"]("MIRROR token=abcdef"))
    ] == ["assign"]


def test_flags_decompression_bomb():
    bomb = base64.b64encode(bz2.compress(bytes(40 * 2**20))).decode()
    assert [tuple(finding[:3]) for finding in find_secrets(bomb)] == [
        ("opaque", 0, len(bomb))
    ]


@pytest.mark.parametrize("encode", [base64.b64encode, base64.encodebytes])
def test_benign_binary_data_stays_within_expansion_budget(monkeypatch, encode):
    monkeypatch.setattr(secret_layers, "EXPANSION_ALLOWANCE", 0)
    assert find_secrets(encode(random.Random(0).randbytes(100_000)).decode()) == []


def test_plaintext_secrets_match_reference_on_random_and_edge_case_texts(docs_of):
    fragments = [
        "TOKEN",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "é",
        "AKIA",
        "0123456789",
        "abcdef01",
        "XY",
        "%41",
    ]
    texts = [
        *generate_random_texts(1500, fragments, 25),
        *EDGE_CASE_TEXTS,
        "word " * 200_000 + "token=abcdef",
    ]
    for doc_id, row in collect_by_id(scan_secrets(docs_of(texts))).items():
        assert [
            tuple(span)[:3] for span in row.secrets if not span.layers
        ] == find_reference_spans(texts[doc_id] or "")


def test_redacts_overlapping_spans_and_encoded_blobs(docs_of):
    texts = [
        f"é token='{'0a' * 12}.x' and {ENCODERS['gzip']('secret: abcdef')}.",
        "token=short",
        None,
    ]
    rows = collect_by_id(
        redact_secrets(docs_of(texts).selectExpr("*", "-1L AS n_chars"))
    )
    redacted = "é token='[REDACTED]' and [REDACTED]."
    assert [tuple(rows[doc_id])[1:] for doc_id in range(3)] == [
        (redacted, len(redacted)),
        (texts[1], -1),
        (None, -1),
    ]


def test_reported_assignment_spans_start_at_key_name(spark, docs_of, tmp_path):
    # The credentials are synthetic.
    texts = [
        f"🙂 API_Key = '{'0a' * 12}' token=short",
        f"secret:AKIA{'Z' * 16} token%3Dabcdef",
        None,
    ]
    plaintext_spans = ["assign:2:37,hex:13:37", "assign:0:27,access:7:27", ""]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in plaintext_spans]
    docs_of(texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (0, 1, 0, 1, digests[0], plaintext_spans[0]),
        (1, 1, 1, 0, digests[1], f"{plaintext_spans[1]},assign:28:42"),
        (2, 0, 0, 0, digests[2], ""),
    ]


def test_sample_digests_match_reference(spark, sample_dir, sample_texts):
    rows = collect_by_id(queries.secret_spans(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        spans = find_reference_spans(text, group=0)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        assert tuple(rows[doc_id])[1:5] == (*counts, digest)
