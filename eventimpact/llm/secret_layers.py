"""Detect secrets in a text, including those inside nested URL, Unicode, base64 and compression encodings.

A breadth-first search starts from the raw text. Each layer is scanned and then decoded into child layers, until
no new layers are produced. Each layer keeps an offset mapping, so findings are spans of the original text.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import zstandard

# Budget of decoded characters per text: a fixed allowance plus a multiple of the text length.
EXPANSION_ALLOWANCE = 16 * 2**20
MAX_EXPANSION_RATIO = 32

# Finding kind for an encoded span that exceeds the expansion budget and so cannot be fully scanned.
OPAQUE = "opaque"

_ASSIGNMENT_PREFIX = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Maps each kind to its regex, whose only capture group is the secret, and the minimum secret length.
DETECTORS = {
    "assign": (re.compile(_ASSIGNMENT_PREFIX + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

_URL_ESCAPE = "%[0-9A-Fa-f]{2}"
# Form encoding turns spaces into plus signs. Match only those around an assignment operator; others may be base64.
_FORM_SPACE = r"\+(?=\+{0,8}%3[AaDd])|(?<=%3[AaDd])\+"
# String literal escapes, HTML entities, full-width ASCII variants and zero-width characters.
_UNICODE_ESCAPE = (
    r"\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\[\\/\x22']"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]"
)
# For decoded bytes: the same characters in UTF-8, and the null bytes that UTF-16 puts between ASCII characters.
_UNICODE_BYTES = (
    r"\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\x00"
)
# The shortest assignment encodes to 16 digits. A run may span lines of roughly MIME width, even if their widths vary.
_BASE64_DIGIT = "[A-Za-z0-9+/_-]"
_BASE64_RUN = re.compile(
    rf"(?<!{_BASE64_DIGIT})(?={_BASE64_DIGIT}{{16}})(?:{_BASE64_DIGIT}{{60,76}}\r?\n)*{_BASE64_DIGIT}+={{0,2}}"
)
# Consecutive lines of base64 digits, which may contain a payload wrapped at any width.
_BASE64_LINES = re.compile(
    rf"(?<!{_BASE64_DIGIT}){_BASE64_DIGIT}++(?:\r?\n{_BASE64_DIGIT}++)+={{0,2}}"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")

# Maps the magic bytes of gzip/zlib, bzip2, xz and Zstandard to a decompressor factory.
_DECOMPRESSORS = {
    (
        "\x1f\x8b",
        "\x78\x01",
        "\x78\x5e",
        "\x78\x9c",
        "\x78\xda",
    ): lambda: zlib.decompressobj(zlib.MAX_WBITS + 32),
    ("BZh",): lambda: bz2.BZ2Decompressor(),
    ("\xfd7zXZ",): lambda: lzma.LZMADecompressor(memlimit=2**27),
    ("\x28\xb5\x2f\xfd",): lambda: _ZstandardDecompressor(),
}
# Input chunk size for decompression. One Zstandard chunk expands to at most about 8 MiB.
_CHUNK_BYTES = 256

# RE2-compatible prefilter: a text with no match contains no secrets and nothing to decode.
PREFILTER_PATTERN = "|".join(
    [
        *(pattern.pattern for pattern, _ in DETECTORS.values()),
        _URL_ESCAPE,
        _UNICODE_ESCAPE,
        rf"(?:{_BASE64_DIGIT}(?:\r?\n)?){{16}}",
        *(
            re.escape(signature)
            for signatures in _DECOMPRESSORS
            for signature in signatures
        ),
    ]
)


class Finding(NamedTuple):
    """A secret's span in code points (end exclusive) and its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _Layer(NamedTuple):
    """Decoded content (bytes are stored as Latin-1) and a mapping from its spans to spans of the original text."""

    text: str
    path: tuple[str, ...]
    locate: Callable[[int, int], tuple[int, int]]
    opaque: bool = False

    def extent(self) -> tuple[int, int]:
        return self.locate(0, len(self.text))

    def inner(self, text: str, encoding: str, start: int, end: int) -> "_Layer":
        """Create a child layer for a decoded span. Any finding in it maps to the entire encoded span."""
        source_span = self.locate(start, end)
        return _Layer(text, (*self.path, encoding), lambda *_: source_span)


def find_secrets(text: str, with_names: bool = False) -> list[Finding]:
    """Return all findings sorted by start, kind and end. Duplicates keep the shortest encoding path.

    An assignment's span covers only its value. With ``with_names``, it runs from the name to the end of the value.
    """
    paths_by_span: dict[tuple[str, int, int], tuple[str, ...]] = {}
    budget = EXPANSION_ALLOWANCE + MAX_EXPANSION_RATIO * len(text)
    queue = deque([_Layer(text, (), lambda start, end: (start, end))])
    seen = set()
    while queue:
        layer = queue.popleft()
        for kind, (pattern, min_length) in DETECTORS.items():
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    paths_by_span.setdefault(
                        (kind, *layer.locate(*match.span(0 if with_names else 1))),
                        layer.path,
                    )
        for child in (
            *_unescape_layer(layer),
            *_decode_base64_layer(layer),
            *_decompress_layer(layer, budget),
        ):
            # The same content and source span means a cycle, or the same encodings decoded in a different order.
            if (
                not child.text
                or (dedup_key := (child.text, child.extent(), child.opaque)) in seen
            ):
                continue
            if child.opaque or len(child.text) > budget:
                paths_by_span.setdefault((OPAQUE, *child.extent()), child.path)
                budget = 0
            else:
                budget -= len(child.text)
                seen.add(dedup_key)
                queue.append(child)
    kinds = [*DETECTORS, OPAQUE]
    findings = (Finding(*span, layers) for span, layers in paths_by_span.items())
    return sorted(
        findings,
        key=lambda finding: (finding.start, kinds.index(finding.kind), finding.end),
    )


def _decode_url_escape(escape: str) -> str:
    return " " if escape == "+" else chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "\\":
        return chr(int(escape[2:], 16)) if escape[2:] else escape[1]
    if escape[0] == "&":
        return html.unescape(escape)
    character = escape.encode("latin-1").decode() if escape[1:] else escape
    return (
        ""
        if unicodedata.category(character) in ("Cc", "Cf")
        else unicodedata.normalize("NFKC", character)
    )


_ESCAPE_DECODERS = {
    "url": (re.compile(f"{_URL_ESCAPE}|{_FORM_SPACE}"), _decode_url_escape),
    "unicode": (
        re.compile(f"{_UNICODE_ESCAPE}|{_UNICODE_BYTES}"),
        _decode_unicode_escape,
    ),
}


class _OffsetMap:
    """Maps spans of unescaped text back to offsets in the original text."""

    def __init__(
        self, parent_mapper: Callable[[int, int], tuple[int, int]], line_start: int
    ):
        self._outer = parent_mapper
        self._inside = [0]
        self._outside = [line_start]

    def align(self, decoded_offset: int, source_offset: int) -> None:
        self._inside.append(decoded_offset)
        self._outside.append(source_offset)

    def __call__(self, start: int, end: int) -> tuple[int, int]:
        # Iterate rather than recurse, since escapes can nest deeper than Python's recursion limit.
        mapper = self
        while isinstance(mapper, _OffsetMap):
            start = mapper._outward(start)
            end = mapper._outward(end)
            mapper = mapper._outer
        return mapper(start, end)

    def _outward(self, position: int) -> int:
        anchor = bisect_right(self._inside, position) - 1
        return self._outside[anchor] + position - self._inside[anchor]


def _unescape_layer(layer: _Layer) -> Iterator[_Layer]:
    """Yield unescaped runs of lines, one encoding at a time. Lines stay whole, as a secret may be partly escaped."""
    text = layer.text
    for encoding, (pattern, decode_escape) in _ESCAPE_DECODERS.items():
        for cursor, end in _find_matching_line_spans(pattern, text):
            parts = []
            length = 0
            offset_map = _OffsetMap(layer.locate, cursor)
            for escape in pattern.finditer(text, cursor, end):
                parts.append(text[cursor : escape.start()] + decode_escape(escape[0]))
                length = length + len(parts[-1])
                cursor = escape.end()
                offset_map.align(length, cursor)
            yield _Layer(
                "".join(parts) + text[cursor:end], (*layer.path, encoding), offset_map
            )


def _find_matching_line_spans(pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Return the spans of lines containing a match. Consecutive lines are merged, as they may be wrapped base64."""
    spans, end = [], 0
    while match := pattern.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        if spans and start == end + 1:
            start, _ = spans.pop()
        end = (
            newline_index
            if (newline_index := text.find("\n", match.end())) >= 0
            else len(text)
        )
        spans.append((start, end))
    return spans


def _decode_base64_layer(layer: _Layer) -> Iterator[_Layer]:
    runs = dict(_find_wrapped_runs(layer.text)) | {
        run.span(): True for run in _BASE64_RUN.finditer(layer.text)
    }
    for (offset, run_end), confident in runs.items():
        run = layer.text[offset:run_end]
        for start, end in _find_base64_candidates(run):
            digits = run[start:end].translate(_TO_STANDARD_BASE64)
            data = binascii.a2b_base64(
                (digits[:-1] if len(digits) % 4 == 1 else digits) + "=="
            )
            child = layer.inner(
                data.decode("latin-1"), "base64", offset + start, offset + end
            )
            yield (
                child
                if confident
                else child._replace(
                    locate=_make_line_span_mapper(layer, offset + start, offset + end)
                )
            )


def _find_wrapped_runs(text: str) -> Iterator[tuple[tuple[int, int], bool]]:
    """Yield ``(span, confident)`` for each run of equal-width base64 lines with an optional shorter last line.

    A confident match needs two full lines to establish the wrap width. A span that includes the preceding line is
    also yielded, with low confidence, because the payload may start mid-line.
    """
    for block in _BASE64_LINES.finditer(text):
        lines, group_end = _line_spans(text, *block.span()), 0
        widths = [end - start for start, end in lines]
        for width, group in groupby(widths):
            first = group_end
            group_end = group_end + len(list(group))
            last = (
                group_end
                if group_end < len(lines) and widths[group_end] < width
                else group_end - 1
            )
            for start_line in range(max(first - 1, 0), min(first + 1, last)):
                if sum(widths[start_line : last + 1]) >= 16:
                    yield (
                        lines[start_line][0],
                        lines[last][1],
                    ), start_line == first and group_end - first > 1


def _line_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    return [line.span() for line in re.compile(r"\S+").finditer(text, start, end)]


def _make_line_span_mapper(
    layer: _Layer, run_start: int, run_end: int
) -> Callable[[int, int], tuple[int, int]]:
    """Map decoded bytes to only the base64 lines that encode them, so findings exclude words joined by mistake."""
    lines = _line_spans(layer.text, run_start, run_end)
    line_ends = list(accumulate(end - start for start, end in lines[:-1]))

    def locate(start: int, end: int) -> tuple[int, int]:
        first = bisect_right(line_ends, 4 * start // 3)
        last = bisect_right(line_ends, (4 * end - 1) // 3)
        return layer.locate(lines[first][0], lines[last][1])

    return locate


def _find_base64_candidates(run: str) -> Iterator[tuple[int, int]]:
    """Yield the candidate payload spans within a run of base64 digits.

    Lines that look like one wrapped payload may be separate payloads. A path or name prefix uses the same alphabet
    and shifts the four-character alignment, so each alignment is tried from the first separator that produces it.
    """
    yield 0, len(run)
    if "\n" in run:
        yield from (line.span() for line in re.finditer(r"\S{16,}", run))
    seen_alignments = {0}
    for separator in re.finditer("[/_-]", run.partition("\n")[0]):
        if separator.end() % 4 not in seen_alignments:
            seen_alignments.add(separator.end() % 4)
            yield separator.end(), len(run)


class _ZstandardDecompressor:
    """Adapts Zstandard to the standard library's decompressor interface."""

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor().decompressobj()

    @property
    def unused_data(self) -> bytes:
        return self._frame.unused_data

    def decompress(self, data: bytes, max_length: int) -> bytes:
        if self._frame.eof:
            raise EOFError
        return self._frame.decompress(data)[:max_length]


def _decompress_layer(layer: _Layer, budget: int) -> Iterator[_Layer]:
    """Yield a child layer for each compressed stream found in a layer. Consecutive members are concatenated.

    Magic bytes can be false positives, so the search resumes inside any incomplete member. Rescanned bytes count
    against the budget. Once the budget is exhausted, the rest of the layer is marked opaque.
    """
    data = layer.text.encode("latin-1", errors="replace")
    for signatures, make_decompressor in _DECOMPRESSORS.items():
        pattern = re.compile("|".join(map(re.escape, signatures)))
        cursor = 0
        remaining_budget = budget
        while signature := pattern.search(layer.text, cursor):
            start = end = signature.start()
            content, is_complete = bytearray(), True
            while (
                is_complete
                and remaining_budget >= 0
                and layer.text.startswith(signatures, end)
            ):
                member, bytes_read, is_complete = _decompress_member(
                    make_decompressor(), data, end, remaining_budget
                )
                content += member
                remaining_budget -= (
                    len(member)
                    if is_complete
                    else max(len(member), bytes_read - _CHUNK_BYTES)
                )
                cursor = end + (bytes_read if is_complete else 1)
                end = end + bytes_read
            if remaining_budget < 0:
                yield layer.inner(
                    layer.text[start:], "compressed", start, len(data)
                )._replace(opaque=True)
                break
            yield layer.inner(content.decode("latin-1"), "compressed", start, end)


def _decompress_member(
    decompressor, data: bytes, start: int, budget: int
) -> tuple[bytearray, int, bool]:
    """Decompress one member, stopping at corrupt data or after ``budget + 1`` output bytes.

    Return the content, the number of bytes read, and whether reading went past the end of the member.
    """
    content, bytes_read = bytearray(), 0
    while len(content) <= budget and (
        chunk := data[start + bytes_read : start + bytes_read + _CHUNK_BYTES]
    ):
        try:
            content += decompressor.decompress(chunk, budget + 1 - len(content))
        except EOFError:
            return content, bytes_read, True
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            break
        bytes_read += len(chunk) - len(decompressor.unused_data)
        if decompressor.unused_data:
            return content, bytes_read, True
    return content, bytes_read, False
