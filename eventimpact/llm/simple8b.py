"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each word has a 4-bit selector in its high bits and a 60-bit payload split evenly among 1 to 240 values. Ids are stored
as id + 1. The value 0 is an escape: large ids go in a separate list so they do not reduce the word's packing density.
Words never cross block boundaries, and per-block offsets allow random access.

Stream layout (little-endian, padded to whole words):

    4 x uint64   id count, word count, escape count, bytes per escape
    2 x uint32   first word and first escape offsets for each block, plus a final end entry
    uint64       packed words
    uint16/32    escaped ids
"""

import numpy as np

IDS_PER_BLOCK = 1024
ESCAPE_THRESHOLD = 2**15 - 1

# Number of values per word, indexed by selector.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_PAYLOAD_BITS = 60
_WIDTHS = _PAYLOAD_BITS // _COUNTS
_HEADER_WORDS = 4
_NO_SELECTOR = 255


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as a Simple-8b stream."""
    is_escaped = ids >= ESCAPE_THRESHOLD
    values = np.where(is_escaped, 0, ids + 1).astype(np.uint16)
    starts, selectors = _choose_selectors(values)
    words = selectors.astype("<u8") << np.uint64(_PAYLOAD_BITS)
    for word_indices, width, count in _group_by_selector(selectors):
        word_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= values[word_starts + slot].astype(np.uint64) << np.uint64(
                slot * width
            )
        words[word_indices] |= payload

    escape_indices = np.flatnonzero(is_escaped)
    escapes = ids[escape_indices].astype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    offsets = np.column_stack(
        [np.searchsorted(starts, bounds), np.searchsorted(escape_indices, bounds)]
    ).astype("<u4")
    header = np.array([len(ids), len(words), len(escapes), escapes.itemsize], "<u8")
    return b"".join(
        part.tobytes() for part in (header, offsets, words, escapes)
    ) + bytes(-escapes.nbytes % 8)


def decode(
    stream: bytes | memoryview, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, unpacking only the blocks that contain them."""
    content = np.frombuffer(stream, "<u8")
    n_ids, n_words, _, escape_bytes = content[:_HEADER_WORDS].tolist()
    end = n_ids if end is None else end
    if not 0 <= start <= end <= n_ids:
        raise IndexError(
            f"The stream has {n_ids} ids, not those from {start} to {end}."
        )
    n_offsets = -(-n_ids // IDS_PER_BLOCK) + 1
    offsets, words, escapes = np.split(
        content[_HEADER_WORDS:], [n_offsets, n_offsets + n_words]
    )
    start_offsets, end_offsets = offsets.view("<u4").reshape(-1, 2)[
        [start // IDS_PER_BLOCK, -(-end // IDS_PER_BLOCK)]
    ]

    values = _unpack(words[start_offsets[0] : end_offsets[0]])
    ids = values - np.uint32(1)
    ids[values == 0] = escapes.view(f"<u{escape_bytes}")[
        start_offsets[1] : end_offsets[1]
    ]
    return ids[start % IDS_PER_BLOCK :][: end - start]


def _choose_selectors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and selector of each word. Packing is greedy and vectorized across blocks."""
    densest_selectors = np.full(len(values), len(_COUNTS) - 1, np.uint8)
    window_max, window_size = values, 1
    for count, width in zip(_COUNTS[-2::-1].tolist(), _WIDTHS[-2::-1].tolist()):
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = window_max < 2**width
        if not fits.any():
            break
        densest_selectors[: len(fits)] -= fits

    selector_by_remaining = np.searchsorted(-_COUNTS, -np.arange(IDS_PER_BLOCK + 1))
    selector_at = np.full(len(values), _NO_SELECTOR, np.uint8)
    cursors = np.arange(0, len(values), IDS_PER_BLOCK)
    ends = np.minimum(cursors + IDS_PER_BLOCK, len(values))
    while len(cursors):
        selector_at[cursors] = selectors = np.maximum(
            densest_selectors[cursors], selector_by_remaining[ends - cursors]
        )
        cursors = cursors + _COUNTS[selectors]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    starts = np.flatnonzero(selector_at != _NO_SELECTOR)
    return starts, selector_at[starts]


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    counts = _COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint32)
    for word_indices, width, count in _group_by_selector(selectors):
        word_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            values[word_starts + slot] = (
                payload >> np.uint64(slot * width)
            ) & np.uint64(2**width - 1)
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, bit width and values per word for each used selector with a nonzero width."""
    used = np.flatnonzero(np.bincount(selectors, minlength=len(_COUNTS)) * _WIDTHS)
    return [
        (
            np.flatnonzero(selectors == selector),
            int(_WIDTHS[selector]),
            int(_COUNTS[selector]),
        )
        for selector in used
    ]
