"""Word shingling and Jaccard similarity estimation with bottom-k sketches."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventimpact.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    split_words,
    window_hashes,
)

# Probability that the sketch filter drops a pair exactly at the threshold. It falls steeply for more similar pairs.
FALSE_NEGATIVE_PROBABILITY = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text
    is a single shingle, and a text with no words has none. A sketch is a set's ``sketch_size`` smallest hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self._fewest_common() < 1
        ):
            raise ValueError(
                "Shingles need a word, and sketches must be large enough for a percent from 1 to 100."
            )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        hashes = window_hashes(
            words.hashes(), words.words_left(), self.shingle_words
        ).view(np.int64)
        sets = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            sorted_hashes = np.sort(
                hashes[start : min(end, max(end - self.shingle_words, start) + 1)]
            )
            sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        return sets

    def shingle_lists(self, texts: pa.Array) -> tuple:
        """Return each text's hashed shingle set as an Arrow list column."""
        return (_list_column(self.hashed_sets(texts)),)

    def sketches(self, texts: pa.Array) -> tuple:
        """Return the size, 128-bit digest and sketch of each text's shingle set."""
        sets = self.hashed_sets(texts)
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
        return (
            list(map(len, sets)),
            digests,
            _list_column([hashes[: self.sketch_size] for hashes in sets]),
        )

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two UTF-8 texts match, using the exact Jaccard similarity of their unhashed shingles."""
        left_set = self._shingles(left_text)
        right_set = self._shingles(right_text)
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left_set) + len(right_set) - overlap
        )

    def needed_overlap(self, size: Column) -> Column:
        """Return the minimum sketch overlap required for a set of ``size`` shingles to match another set."""
        return F.least(F.lit(self._fewest_common()), F.ceil(size * self.percent / 100))

    def may_link(self, left_sketch: Column, right_sketch: Column) -> Column:
        """Estimate whether two sets could match, using the sketch of their union as a uniform sample."""
        union_sketch = F.slice(
            F.sort_array(F.array_union(left_sketch, right_sketch)), 1, self.sketch_size
        )
        shared_hashes = F.array_intersect(
            F.array_intersect(left_sketch, right_sketch), union_sketch
        )
        return F.size(shared_hashes) >= self.needed_overlap(F.size(union_sketch))

    def _fewest_common(self) -> int:
        """Return a lower bound on the number of shared hashes in a matching pair's union sketch.

        The bound is the binomial quantile at ``FALSE_NEGATIVE_PROBABILITY``.
        """
        n, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= FALSE_NEGATIVE_PROBABILITY for cdf in accumulate(pmf))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def _list_column(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays), sizes_to_offsets(list(map(len, arrays)))
    )
