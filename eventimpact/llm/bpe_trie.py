"""Batch byte-pair encoding of words in a single trie traversal.

Dropping the last token of an encoding gives the encoding of the remaining prefix. Each prefix therefore only needs
to store its last token: the unique token that ends there and would not have merged with the preceding token. Words
with a common prefix share these states, so each state is computed once.
"""

import math
from array import array
from collections.abc import Iterable, Mapping

_WORD_END = ""
_MAX_CACHED_PAIRS = 200_000


class MergeRules:
    """BPE merge rules for a vocabulary. Each merged token must come after its two constituent tokens."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Iterable[tuple[str, str]]
    ):
        self.ids = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._origin = {
            token_id: (-1, token_id, token_id) for token_id in self.ids.values()
        }
        self._rank: dict[tuple[int, int], int] = {}
        seen_tokens = set(self.ids)
        for rank, (left, right) in enumerate(merges):
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} comes before one of its parts is made."
                )
            seen_tokens.add(token := left + right)
            # Skip unreachable merges, which are always preempted by earlier ones.
            if (
                left in self.ids
                and right in self.ids
                and self.stay_apart(*(pair := (self.ids[left], self.ids[right])))
            ):
                self.ids[token] = vocabulary[token]
                self._origin[vocabulary[token]] = (rank, *pair)
                self._rank[pair] = rank

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order, checking that the pair at the boundary would never have merged first.
        """
        rank_limit = math.inf
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origin[left]
            right_rank, right_inner, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                # Identical pairs merge left to right, so the boundary pair wins a tie.
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False


class TrieEncoder:
    """Trie-based BPE encoder for words already mapped to the vocabulary's alphabet."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._apart: dict[int, bool] = {}
        # Maps each token prefix to the tokens that are suffixes of it; populated lazily.
        self._endings = dict.fromkeys(
            token[:end] for token in rules.ids for end in range(len(token) + 1)
        )

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return each word's token ids, packed as unsigned 32-bit integers."""
        if len(self._apart) > _MAX_CACHED_PAIRS:
            self._apart.clear()
        suffix_tokens = self._endings
        pair_cache = self._apart
        is_valid_pair = self._rules.stay_apart
        encoded = {}
        # For each depth on the path from the root to the current node: the last token and its start depth.
        last_token, token_start = {}, {}
        stack = [(symbol, child, 1) for symbol, child in _build_trie(words).items()]
        while stack:
            suffix, node, depth = stack.pop()
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            for token, length in suffix_tokens[suffix] or self._find_endings(suffix):
                if length == depth:
                    break
                prev_token = last_token[depth - length]
                if (
                    is_valid := pair_cache.get(pair_key := prev_token << 32 | token)
                ) is None:
                    is_valid = pair_cache[pair_key] = is_valid_pair(prev_token, token)
                if is_valid:
                    break
            last_token[depth], token_start[depth] = token, depth - length

            for symbol, child in node.items():
                if symbol == _WORD_END:
                    encoded[child] = _backtrack_token_ids(
                        last_token, token_start, depth
                    )
                else:
                    stack.append((suffix + symbol, child, depth + 1))
        return encoded

    def _find_endings(self, text: str) -> tuple[tuple[int, int], ...]:
        ids = self._rules.ids
        matches = tuple(
            (ids[text[-length:]], length)
            for length in range(len(text), 0, -1)
            if text[-length:] in ids
        )
        self._endings[text] = matches
        return matches


def _build_trie(words: Iterable[str]) -> dict:
    root: dict = {}
    for word in words:
        node = root
        for symbol in word:
            node = node.get(symbol) or node.setdefault(symbol, {})
        node[_WORD_END] = word
    return root


def _backtrack_token_ids(
    last_token: dict[int, int], token_start: dict[int, int], depth: int
) -> bytes:
    ids = array("I")
    while depth:
        ids.append(last_token[depth])
        depth = token_start[depth]
    ids.reverse()
    return ids.tobytes()
