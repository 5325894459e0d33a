"""Byte-pair encoding that uses backtracking instead of applying merges in sequence.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore tries the
longest token at each position and falls back to shorter ones when adjacent tokens are incompatible.
Failed positions are never revisited, so the running time is linear in the input length.
"""

import math
from array import array
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick

# Maximum number of entries in the pair-compatibility LRU cache; evicted entries are recomputed on demand.
PAIR_TABLE_SIZE = 1 << 16
NO_TOKEN = -1


class BacktrackingEncoder:
    """BPE encoder built from ``tokens``, indexed by ID, and ``merges`` of (left, right, merged) IDs, ordered by rank."""

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self._lengths = [len(token) for token in tokens]
        self._ranks = {}
        # Map each token to the (rank, left, right) of the merge that produces it. Unreachable tokens are excluded.
        self._origins = {
            token: (NO_TOKEN, NO_TOKEN, NO_TOKEN)
            for token, length in enumerate(self._lengths)
            if length == 1
        }
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[merged] = rank, left, right
        self._compatible = lru_cache(PAIR_TABLE_SIZE)(self._stay_apart)

        # On reversed input, the automaton yields the tokens that start at each position, longest first.
        self._matcher = ahocorasick.Automaton()
        token_ids = {tokens[token]: token for token in self._origins}
        self._shorter = [NO_TOKEN] * len(tokens)
        for token_bytes, token in token_ids.items():
            self._matcher.add_word(_decode_reversed(token_bytes), token)
            prefixes = (token_bytes[:end] for end in range(len(token_bytes) - 1, 0, -1))
            self._shorter[token] = next(
                (token_ids[prefix] for prefix in prefixes if prefix in token_ids),
                NO_TOKEN,
            )
        self._matcher.make_automaton()

    def encode(self, piece: bytes) -> array:
        """Encode a non-empty piece as token IDs. Positions are indexed from the end, with 0 at the last byte."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        longest_matches = []
        for pos, token in self._matcher.iter(_decode_reversed(piece)):
            if pos == len(longest_matches):
                longest_matches.append(token)

        token_ids, failed_positions = [], set()
        pos, token = len(piece) - 1, longest_matches[-1]
        while True:
            next_pos = pos - lengths[token]
            if next_pos not in failed_positions and (
                not token_ids or is_compatible(token_ids[-1], token)
            ):
                token_ids.append(token)
                if next_pos < 0:
                    return array("i", token_ids)
                pos, token = next_pos, longest_matches[next_pos]
            else:
                while (token := prefix_tokens[token]) == NO_TOKEN:
                    failed_positions.add(pos)
                    token = token_ids.pop()
                    pos += lengths[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and return True if no cross-boundary merge takes priority."""
        rank_limit = math.inf
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank != NO_TOKEN:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie with this one.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _decode_reversed(data: bytes) -> str:
    return data[::-1].decode("latin-1")
