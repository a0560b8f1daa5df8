"""A suffix array over one shard of tokens, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 21


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    Tokens must be non-negative, and the last token must be unique. Each pass sorts only the
    suffixes that are still tied, which after the first pass are those in repeated passages.
    """
    size = len(tokens)
    bits_per_token = max(int(tokens.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_token, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_token
        keys[: size - offset] |= tokens[offset:]

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = order[tied][sort_indices]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class SuffixArray:
    """A pattern search index over ``tokens``, whose last token must not occur in any pattern."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = sort_suffixes(tokens)

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching range of ``order`` for each ``patterns[start:start + length]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active = np.arange(len(starts))
        for depth in range(int(lengths.max(initial=0))):
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
            targets = patterns[starts[active] + depth]
            low[active] = self._first_from(targets, depth, low[active], high[active])
            high[active] = self._first_from(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose token at ``depth`` is >= target."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def match_lengths(
        self, positions: np.ndarray, patterns: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length of each ``tokens[position:]`` and ``patterns[start:]``.

        The last token of ``patterns`` must not occur in ``tokens``.
        """
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        stride = 8
        while len(active):
            stride = max(1, min(2 * stride, _COMPARISON_BATCH_SIZE // len(active)))
            offsets = lengths[active, None] + np.arange(stride)
            shard_tokens = self.tokens.take(
                positions[active, None] + offsets, mode="clip"
            )
            is_equal = shard_tokens == patterns.take(
                starts[active, None] + offsets, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lengths[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
            active = active[all_equal]
        return lengths
