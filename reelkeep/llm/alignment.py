"""Approximate substring matching using bit-parallel edit distance."""

from collections import defaultdict
from collections.abc import Hashable, Sequence


def find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match for ``pattern`` in ``text``.

    Uses the first substring with the minimum distance, extended while that distance is unchanged.

    Each column of the distance matrix is encoded as two bit vectors marking the vertical deltas
    of +1 and -1 (Myers, "A fast bit-vector algorithm for approximate string matching based on
    dynamic programming", 1999).
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if distance < best_match[0] or best_match == (distance, end - 1):
            best_match = (distance, end)
    return best_match


def find_best_match_start(
    pattern: Sequence[Hashable], text: Sequence[Hashable], end: int
) -> int:
    """Return the start offset of the match whose ``end`` came from `find_best_match_end`."""
    _, length = find_best_match_end(pattern[::-1], text[:end][::-1])
    return end - length
