"""Approximate matching using the bit-parallel edit distance algorithm of Myers (1999), for patterns of any length."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def find_closest_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_distance: int
) -> tuple[int, int, int] | None:
    """Return ``(distance, start, end)`` for the first best match in ``text``, or None if it exceeds ``max_distance``."""
    distance, end = _find_best_match_end(pattern, text)
    if distance > max_distance:
        return None
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return ``(distance, end)`` for the first best match.

    Each column of the edit distance matrix is encoded as two bit vectors marking its positive and
    negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        if distance < best_match[0]:
            best_match = distance, end
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
    return best_match
