"""Approximate substring matching with the bit-parallel edit distance algorithm (Myers, 1999)."""

from collections import defaultdict


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance to any substring and the first end offset that attains it.

    Each column of the distance matrix is encoded as two bit vectors, marking its positive and
    negative vertical deltas.
    """
    symbol_masks: dict[str, int] = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks[symbol]
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            if distance < best[0]:
                best = distance, end
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return best


def best_match(pattern: str, text: str, max_edits: int) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the first best match, or None if it exceeds ``max_edits``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    edits, end = _find_best_match_end(pattern, text)
    if edits > max_edits:
        return None
    _, match_length = _find_best_match_end(
        pattern[::-1], text[:end][::-1][: len(pattern) + edits]
    )
    return edits, end - match_length, end
