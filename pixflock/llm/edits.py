"""Levenshtein distance and edit similarity threshold checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from pixflock.llm import arrays

_ANCHOR, _LOOK_AHEAD = 8, 96
# Above this edit limit the prefilter is ineffective: most of a block's characters match in any text.
_MAX_BAND_WIDTH = 256
_PAIRS_AT_ONCE, _PAIRS_WORTH_SIFTING = 2048, 32


def max_allowed_edits(length: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the maximum edit distance that meets ``percent`` similarity, given the longer string's ``length``."""
    return (100 - percent) * length // 100


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the bounds of each text."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), "<u4"
    ), arrays.counts_to_bounds(list(map(len, texts)))


def are_similar(ones: list[str], others: list[str], percent: int) -> np.ndarray:
    """Return a mask of the text pairs with at least ``percent`` edit similarity. Cheap bounds resolve most pairs."""
    limits = [
        max_allowed_edits(max(len(one), len(other)), percent)
        for one, other in zip(ones, others)
    ]
    is_similar = np.array(list(map(_anchored_upper_bound, ones, others))) <= limits
    unresolved = np.flatnonzero(~is_similar)
    if len(unresolved) >= _PAIRS_WORTH_SIFTING:
        texts = [side[i] for side in (ones, others) for i in unresolved]
        unresolved = unresolved[
            may_be_similar(texts, np.arange(len(texts)).reshape(2, -1), percent)
        ]
    is_similar[unresolved] = [
        _is_within_banded_distance(ones[i], others[i], limits[i]) for i in unresolved
    ]
    return is_similar


def may_be_similar(texts: Sequence[str], pairs: np.ndarray, percent: int) -> np.ndarray:
    """Prefilter ``pairs`` (2 x n text indices), returning False only for those provably below ``percent`` similarity.

    The longer text is split into 64-character blocks. Each character of a block costs an edit unless it is in a
    longest common subsequence (Hyyrö 2004) with the part of the other text reachable within the edit limit.
    """
    chars, bounds = to_code_points(texts)
    chars = (chars % 61).astype(np.uint8)
    lengths = np.diff(bounds)
    block_bounds = arrays.counts_to_bounds(-(-lengths // 64))
    pos = arrays.ranges(np.zeros_like(lengths), lengths)
    masks = np.zeros(61 * block_bounds[-1], np.uint64)
    np.add.at(
        masks,
        61 * (block_bounds[:-1].repeat(lengths) + (pos >> 6)) + chars,
        (1 << (pos & 63)).view(np.uint64),
    )

    longer, shorter = np.where(
        lengths[pairs[0]] < lengths[pairs[1]], pairs[::-1], pairs
    )
    limit = max_allowed_edits(lengths[longer], percent)
    length_diff = lengths[longer] - lengths[shorter]
    is_candidate = length_diff <= limit
    unresolved = np.flatnonzero(is_candidate & (limit <= _MAX_BAND_WIDTH))
    for offset in range(0, len(unresolved), _PAIRS_AT_ONCE):
        batch = unresolved[offset : offset + _PAIRS_AT_ONCE]
        block_counts = -(-lengths[longer[batch]] // 64)
        pair = batch.repeat(block_counts)
        start = 64 * arrays.ranges(np.zeros_like(block_counts), block_counts)
        low = (start - (limit[pair] + length_diff[pair]) // 2).clip(0)
        high = np.minimum(
            start + 64 + (limit[pair] - length_diff[pair]) // 2, lengths[shorter[pair]]
        )
        blocks = 61 * (block_bounds[longer[pair]] + start // 64)
        lcs_lengths = _block_lcs_lengths(
            masks, blocks, chars, bounds[shorter[pair]] + low, high - low
        )
        min_edits = np.minimum(64, lengths[longer[pair]] - start) - lcs_lengths
        is_candidate[batch] = (
            arrays.sums(min_edits, arrays.counts_to_bounds(block_counts))
            <= limit[batch]
        )
    return is_candidate


def is_within_edit_distance(one: str, other: str, limit: int) -> bool:
    """Check whether the Levenshtein distance is at most ``limit``. Cheap bounds resolve most cases."""
    if abs(len(one) - len(other)) > limit:
        return False
    return _anchored_upper_bound(one, other) <= limit or _is_within_banded_distance(
        one, other, limit
    )


def edit_distance(one: str, other: str) -> int:
    """Compute the Levenshtein distance with a bit-parallel algorithm, one DP column at a time (Myers 1999)."""
    char_masks = defaultdict(int)
    for i, char in enumerate(one):
        char_masks[char] |= 1 << i
    v_pos = full_mask = (1 << len(one)) - 1
    v_neg = 0
    for char in other:
        matches = char_masks[char] | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(other) + v_pos.bit_count() - v_neg.bit_count()


def _is_within_banded_distance(one: str, other: str, limit: int) -> bool:
    """Check whether :func:`edit_distance` is at most ``limit``, computing only the reachable band of rows.

    Values on the final cell's diagonal never decrease, so exit as soon as they determine the result.
    """
    other, one = sorted((one, other), key=len)
    chars, _ = to_code_points([one])
    v_pos = v_neg = low = high = processed = top_score = 0
    edits = length_diff = len(one) - len(other)
    margin = (limit - length_diff) // 2 + 1
    while edits <= limit < edits + len(other) - processed:
        chunk = other[processed : processed + max(128, limit // 4)]
        # Slide the band down to the rows this chunk needs; ``top_score`` is the value of the cell above the band.
        dropped = max(0, processed - margin) - low
        added = min(len(one), processed + len(chunk) + length_diff + margin) - high
        top_score += _sum_vertical_deltas(v_pos, v_neg, dropped) + len(chunk)
        v_pos = (v_pos | (1 << added) - 1 << high - low) >> dropped
        v_neg = v_neg >> dropped
        low = low + dropped
        high = high + added
        processed = processed + len(chunk)

        alphabet, full_mask = "".join(set(chunk)), (1 << high - low) - 1
        packed_masks = np.packbits(
            to_code_points([alphabet])[0][:, None] == chars[low:high],
            axis=1,
            bitorder="little",
        )
        char_masks = {
            char: int.from_bytes(bits, "little")
            for char, bits in zip(alphabet, packed_masks)
        }
        for char in chunk:
            matches = char_masks[char] | v_neg
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
            h_pos = (v_neg | (diag_zero | v_pos) ^ full_mask) << 1 | 1
            v_pos = (v_pos & diag_zero) << 1 | (diag_zero | h_pos) ^ full_mask
            v_neg = h_pos & diag_zero
        v_pos = v_pos & full_mask
        v_neg = v_neg & full_mask
        edits = top_score + _sum_vertical_deltas(
            v_pos, v_neg, processed + length_diff - low
        )
    return edits <= limit


def _sum_vertical_deltas(v_pos: int, v_neg: int, num_rows: int) -> int:
    """Return the net change over the first ``num_rows`` rows of a DP column."""
    mask = (1 << num_rows) - 1
    return (v_pos & mask).bit_count() - (v_neg & mask).bit_count()


def _anchored_upper_bound(one: str, other: str) -> int:
    """Upper-bound the edit distance by matching short anchors in order and replacing the gaps between them."""
    edits = anchor_end = other_anchor_end = 0
    for start in range(0, len(one) - _ANCHOR + 1, _ANCHOR):
        match_start = other.find(
            one[start : start + _ANCHOR],
            other_anchor_end,
            other_anchor_end + start - anchor_end + _LOOK_AHEAD,
        )
        if match_start >= 0:
            if start > anchor_end or match_start > other_anchor_end:
                edits += _affix_upper_bound(
                    one[anchor_end:start], other[other_anchor_end:match_start]
                )
            anchor_end = start + _ANCHOR
            other_anchor_end = match_start + _ANCHOR
    return edits + _affix_upper_bound(one[anchor_end:], other[other_anchor_end:])


def _affix_upper_bound(one: str, other: str) -> int:
    """Count the edits needed to replace everything between the strings' common prefix and suffix."""
    prefix_len = 0
    suffix_len = 0
    min_len = min(len(one), len(other))
    while prefix_len < min_len and one[prefix_len] == other[prefix_len]:
        prefix_len += 1
    while prefix_len + suffix_len < min_len and one[~suffix_len] == other[~suffix_len]:
        suffix_len += 1
    return max(len(one), len(other)) - prefix_len - suffix_len


def _block_lcs_lengths(
    masks: np.ndarray,
    blocks: np.ndarray,
    chars: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the longest common subsequence length of each block and its window ``chars[start:start + count]``."""
    order = counts.argsort()
    blocks = blocks[order]
    starts = starts[order]
    counts = counts[order]
    unmatched = ~np.zeros(len(order), np.uint64)
    lcs_lengths = np.empty(len(order), np.int64)
    for step, first_active in enumerate(
        counts.searchsorted(np.arange(counts.max(initial=0)), "right").tolist()
    ):
        bits = unmatched[first_active:]
        matches = bits & masks.take(
            blocks[first_active:] + chars[step:].take(starts[first_active:])
        )
        np.bitwise_or(bits + matches, bits - matches, out=bits)
    lcs_lengths[order] = np.bitwise_count(~unmatched)
    return lcs_lengths
