"""Depth-limited suffix array construction using most-significant-digit (MSD) radix sort."""

import numpy as np

from lagline.llm.arrays import sliding_uint64, run_start_mask


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the sort order, as indices into
    `starts`, and a mask marking the start of each group of equal prefixes. A group with multiple
    members corresponds exactly to a repeated window of `depth` bytes.

    Each pass reads the next digit of every suffix and splits the groups whose members differ in it.
    A digit is as many bytes as fit in a 64-bit sort key alongside the group id.
    """
    words = sliding_uint64(data).view(">u8")
    digit_bytes = (64 - max(len(starts), 1).bit_length()) // 8
    order = np.arange(len(starts))
    starts = starts.copy()
    is_group_start = order == 0
    for offset in range(0, depth, digit_bytes):
        digit_bits = np.uint64(8 * min(digit_bytes, depth - offset))
        digits = words[offset:][starts] >> (np.uint64(64) - digit_bits)
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(order) + 1, bool)
        needs_split[group_ids[run_start_mask(digits) & ~is_group_start]] = True
        indices = np.flatnonzero(needs_split[group_ids])

        keys = group_ids[indices].astype(np.uint64) << digit_bits | digits[indices]
        key_order = np.argsort(keys)
        sorted_indices = indices[key_order]
        order[indices], starts[indices] = order[sorted_indices], starts[sorted_indices]
        is_group_start[indices] = run_start_mask(keys[key_order])
    return order, is_group_start
