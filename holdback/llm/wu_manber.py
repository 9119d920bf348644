"""Wu-Manber search for multiple equal-length patterns over words encoded as positive integers.

The last few words in the search window form a block. A shift table gives the distance the window
can advance before that block could align with any pattern. On a zero shift, the suffix block hash
selects a bucket of patterns, the prefix block hash filters it, and the remaining candidates are
compared in full.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdback.llm.batches import hash_sequences

# Positions per lane. The text is split into lanes whose windows advance in one vectorized step.
_LANE_LENGTH = 256


class PatternTable(NamedTuple):
    patterns: np.ndarray
    shifts: np.ndarray
    bucket_keys: np.ndarray
    bucket_patterns: np.ndarray


def build_pattern_table(patterns: np.ndarray) -> PatternTable:
    """Build the shift table and hash buckets for a matrix with one pattern per row."""
    num_patterns, length = patterns.shape
    block_length = _block_length(length)
    shifts = np.full(
        64 * num_patterns + 1, min(length - block_length + 1, 255), np.uint8
    )
    for shift in reversed(range(shifts[0])):
        blocks = patterns[:, length - shift - block_length : length - shift]
        shifts[hash_sequences(blocks) % len(shifts)] = shift
    keys = _bucket_keys(patterns)
    order = np.argsort(keys)
    return PatternTable(patterns, shifts, keys[order], order)


def search(table: PatternTable, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of every match, including overlapping ones."""
    empty = np.empty(0, np.int64)
    if len(words) < table.patterns.shape[1]:
        return empty, empty
    windows = sliding_window_view(words, table.patterns.shape[1])
    starts = _find_zero_shift_positions(table.shifts, windows)
    keys = _bucket_keys(windows[starts])
    cursor = np.searchsorted(table.bucket_keys, keys, "left")
    bucket_end = np.searchsorted(table.bucket_keys, keys, "right")

    match_starts, match_patterns = [empty], [empty]
    while (is_active := cursor < bucket_end).any():
        starts = starts[is_active]
        cursor = cursor[is_active]
        bucket_end = bucket_end[is_active]
        candidates = table.bucket_patterns[cursor]
        is_match = (windows[starts] == table.patterns[candidates]).all(axis=1)
        match_starts.append(starts[is_match])
        match_patterns.append(candidates[is_match])
        cursor += 1
    return np.concatenate(match_starts), np.concatenate(match_patterns)


def _find_zero_shift_positions(shifts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    suffix_blocks = windows[:, -_block_length(windows.shape[1]) :]
    starts = np.arange(0, len(windows), _LANE_LENGTH)
    lane_ends = np.minimum(starts + _LANE_LENGTH, len(windows))
    positions = []
    while len(starts):
        shift = shifts[hash_sequences(suffix_blocks[starts]) % len(shifts)]
        positions.append(starts[shift == 0])
        starts = starts + np.maximum(shift, 1)
        in_lane = starts < lane_ends
        starts = starts[in_lane]
        lane_ends = lane_ends[in_lane]
    return np.concatenate(positions)


def _bucket_keys(windows: np.ndarray) -> np.ndarray:
    """Pack the suffix block hash into the high bits and the prefix block hash into the low bits."""
    block_length = _block_length(windows.shape[1])
    suffix = hash_sequences(windows[:, -block_length:])
    prefix = hash_sequences(windows[:, :block_length])
    return suffix << 32 | prefix >> 32


def _block_length(pattern_length: int) -> int:
    return min(3, (pattern_length + 1) // 2)
