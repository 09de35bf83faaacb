"""Per-shard suffix arrays and longest common prefix (LCP) arrays, and merging of sorted suffixes across shards.

Only the first `depth` bytes of a suffix matter for finding duplicates of that length, so comparisons stop there.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from perplake.llm.texts import read_uint64_windows, flag_run_starts

# Two group ids and a position pack into one 64-bit key, because sorting keys directly is much faster than argsort.
POSITION_BITS = 21
MAX_SHARD_BYTES = 2**POSITION_BITS - 1
SEED_BYTES = 5
LANE_POSITIONS = 64


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions sorted by their first `depth` bytes, breaking ties by position.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 1999). Suffixes that share an h-byte
    prefix form a group. Each pass sorts the members of each group by the group of the suffix h bytes ahead, which
    doubles h. Singleton groups are already sorted and are skipped in later passes.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    prefix_len = min(SEED_BYTES, depth)
    unsorted = np.arange(size)
    prefixes = read_uint64_windows(text)[:size].byteswap() >> np.uint64(
        64 - 8 * prefix_len
    )
    keys = prefixes.view(np.int64) << POSITION_BITS | unsorted
    suffixes = np.empty(size, np.int64)
    group_by_position = np.zeros(size + depth, np.int32)
    while True:
        keys.sort()
        positions = keys & MAX_SHARD_BYTES
        suffixes[unsorted] = positions
        if prefix_len == depth or not len(keys):
            return suffixes
        is_group_start = flag_run_starts(keys >> POSITION_BITS)
        group_ids = np.maximum.accumulate((unsorted + 1) * is_group_start)
        group_by_position[positions] = group_ids
        is_tied = ~is_group_start
        is_tied[:-1] |= ~is_group_start[1:]
        unsorted = unsorted[is_tied]
        positions = positions[is_tied]
        step = min(prefix_len, depth - prefix_len)
        keys = (
            group_ids[is_tied] << POSITION_BITS | group_by_position[positions + step]
        ) << POSITION_BITS | positions
        prefix_len += step


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at `depth`.

    Follows Kasai et al. (CPM 2001): in text order, the LCP drops by at most one between consecutive positions, so each
    comparison resumes from there. To vectorize this, the text is split into lanes that advance in lockstep.
    """
    size = len(text)
    ranks = np.full(size + 1, -1)
    ranks[suffixes] = np.arange(size)
    uint64_windows = read_uint64_windows(text, depth)
    windows = sliding_window_view(np.pad(text, (0, depth)), depth)
    lcp = np.zeros(size, np.int32)

    lane_starts = np.arange(0, size, LANE_POSITIONS)
    match_len = np.zeros(len(lane_starts), np.int64)
    for offset in range(min(LANE_POSITIONS, size)):
        current = (
            lane_starts[: len(lane_starts) - (lane_starts[-1] + offset >= size)]
            + offset
        )
        previous = suffixes[ranks[current] - 1]
        match_len = match_len[: len(current)]
        diff_bits = (
            uint64_windows[current + match_len] ^ uint64_windows[previous + match_len]
        )
        match_len = match_len + (
            np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        )
        long_matches = np.flatnonzero((diff_bits == 0) & (match_len < depth))
        mismatches = windows[current[long_matches]] != windows[previous[long_matches]]
        match_len[long_matches] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
        match_len = np.minimum(
            np.minimum(match_len, depth), size - np.maximum(current, previous)
        )
        lcp[ranks[current]] = match_len
        # Suffixes tied on `depth` bytes may swap order at the next position, in which case the match length resets.
        match_len = np.maximum(match_len - 1, 0) * (
            ranks[previous + 1] < ranks[current + 1]
        )
    lcp[:1] = 0
    return lcp


def _build_sort_keys(
    windows: np.ndarray, labels: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Build byte-string keys for the windows at `positions` that sort by label, then by content."""
    prefixes = labels.astype(">u4").view(np.uint8).reshape(-1, 4)
    return (
        np.concatenate([prefixes, windows[positions]], axis=1)
        .view(f"S{4 + windows.shape[1]}")
        .ravel()
    )


def find_duplicates_across_runs(
    text: np.ndarray,
    positions: np.ndarray,
    run_ids: np.ndarray,
    is_group_start: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Merge each group's sorted runs and return the suffixes whose first `depth` bytes also occur in an earlier run.

    `positions` concatenates the runs, each in suffix order and free of duplicates. `run_ids` gives each position's
    zero-based run, and `is_group_start` flags the first run of each group. Adjacent runs are merged pairwise until one
    remains, locating each suffix of the later run in the earlier one by binary search. The search is vectorized
    across all pairs.
    """
    windows = sliding_window_view(text, depth)
    group_ids = (np.cumsum(is_group_start) - 1)[run_ids]
    first_runs = np.flatnonzero(is_group_start)
    ranks = run_ids - first_runs[group_ids]
    last_ranks = np.diff(first_runs, append=len(is_group_start)) - 1
    duplicates = [positions[:0]]
    merged = np.arange(len(positions))
    while len(merged := merged[last_ranks[group_ids[merged]] > 0]):
        positions, group_ids, ranks = (
            positions[merged],
            group_ids[merged],
            ranks[merged],
        )
        pair_ids = np.cumsum(flag_run_starts(group_ids, ranks >> 1))
        left, right = np.flatnonzero(ranks & 1 == 0), np.flatnonzero(ranks & 1)
        left_keys, right_keys = (
            _build_sort_keys(windows, pair_ids[side], positions[side])
            for side in (left, right)
        )
        insertion_points = np.searchsorted(left_keys, right_keys)
        is_duplicate = left_keys.take(insertion_points, mode="clip") == right_keys
        duplicates.append(positions[right[is_duplicate]])
        merged = np.insert(left, insertion_points[~is_duplicate], right[~is_duplicate])
        ranks, last_ranks = ranks >> 1, last_ranks >> 1
    return np.concatenate(duplicates)
