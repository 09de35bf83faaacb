"""Select anchor hashes for text windows, so that identical windows get the same anchor regardless of position.

A window's anchor is its k-gram with the lowest hash (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003).
Adjacent windows usually select the same k-gram, so there are far fewer anchors than windows.
"""

from typing import NamedTuple

import numpy as np

from perplake.llm.texts import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Texts,
    read_uint64_windows,
    mix64,
    concat_ranges,
    run_starts_to_offsets,
    flag_run_starts,
)

# Sized so that a hash and a position within the chunk pack into 32 bits, and the chunk's arrays fit in the CPU cache.
CHUNK_WINDOWS = 2**15
MAX_WINDOW = 2**15 - 1
NO_WINDOW = np.uint32(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor occurrence: start offsets, window counts and anchor hashes."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash every substring of `gram_size` bytes. `gram_size` must be a power of two."""
    width = min(gram_size, 8)
    hashes = mix64(
        read_uint64_windows(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[width]
    )
    while width < gram_size:
        hashes = hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(width)) + hashes[width:]
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_anchor_runs(texts: Texts, window_size: int) -> AnchorRuns:
    """Group all windows that lie within a single text into runs by anchor. Identical windows never share a run."""
    gram_size = 1 << (max(window_size // 3, 1).bit_length() - 1)
    chunk_runs = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    positions = np.arange(CHUNK_WINDOWS + window_size, dtype=np.uint32)
    for chunk_start in range(0, len(texts.data) - window_size + 1, CHUNK_WINDOWS):
        chunk = texts.data[chunk_start : chunk_start + CHUNK_WINDOWS + window_size - 1]
        hashes = _gram_hashes(chunk, gram_size)
        packed_keys = (hashes >> np.uint64(48)).astype(np.uint32) << 16 | positions[
            : len(hashes)
        ]
        min_keys = _sliding_minimum(packed_keys, window_size - gram_size + 1)
        text_ends = (
            texts.bounds[
                slice(
                    *np.searchsorted(
                        texts.bounds, [chunk_start + 1, chunk_start + len(chunk)]
                    )
                )
            ]
            - chunk_start
        )
        cross_boundary = concat_ranges(
            text_ends - window_size + 1, np.full(len(text_ends), window_size - 1)
        )
        min_keys[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(min_keys))]
        ] = NO_WINDOW
        run_offsets = run_starts_to_offsets(flag_run_starts(min_keys))
        is_valid = min_keys[run_offsets[:-1]] != NO_WINDOW
        starts = run_offsets[:-1][is_valid]
        chunk_runs.append(
            (
                chunk_start + starts,
                np.diff(run_offsets)[is_valid],
                mix64(hashes[min_keys[starts] & 0xFFFF]),
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs, strict=True)))


def window_hashes(data: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    uint64_windows = read_uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, window_size, 8):
        hashes = mix64(
            hashes
            + (
                uint64_windows[starts + offset]
                & LOW_BYTE_MASKS[min(window_size - offset, 8)]
            )
        )
    return mix64(hashes)
