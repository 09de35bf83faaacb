"""Rolling hashes over runs of consecutive lines, used to select which documents and line ranges to align."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

HASH_MODULUS = 2**63 - 25
HASH_BASE = 0x1E3779B97F4A7C15


def _minimal_spans(
    length: int, predicate: Callable[[int, int], bool]
) -> Iterator[tuple[int, int]]:
    start = 0
    for stop in range(1, length + 1):
        if start and not predicate(start, stop):
            yield start - 1, stop
        while start < stop and predicate(start, stop):
            yield start, stop
            start += 1


def hash_minimal_runs(
    hashes: Sequence[int], predicate: Callable[[int, int], bool]
) -> Iterator[tuple[int, int, int]]:
    """Yield (hash, start, stop) for the shortest runs satisfying `predicate` that start or end at each line.

    `predicate` must be monotonic: if it holds for part of a run, it holds for the whole run. Every qualifying run is
    then the union of the minimal runs it contains, so at most two hashes per line represent all of them.
    """
    prefixes = list(
        accumulate(
            hashes,
            lambda acc, line_hash: (acc * HASH_BASE + line_hash) % HASH_MODULUS,
            initial=0,
        )
    )
    for start, stop in _minimal_spans(len(hashes), predicate):
        yield (
            prefixes[stop]
            - prefixes[start] * pow(HASH_BASE, stop - start, HASH_MODULUS)
        ) % HASH_MODULUS, start, stop
