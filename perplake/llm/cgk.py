"""Locality-sensitive hashing (LSH) for edit distance between word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) is a random walk over a sequence: each step emits the
current word, then advances or stays according to a random bit derived from the step and the word. Two walks misaligned
by an edit tend to realign and then stay aligned, which maps a small edit distance to a small Hamming distance.
Sampling a few coordinates of the embedding gives an LSH key on which similar sequences often collide.

Words are non-zero 64-bit hashes; 0 is the padding after the end of a sequence.
"""

from functools import cache, lru_cache

import numpy as np

from perplake.llm.texts import mix64

SAMPLED_COORDINATES = 4
STEPS_PER_WORD = 2
NUM_TRIALS = 500
MAX_CELLS_PER_BATCH = 2**15
SIZE_CACHE_CAPACITY = 128


@lru_cache(maxsize=SIZE_CACHE_CAPACITY)
def _random_walk_tables(size: int, repetitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the random-bit hash multipliers and the sampled-coordinate mask, both indexed by step and repetition."""
    num_steps = STEPS_PER_WORD * size
    # Generate one repetition at a time, so that adding repetitions leaves the earlier ones unchanged.
    multipliers = (
        np.random.default_rng([size, 0]).integers(
            2**64, size=(repetitions, num_steps), dtype=np.uint64
        )
        | 1
    )
    sample_mask = (
        np.random.default_rng([size, 1])
        .random((repetitions, num_steps))
        .argsort(axis=1)
        < SAMPLED_COORDINATES
    )
    return multipliers.T.copy(), sample_mask.T.copy()


class WalkHasher:
    """Computes LSH keys for sequences of `size` words, with an independent walk and coordinate sample per repetition."""

    def __init__(self, size: int, repetitions: int):
        self._size, self._repetitions = size, repetitions
        self._coins, self._sampled = _random_walk_tables(size, repetitions)

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return a matrix of LSH keys with one row per row of `sequences` and one column per repetition."""
        batches = np.array_split(
            sequences, len(sequences) * self._repetitions // MAX_CELLS_PER_BATCH + 1
        )
        return mix64(
            np.concatenate([self._sampled_sums(batch).T for batch in batches])
            + self._coins[0]
        )

    def _sampled_sums(self, sequences: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the words emitted at the sampled steps, for each repetition and sequence."""
        words = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(0, len(words), self._size + 1), (self._repetitions, 1)
        )
        sums = np.zeros(positions.shape, np.uint64)
        advance = np.zeros(positions.shape, np.uint32)
        # Derive the random bits from the upper 32 bits of words and multipliers, so the multiplication can use SIMD.
        words_hi, multipliers_hi = (
            (values >> 32).astype(np.uint32)
            for values in (words, self._coins[..., None])
        )
        for multipliers, weights, sample_mask in zip(
            multipliers_hi | 1,
            mix64(self._coins[..., None]) | 1,
            self._sampled,
            strict=True,
        ):
            sampled_idx = sample_mask.nonzero()
            sums[sampled_idx] += words[positions[sampled_idx]] * weights[sampled_idx]
            words_hi.take(positions, out=advance, mode="clip")
            advance *= multipliers
            advance >>= 31
            positions += advance
        return sums


def _apply_random_edits(
    words: np.ndarray, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a randomly edited copy of `words`, truncated or padded with random words to the original length."""
    edited = words.tolist()
    random_words = rng.integers(1, 2**64, 2 * edits, np.uint64).tolist()
    for _ in range(edits):
        position = rng.integers(len(edited))
        num_deleted, num_inserted = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        edited[position : position + num_deleted] = [random_words.pop()][:num_inserted]
    return (edited + random_words)[: len(words)]


@cache
def repetitions_for(size: int, edits: int, recall: float) -> int:
    """Estimate by simulation the fewest repetitions that reach the target `recall` on copies with `edits` edits."""
    rng = np.random.default_rng([size, edits])
    originals = rng.integers(1, 2**64, (NUM_TRIALS, size), np.uint64)
    edited = np.array(
        [_apply_random_edits(words, edits, rng) for words in originals], np.uint64
    )
    min_repetitions = np.full(NUM_TRIALS, np.inf)
    repetitions = 16
    while np.isfinite(min_repetitions).mean() < recall:
        hasher = WalkHasher(size, repetitions)
        unmatched = np.isinf(min_repetitions)
        collisions = hasher.keys(originals[unmatched]) == hasher.keys(edited[unmatched])
        min_repetitions[unmatched] = np.where(
            collisions.any(axis=1), collisions.argmax(axis=1) + 1, np.inf
        )
        repetitions *= 4
    return int(np.sort(min_repetitions)[int(np.ceil(recall * NUM_TRIALS)) - 1])


def find_best_match(
    patterns: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact minimum edit distance from a pattern to any span of `words`, and the end of the first such span.

    Each argument is either a single sequence or a matrix with one sequence per row.
    """
    insertion_costs = np.arange(words.shape[-1] + 1, dtype=np.int32)
    distances = np.zeros((*patterns.shape[:-1], len(insertion_costs)), np.int32)
    for word in patterns.T:
        without_insertions = distances + 1
        substitution_costs = distances[..., :-1] + (words != word[..., None])
        np.minimum(
            without_insertions[..., 1:],
            substitution_costs,
            out=without_insertions[..., 1:],
        )
        distances = (
            np.minimum.accumulate(without_insertions - insertion_costs, axis=-1)
            + insertion_costs
        )
    return distances.min(axis=-1), distances.argmin(axis=-1)
