"""Find all word pairs at edit distance one, using pivotal prefix filtering (Deng, Li and Feng, SIGMOD 2014).

Bigrams are ordered by ascending frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are the two
disjoint prefix grams with the lowest total frequency. A single edit preserves either the first pivot and everything
before it, or the second pivot and everything after it. In a matching pair, the word whose prefix ends earlier in the
order has its preserved pivot in the other word's prefix. Pivots are therefore indexed against prefixes: the first by
its offset from the start of the word, and the second by its offset from the end.

An *entry* indexes a word by one such gram, together with the `head` or `tail` characters that the edit must preserve,
and a *bucket* is the set of entries with the same key. Oversized buckets are never truncated. They are split by word
length, then recursively by which half of the remaining characters contains the edit, so no pairs are lost.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from perplake.llm.corpus import Batches, WorkingTable, map_batches
from perplake.llm.texts import (
    decode_code_points,
    mix64,
    offsets_to_segment_ids,
    slice_by_size,
    concat_ranges,
    run_starts_to_offsets,
    flag_run_starts,
)
from perplake.operators.joins import union_by_name, adaptive_lookup_join

GRAM_LENGTH = 2
NUM_PIVOTS = 2
PREFIX_GRAMS = 3
MIN_WORD_LENGTH = PREFIX_GRAMS + GRAM_LENGTH - 1
# Bigrams are counted in a fixed-size hash table. Latin-1 bigrams never collide with each other; other bigrams may.
GRAM_HASH_BUCKETS = 2**16
MAX_BUCKET_ENTRIES = 100_000
# Skew is detected on a sample of the words, sized so that a bucket at the limit has about this many sampled entries.
SAMPLED_ENTRIES = 500
MIN_ENTRIES_PER_BATCH = 50_000
MAX_CHARS_PER_BATCH = 2**21
POSITION_BITS = 32
UNBOUNDED_POSITION = 2**31 - 1

WORD_COLUMNS = ["word", "n", "prefix_end"]
ENTRIES_SCHEMA = "word string, n long, prefix_end long, key long, size long, head long, tail long, reach long"
PAIRS_SCHEMA = "word string, n long, other string, other_n long"


class PackedWords:
    """Words stored as one contiguous array of code points."""

    def __init__(self, words: pa.Array):
        self.letters, offsets = decode_code_points(words)
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.lengths = np.diff(offsets)
        self.owners = offsets_to_segment_ids(offsets)
        self.positions = np.arange(len(self.letters)) - self.starts[self.owners]
        self._from_start = self._running_hash(self.positions)
        self._from_end = self._running_hash(self.lengths[self.owners] - self.positions)

    def _running_hash(self, positions: np.ndarray) -> np.ndarray:
        char_hashes = mix64(
            mix64((positions << POSITION_BITS | self.letters).view(np.uint64))
        )
        return np.concatenate([np.zeros(1, np.uint64), char_hashes.cumsum()])

    def grams(self) -> np.ndarray:
        """Return the hashed ID of the bigram starting at each character, or `GRAM_HASH_BUCKETS` for a word's last one."""
        gram_ids = np.append(
            (self.letters[:-1].astype(np.int64) * 256 + self.letters[1:])
            % GRAM_HASH_BUCKETS,
            0,
        )
        gram_ids[self.ends - 1] = GRAM_HASH_BUCKETS
        return gram_ids

    def hash_ends(
        self, words: np.ndarray, head: np.ndarray, tail: np.ndarray
    ) -> np.ndarray:
        """Hash the first `head` and last `tail` characters of each word indexed by `words`."""
        starts = self.starts[words]
        ends = self.ends[words]
        head_hash = self._from_start[starts + head] - self._from_start[starts]
        return mix64(head_hash) + self._from_end[ends] - self._from_end[ends - tail]

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of word indices, return whether the words are exactly one edit apart and where they first differ."""
        min_len = np.minimum(self.lengths[left], self.lengths[right])
        max_len = np.maximum(self.lengths[left], self.lengths[right])
        steps = concat_ranges(0 * min_len, min_len)
        limits = np.repeat(min_len, min_len)
        pair_starts = min_len.cumsum() - min_len

        def match_length(origins: np.ndarray, direction: int) -> np.ndarray:
            left_chars, right_chars = (
                self.letters[np.repeat(origins[side], min_len) + direction * steps]
                for side in (left, right)
            )
            return np.minimum.reduceat(
                np.where(left_chars == right_chars, limits, steps), pair_starts
            )

        edit_pos = match_length(self.starts, 1)
        is_one_edit = (
            (edit_pos + match_length(self.ends - 1, -1) >= max_len - 1)
            & (edit_pos < max_len)
            & (max_len - min_len <= 1)
        )
        return is_one_edit, edit_pos

    def precedes(
        self, left: np.ndarray, right: np.ndarray, edit_pos: np.ndarray
    ) -> np.ndarray:
        """Return whether each left word sorts first, by length and then by the first differing character, at `edit_pos`."""
        left_chars, right_chars = (
            self.letters.take(self.starts[side] + edit_pos, mode="clip")
            for side in (left, right)
        )
        length_diff = self.lengths[right] - self.lengths[left]
        return np.where(length_diff == 0, left_chars < right_chars, length_diff > 0)


class Entries(NamedTuple):
    """Columnar index entries, each with a word index, a bucket `key` and the range of edit positions it covers.

    `size` is the length of the longer word in the pair, or 0 if not yet fixed. The edit lies between the first `head`
    and last `tail` characters. A pivot entry covers edits before position `reach`, which is 0 for other prefix grams.
    """

    word: np.ndarray
    key: np.ndarray
    size: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Entries":
        return cls(
            np.arange(len(batch)), *(batch[name].to_numpy() for name in cls._fields[1:])
        )

    @classmethod
    def filed(cls, packed: PackedWords, *parts: "Entries") -> "Entries":
        """Concatenate `parts` and rehash each key to include the size and the preserved head and tail characters."""
        entries = cls(*map(np.concatenate, zip(*parts, strict=True)))
        base_hash = mix64(
            mix64(entries.key.view(np.uint64)) + entries.size.view(np.uint64)
        )
        key = mix64(
            base_hash + packed.hash_ends(entries.word, entries.head, entries.tail)
        )
        return entries._replace(key=key.view(np.int64))

    def select(self, indexer: np.ndarray) -> "Entries":
        return Entries(*(column[indexer] for column in self))

    def to_batch(self, words: pa.RecordBatch) -> pa.RecordBatch:
        columns = words.select(WORD_COLUMNS).take(self.word).columns
        return pa.record_batch(
            [*columns, *self[1:]], names=[*WORD_COLUMNS, *self._fields[1:]]
        )

    def split(self, packed: PackedWords) -> "Entries":
        """Split each entry in two: by `size` if it is not yet fixed, otherwise by which half contains the edit."""
        unsized = self.select(self.size == 0)
        sized = self.select(self.size > 0)
        lengths = packed.lengths[unsized.word]
        midpoint = (sized.head + sized.size - sized.tail) // 2
        refined = Entries.filed(
            packed,
            unsized._replace(size=lengths),
            unsized._replace(size=lengths + 1),
            sized._replace(tail=sized.size - midpoint),
            sized._replace(head=midpoint),
        )
        return refined.select(refined.head + refined.tail < refined.size)


def choose_pivots(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, return the column indices of the `NUM_PIVOTS` disjoint grams of least total weight, by position.

    Uses dynamic programming: the best selection ending at a gram is that gram plus the best selection of one fewer
    grams that ends before it.
    """
    is_before = positions[:, None, :] + GRAM_LENGTH <= positions[:, :, None]
    min_weights = weights.astype(float)
    backpointers = []
    for _ in range(NUM_PIVOTS - 1):
        options = np.where(is_before, min_weights[:, None, :], np.inf)
        backpointers.append(options.argmin(axis=2))
        min_weights = weights + options.min(axis=2)
    selected = [min_weights.argmin(axis=1)]
    for previous in reversed(backpointers):
        selected.append(previous[np.arange(len(positions)), selected[-1]])
    return np.column_stack(selected[::-1])


def _prefix_offsets(packed: PackedWords, ranks: np.ndarray) -> np.ndarray:
    """Return the offsets into `packed.letters` of each word's `PREFIX_GRAMS` rarest grams, rarest first."""
    sort_keys = ranks << POSITION_BITS | packed.positions
    offsets = []
    for _ in range(PREFIX_GRAMS):
        offsets.append(
            packed.starts
            + np.minimum.reduceat(sort_keys, packed.starts) % 2**POSITION_BITS
        )
        sort_keys[offsets[-1]] = np.iinfo(np.int64).max
    return np.column_stack(offsets)


def _build_index_entries(counts: np.ndarray, batches: Batches) -> Batches:
    """Yield two entries per prefix gram: one from the word's start through the gram, one from the gram to the word's end."""
    gram_ranks = np.append(counts.argsort(kind="stable").argsort(), GRAM_HASH_BUCKETS)
    for batch in filter(len, batches):
        packed = PackedWords(batch["word"])
        gram_ids, word_indices, zeros = (
            packed.grams(),
            np.arange(len(batch)),
            np.zeros(len(batch), np.int64),
        )
        offsets = _prefix_offsets(packed, gram_ranks[gram_ids])
        prefix = gram_ids[offsets]
        first_pivot, second_pivot = np.take_along_axis(
            prefix, choose_pivots(offsets, counts[prefix]), axis=1
        ).T

        # Index a repeated gram at its first and last occurrences, which are the same in any word with that head or tail.
        matches = [gram_ids == gram[packed.owners] for gram in (*prefix.T, first_pivot)]
        positions, starts = packed.positions, packed.starts
        first_pos = [
            np.minimum.reduceat(np.where(mask, positions, UNBOUNDED_POSITION), starts)
            for mask in matches
        ]
        for column, gram in enumerate(prefix.T):
            tail = packed.lengths - np.maximum.reduceat(
                positions * matches[column], starts
            )
            sides = (
                Entries(
                    word_indices,
                    zeros,
                    zeros,
                    first_pos[column] + GRAM_LENGTH,
                    zeros,
                    (gram == first_pivot) * UNBOUNDED_POSITION,
                ),
                Entries(
                    word_indices,
                    zeros,
                    zeros,
                    zeros,
                    tail,
                    (gram == second_pivot) * (first_pos[-1] + GRAM_LENGTH),
                ),
            )
            is_new = (prefix[:, :column] != gram[:, None]).all(axis=1)
            entries = Entries.filed(packed, *(side.select(is_new) for side in sides))
            yield entries.to_batch(
                batch.append_column("prefix_end", pa.array(gram_ranks[prefix[:, -1]]))
            )


def _split_entries(batches: Batches) -> Batches:
    return (
        Entries.of(batch).split(PackedWords(batch["word"])).to_batch(batch)
        for batch in filter(len, batches)
    )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch key-sorted entries on bucket boundaries. All but the last batch have at least `MIN_ENTRIES_PER_BATCH` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_bucket_start = np.searchsorted(
            batch["key"].to_numpy(), batch["key"][-1].as_py()
        )
        if (
            last_bucket_start
            and sum(map(len, buffered)) + last_bucket_start >= MIN_ENTRIES_PER_BATCH
        ):
            yield pa.concat_batches([*buffered, batch[:last_bucket_start]])
            buffered, batch = [], batch[last_bucket_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _generate_candidates(
    entries: Entries, packed: PackedWords
) -> Iterator[tuple[Entries, np.ndarray]]:
    """Pair each pivot entry with every word in its bucket, first splitting buckets that yield more pairs than entries."""
    while len(entries.key):
        entries = entries.select(entries.key.argsort())
        offsets = run_starts_to_offsets(flag_run_starts(entries.key))
        is_pivot = entries.reach > entries.head
        bucket_ids = offsets_to_segment_ids(offsets)
        bucket_sizes = np.diff(offsets)[bucket_ids]
        pivot_counts = np.add.reduceat(is_pivot, offsets[:-1], dtype=np.int64)[
            bucket_ids
        ]
        # If only one character is unconstrained, all words in the bucket are within one edit of each other.
        is_final = (pivot_counts == 1) | (
            entries.head + entries.tail + 1 == entries.size
        )
        probes = np.flatnonzero(is_pivot & is_final & (bucket_sizes > 1))
        for chunk in slice_by_size(
            bucket_sizes[probes] * packed.lengths[entries.word[probes]],
            MAX_CHARS_PER_BATCH,
        ):
            rows = probes[chunk]
            yield entries.select(np.repeat(rows, bucket_sizes[rows])), entries.word[
                concat_ranges(offsets[bucket_ids[rows]], bucket_sizes[rows])
            ]
        entries = entries.select((pivot_counts > 0) & ~is_final).split(packed)


def _find_verified_pairs(batches: Batches) -> Batches:
    for batch in _rebatch_by_bucket(batches):
        packed = PackedWords(batch["word"])
        prefix_ends = batch["prefix_end"].to_numpy()
        for pivots, others in _generate_candidates(Entries.of(batch), packed):
            word_length = packed.lengths[pivots.word]
            other_length = packed.lengths[others]
            size = np.maximum(word_length, other_length)
            rank_diff = prefix_ends[others] - prefix_ends[pivots.word]
            lengths_compatible = (abs(word_length - other_length) <= 1) & (
                (pivots.size == 0) | (pivots.size == size)
            )
            if not len(
                candidates := np.flatnonzero(
                    lengths_compatible & (rank_diff >= 0) & (pivots.word != others)
                )
            ):
                continue
            pivots, others = pivots.select(candidates), others[candidates]
            is_one_edit, edit_pos = packed.compare(pivots.word, others)
            # A pair can appear in several buckets. To deduplicate, emit it only from the entry covering its edit position.
            is_ordered = (rank_diff[candidates] > 0) | packed.precedes(
                pivots.word, others, edit_pos
            )
            is_canonical = (
                is_ordered
                & (pivots.head <= edit_pos)
                & (edit_pos < np.minimum(size[candidates] - pivots.tail, pivots.reach))
            )
            sides = (
                batch.select(["word", "n"]).take(side[is_one_edit & is_canonical])
                for side in (pivots.word, others)
            )
            columns = [column for side in sides for column in side.columns]
            yield pa.record_batch(columns, names=["word", "n", "other", "other_n"])


def _count_grams(words: DataFrame) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(GRAM_HASH_BUCKETS, np.int64)
        for batch in filter(len, batches):
            counts += np.bincount(PackedWords(batch["word"]).grams())[
                :GRAM_HASH_BUCKETS
            ]
        yield pa.record_batch(
            {"cell": counts.nonzero()[0], "grams": counts[counts > 0]}
        )

    totals = (
        map_batches(words.select("word"), count_partition, "cell long, grams long")
        .groupBy("cell")
        .sum("grams")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=GRAM_HASH_BUCKETS
    )


def find_one_edit_pairs(
    words: DataFrame, max_bucket_entries: int = MAX_BUCKET_ENTRIES
) -> DataFrame:
    """Return, exactly once, each pair of `words` (`word`, `n`) that differ by one insertion, deletion or substitution.

    Words must be distinct and have at least `MIN_WORD_LENGTH` characters, and are read several times. Buckets with more
    than about `max_bucket_entries` entries are split before the shuffle to spread them over several tasks; this never
    changes the result.
    """
    sampling_factor = ceil(max_bucket_entries / SAMPLED_ENTRIES)
    is_sampled = pmod(xxhash64("word"), sampling_factor) == 0
    build_entries = partial(_build_index_entries, _count_grams(words))
    entries, sample = (
        map_batches(df.select("word", "n"), build_entries, ENTRIES_SCHEMA)
        for df in (words, words[is_sampled])
    )
    final_entries = []
    while True:
        sizes = sample.filter("head + tail + 1 != size").groupBy("key").count()
        skewed_buckets = WorkingTable(
            sizes.filter(col("count") * sampling_factor > max_bucket_entries),
            "crowded-grams",
        )
        if skewed_buckets.rows.isEmpty():
            skewed_buckets.drop()
            break
        joined = adaptive_lookup_join(
            entries, skewed_buckets.rows, ["key"], spread_by=["word"]
        )
        final_entries.append(joined.filter("count IS NULL").drop("count"))
        refined = map_batches(
            joined.filter("count IS NOT NULL"), _split_entries, ENTRIES_SCHEMA
        )
        entries = WorkingTable(refined, "split-grams").rows
        sample = entries.filter(is_sampled)
    sorted_entries = (
        union_by_name([entries, *final_entries])
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return map_batches(sorted_entries, _find_verified_pairs, PAIRS_SCHEMA)
