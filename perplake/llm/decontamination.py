"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

Item-sized windows of each document are hashed with a random-walk embedding and looked up in an LSH index of the items
(see `cgk`). Long items are indexed in chunks: any copy must contain a chunk with at most its proportional share of the
edits. A lossless prefilter skips only windows with too few of an item's word trigrams at the expected offsets. Each
candidate is then verified by exact edit distance, so there are no false positives.

The benchmark is indexed in parallel, in blocks of bounded size. Tasks that scan the documents load one block at a time
from the shared folder. Only the matches are stored, and no document text is shuffled to find them.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    inline,
    inline_outer,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from perplake.llm.cgk import WalkHasher, find_best_match, repetitions_for
from perplake.llm.corpus import (
    WorkingTable,
    join_lookup,
    document_key,
    read_table,
    materialize_job,
    text_udf,
)
from perplake.llm.texts import (
    GOLDEN_RATIO_64,
    ROW_OVERHEAD_BYTES,
    HashIndex,
    mix64,
    plain_words,
    slice_by_size,
    concat_ranges,
    run_starts_to_offsets,
    flag_run_starts,
    slice_text_column,
)
from perplake.operators.joins import union_by_name, unique_column_name
from perplake.workspace import ship_package

BLOCK_BYTES = 8 * 2**20
# Items are hash-partitioned into blocks, so leave headroom for uneven sizes. A block that still overflows is split.
BLOCK_FILL_RATIO = 0.9
INDEX_PART_BYTES = 2**16
CHUNK_WORDS = 80
ANCHOR_WORDS = 3
# With at least this many candidates in a cell, it pays to prefilter by missing words before computing edit distances.
DENSE_CELL_THRESHOLD = 8
MAX_WINDOW_WORDS_PER_BATCH = 2**18
MAX_ENTRIES_PER_BATCH = 2**20
INDEX_PARTS_SCHEMA = "share long, block long, start long, data binary"
MATCHES_TYPE = "array<struct<edit_distance: int, item_id: long, end_word: long>>"
ARROW_MATCHES_TYPE = pa.list_(
    pa.struct(
        {"edit_distance": pa.int32(), "item_id": pa.int64(), "end_word": pa.int64()}
    )
)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item. Matching is word-based and ignores case, whitespace and punctuation.

    A match may have up to `edit_ratio` of the item's words inserted, deleted or replaced, regardless of item length.
    `recall` is the fraction of copies detected at that limit; it is higher with fewer edits, and exact copies are always
    detected. Items too short to allow an edit must match exactly. In scripts without spaces, each character is a word.

    A single line of an item also matches if it has at least `min_line_words` words: a question may leak without its
    answer, and line deduplication leaves such fragments behind.
    """

    edit_ratio: float = 0.2
    recall: float = 0.95
    min_line_words: int = 8

    def __post_init__(self):
        if not (
            0 <= self.edit_ratio <= 0.3
            and 0 < self.recall < 1
            and self.min_line_words > 0
        ):
            raise ValueError(
                "edit_ratio must be from 0 to 0.3, recall between 0 and 1, and min_line_words positive"
            )

    def edits(self, size: int) -> int:
        return int(self.edit_ratio * size)

    def repetitions(self, size: int) -> int:
        """Return the number of LSH repetitions for chunks of `size` words.

        All sizes in a power-of-two bucket use the count for its worst case: the smallest size with the most edits.
        """
        size_bucket = range(
            2 ** (size.bit_length() - 1), min(2 ** size.bit_length(), CHUNK_WORDS + 1)
        )
        worst_case_size = max(size_bucket, key=self.edits)
        return repetitions_for(
            worst_case_size, self.edits(worst_case_size), self.recall
        )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = plain_words(texts)
    return words.hashes() | np.uint64(1), words.bounds


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` words along the last axis."""
    hashes = words
    for offset in range(1, length):
        hashes = hashes[..., :-1] * GOLDEN_RATIO_64 + words[..., offset:]
    return mix64(hashes)


def _padded_windows(
    words: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of `width` words per start position, zero-padded from the corresponding stop position."""
    positions = starts[:, None] + np.arange(width)
    return np.where(positions < stops[:, None], words.take(positions, mode="clip"), 0)


def _distinct_pairs(left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """Sort and deduplicate (left, right) pairs, returning them as two rows. All `right` values must be below `limit`."""
    packed_pairs = np.sort(left * limit + right)
    return np.array(divmod(packed_pairs[flag_run_starts(packed_pairs)], limit))


class _SameLengthIndex:
    """An LSH index over the chunks of benchmark items that have the same word count."""

    def __init__(
        self, ids: list[int | None], words: np.ndarray, tolerance: MatchTolerance
    ):
        self.ids = ids
        self.words = words
        self.size = words.shape[1]
        self.edits, num_chunks = tolerance.edits(self.size), ceil(
            self.size / CHUNK_WORDS
        )
        self._piece_size, self._piece_edits = (
            self.size // num_chunks,
            self.edits // num_chunks,
        )
        self._repetitions = tolerance.repetitions(ceil(self.size / num_chunks))
        self._covered = num_chunks * self._piece_size
        self.anchor_words = min(
            ANCHOR_WORDS, self._piece_size // (self._piece_edits + 1)
        )
        keys = (
            WalkHasher(self._piece_size, self._repetitions).keys(self._pieces()).ravel()
        )
        order = np.argsort(keys)
        self._keys, self._items = keys[order], (
            order // (num_chunks * self._repetitions)
        ).astype(np.int32)

    def _pieces(self) -> np.ndarray:
        return self.words[:, : self._covered].reshape(-1, self._piece_size)

    def anchors(self) -> np.ndarray:
        """Return the distinct (hash, offset) pairs of the *anchors*, the non-overlapping word n-grams of each chunk.

        An edit breaks at most one anchor, so a copy retains at least the chunk's anchor count minus its allowed edits.
        """
        anchor_hashes = _ngram_hashes(self._pieces(), self.anchor_words)[
            :, :: self.anchor_words
        ]
        anchor_offsets = (
            np.indices(anchor_hashes.shape, np.uint64)[1] * self.anchor_words
        )
        return np.unique(
            np.column_stack([anchor_hashes.ravel(), anchor_offsets.ravel()]), axis=0
        )

    def window_starts(
        self,
        hit_positions: np.ndarray,
        anchor_offsets: np.ndarray,
        text_starts: np.ndarray,
    ) -> np.ndarray:
        """Return the starts of windows that may match a chunk, given each anchor hit's position, offset and text start.

        Each anchor that a copy retains implies the copy's start position, to within the allowed number of edits.
        """
        order = np.argsort(hit_positions - anchor_offsets)
        slack = self._piece_edits
        implied_starts = (hit_positions - anchor_offsets)[order]
        min_anchors = self._piece_size // self.anchor_words - slack
        votes = np.searchsorted(
            implied_starts, implied_starts + slack, "right"
        ) - np.searchsorted(implied_starts, implied_starts - slack)
        order = order[votes >= min_anchors]
        implied_starts = implied_starts[votes >= min_anchors]
        lower = np.maximum(implied_starts - slack, text_starts[order])
        upper = np.minimum(implied_starts + slack, hit_positions[order]) + 1
        lower, upper = np.sort(lower[lower < upper]), np.sort(upper[lower < upper])
        lower[1:] = np.maximum(lower[1:], upper[:-1])
        # An n-gram that is an anchor at several offsets votes more than once, so also count distinct hit positions.
        starts = concat_ranges(lower, upper - lower)
        distinct_hits = np.unique(hit_positions[order])
        return starts[
            distinct_hits.searchsorted(starts + self._piece_size + slack)
            - distinct_hits.searchsorted(starts)
            >= min_anchors
        ]

    def candidates(
        self, words: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield two-row batches of (cell, item) pairs where the item shares an LSH key with a window in the cell.

        A *cell* is `size` consecutive window starts, identified by the last one. Cells are aligned to the end of their
        text, beyond which windows are padded. Duplicate windows are hashed once and each key is expanded once per cell,
        so a batch holds at most `MAX_ENTRIES_PER_BATCH` entries plus one key's, however many items share a template.
        """
        hasher = WalkHasher(self._piece_size, self._repetitions)
        batch_size = MAX_WINDOW_WORDS_PER_BATCH // self._piece_size
        multipliers = (
            mix64(mix64(np.arange(1, self._piece_size + 1, dtype=np.uint64))) | 1
        )
        cells = starts + (text_ends - 1 - starts) % self.size
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = _padded_windows(
                words, starts[batch], text_ends[batch], self._piece_size
            )
            _, unique_idx, inverse_idx = np.unique(
                windows @ multipliers, return_index=True, return_inverse=True
            )
            counts, entries = self._filed(hasher.keys(windows[unique_idx]))
            matched_entries = entries[
                concat_ranges(
                    (counts.cumsum() - counts)[inverse_idx], counts[inverse_idx]
                )
            ]
            matched_cells, bucket_starts = _distinct_pairs(
                np.repeat(cells[batch], counts[inverse_idx]),
                matched_entries,
                len(self._keys),
            )
            bucket_sizes = (
                self._keys.searchsorted(self._keys[bucket_starts], "right")
                - bucket_starts
            )
            for bucket_slice in slice_by_size(bucket_sizes, MAX_ENTRIES_PER_BATCH):
                item_indices = self._items[
                    concat_ranges(
                        bucket_starts[bucket_slice], bucket_sizes[bucket_slice]
                    )
                ]
                yield _distinct_pairs(
                    np.repeat(matched_cells[bucket_slice], bucket_sizes[bucket_slice]),
                    item_indices,
                    len(self.words),
                )

    def _filed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` in the index. Return the hit count per row and each hit's bucket start, in row order."""
        hit_indices, entries = HashIndex(self._keys).find(keys.ravel())
        return np.bincount(hit_indices // keys.shape[1], minlength=len(keys)), entries

    def copies(
        self, words: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the verified matches for these windows as [text index, item index, edit distance, end in the text]."""
        # Verify all windows of a cell as a single span, with enough context on each side to hold a full match.
        left_context = 2 * self.size - self._piece_size + self.edits
        right_context = self.size + self.edits + self._piece_edits
        batch_size = max(
            MAX_WINDOW_WORDS_PER_BATCH // (left_context + right_context), 1
        )
        for cells, item_indices in self.candidates(
            words, starts, text_offsets[text_offsets.searchsorted(starts, "right")]
        ):
            text_indices = text_offsets.searchsorted(cells, "right") - 1
            span_starts = np.maximum(cells - left_context, text_offsets[text_indices])
            span_stops = np.minimum(
                cells + right_context, text_offsets[text_indices + 1]
            )
            missing_counts = np.zeros(len(cells), np.int64)
            cell_offsets = run_starts_to_offsets(flag_run_starts(cells))
            for i in np.flatnonzero(np.diff(cell_offsets) >= DENSE_CELL_THRESHOLD):
                cell_slice = slice(cell_offsets[i], cell_offsets[i + 1])
                span = words[span_starts[cell_offsets[i]] : span_stops[cell_offsets[i]]]
                missing_counts[cell_slice] = np.isin(
                    self.words[item_indices[cell_slice]], span, invert=True
                ).sum(axis=1)
            to_verify = np.flatnonzero(missing_counts <= self.edits)
            for batch in (
                to_verify[batch_start : batch_start + batch_size]
                for batch_start in range(0, len(to_verify), batch_size)
            ):
                spans = _padded_windows(
                    words,
                    span_starts[batch],
                    span_stops[batch],
                    left_context + right_context,
                )
                distances, match_ends = find_best_match(
                    self.words[item_indices[batch]], spans
                )
                matches = np.column_stack(
                    [
                        text_indices[batch],
                        item_indices[batch],
                        distances,
                        (span_starts - text_offsets[text_indices])[batch] + match_ends,
                    ]
                )
                yield from matches[distances <= self.edits].tolist()


class _AnchorFilter:
    """An inverted index of the anchors of all item groups, used to prefilter a text's windows before hashing them."""

    def __init__(self, groups: Sequence[_SameLengthIndex]):
        self._lengths = sorted({group.anchor_words for group in groups})
        anchors = [np.zeros((0, 2), np.uint64), *(group.anchors() for group in groups)]
        hashes, anchor_offsets = np.concatenate(anchors).T
        order = np.argsort(hashes)
        self._groups = np.repeat(np.arange(len(anchors)) - 1, list(map(len, anchors)))[
            order
        ]
        self._places = anchor_offsets[order].astype(np.int64)
        self._uses = run_starts_to_offsets(flag_run_starts(hashes[order]))
        self._index = HashIndex(hashes[order][self._uses[:-1]])

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (group index, hit positions, anchor offsets within chunks) for each group with an anchor in `words`."""
        for length in self._lengths:
            positions, keys = self._index.find(_ngram_hashes(words, length))
            positions, (keys, counts) = positions[np.argsort(keys)], np.unique(
                keys, return_counts=True
            )
            posting_counts = self._uses[keys + 1] - self._uses[keys]
            postings = concat_ranges(self._uses[keys], posting_counts)
            key_indices = np.repeat(np.arange(len(keys)), posting_counts)
            order = np.argsort(self._groups[postings])
            key_starts = counts.cumsum() - counts
            for start, stop in pairwise(
                run_starts_to_offsets(flag_run_starts(self._groups[postings[order]]))
            ):
                group_postings = postings[order[start:stop]]
                group_keys = key_indices[order[start:stop]]
                hit_positions = positions[
                    concat_ranges(key_starts[group_keys], counts[group_keys])
                ]
                yield self._groups[group_postings[0]], hit_positions, np.repeat(
                    self._places[group_postings], counts[group_keys]
                )


class BenchmarkIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, block: pa.Table, tolerance: MatchTolerance):
        items = list(
            zip(block["item_id"].to_pylist(), block["text"].to_pylist(), strict=True)
        )
        passages = [(*item, 1) for item in items]
        lines = (
            (item_id, line)
            for item_id, text in items
            if "\n" in text
            for line in text.split("\n")
        )
        passages += [(*line, tolerance.min_line_words) for line in lines]
        item_ids, texts, min_sizes = zip(*passages, strict=True)
        words, text_offsets = _word_hashes(pa.array(texts, pa.string()))
        sizes = np.where(np.diff(text_offsets) >= min_sizes, np.diff(text_offsets), 0)
        self._groups = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            passage_indices = np.flatnonzero(sizes == size)
            ids = [item_ids[i] for i in passage_indices]
            self._groups.append(
                _SameLengthIndex(
                    ids,
                    words[text_offsets[passage_indices, None] + np.arange(size)],
                    tolerance,
                )
            )
        self._anchors = _AnchorFilter(self._groups)

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, return the closest match of every benchmark item it contains."""
        words, text_offsets = _word_hashes(texts)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for group_idx, hit_positions, anchor_offsets in self._anchors.hits(words):
            group = self._groups[group_idx]
            starts = group.window_starts(
                hit_positions,
                anchor_offsets,
                text_offsets[text_offsets.searchsorted(hit_positions, "right") - 1],
            )
            for text_idx, item_idx, *match in group.copies(words, text_offsets, starts):
                text_matches, item_id = best_matches[text_idx], group.ids[item_idx]
                text_matches[item_id] = min(text_matches.get(item_id, match), match)
        matches = [
            [
                (distance, item_id, end)
                for item_id, (distance, end) in text_matches.items()
            ]
            for text_matches in best_matches
        ]
        return pa.array(matches, ARROW_MATCHES_TYPE)


def _store_indexes(
    benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> WorkingTable:
    """Write a pickled index for each `block` of each hash partition (`share`) of items, split into bounded-size rows."""

    def build_indexes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition = pa.Table.from_batches(batches)
        for block, row_slice in enumerate(
            slice_text_column(partition["text"], block_bytes)
        ):
            pickled_index = pickle.dumps(
                BenchmarkIndex(partition[row_slice], tolerance), pickle.HIGHEST_PROTOCOL
            )
            for start in range(0, len(pickled_index), INDEX_PART_BYTES):
                data = pickled_index[start : start + INDEX_PART_BYTES]
                yield pa.record_batch(
                    {
                        "share": [key[0].as_py()],
                        "block": [block],
                        "start": [start],
                        "data": [data],
                    }
                )

    items_df = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    partitioned_df = items_df.withColumn(
        "share",
        pmod(
            xxhash64("item_id", "text"),
            ceil(total_bytes / (BLOCK_FILL_RATIO * block_bytes)),
        ),
    )
    ship_package(benchmark.sparkSession)
    return WorkingTable(
        partitioned_df.groupBy("share").applyInArrow(build_indexes, INDEX_PARTS_SCHEMA),
        "benchmark-indexes",
    )


@lru_cache(maxsize=1)
def _load_index(uri: str, share: int, block: int) -> BenchmarkIndex:
    parts = pq.read_table(
        uri,
        columns=["start", "data"],
        filters=[("share", "=", share), ("block", "=", block)],
    )
    return pickle.loads(b"".join(parts.sort_by("start")["data"].to_pylist()))


def _search_block(uri: str, share: int, block: int, texts: pa.Array) -> pa.Array:
    return _load_index(uri, share, block).search(texts)


def _matches(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_bytes: int,
) -> DataFrame:
    """Return the `document` key (see `document_key`) and `matches` of each document that contains a benchmark item."""
    index_table = _store_indexes(benchmark, tolerance, block_bytes)
    key = document_key().alias("document")
    match_dfs = [documents.limit(0).select(key, inline(array().cast(MATCHES_TYPE)))]
    for share, block in sorted(
        index_table.rows.filter("start = 0").select("share", "block").collect()
    ):
        search_udf = text_udf(
            partial(_search_block, index_table.uri, share, block), MATCHES_TYPE
        )
        block_matches_df = documents.select(key, search_udf("text").alias("matches"))
        match_dfs.append(
            block_matches_df.select("document", inline_outer("matches")).filter(
                "end_word IS NOT NULL"
            )
        )
    best_match = F.min(struct("edit_distance", "item_id", "end_word")).alias("match")
    best_matches_df = (
        union_by_name(match_dfs).groupBy("document", "item_id").agg(best_match)
    )
    return best_matches_df.groupBy("document").agg(
        sort_array(collect_list("match")).alias("matches")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    column: str = "matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `column` with one match per `benchmark` row (`item_id`, `text`) found in the document, closest first.

    Each match holds the `item_id`, the `edit_distance` in words, and `end_word`, the word offset at which it ends in
    the document. Items with the same id, or with null ids, collapse into one match. Documents and items without any
    words never match. The documents are scanned once per `block_bytes` of benchmark data.
    """
    matches_table = materialize_job(
        partial(_matches, documents, benchmark, tolerance, block_bytes),
        "benchmark-matches",
    )
    joined_df = join_lookup(documents, document_key(), matches_table.rows, column)
    return joined_df.withColumn(column, coalesce(column, array().cast(MATCHES_TYPE)))


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop documents that contain a benchmark item. Others are kept as is, including duplicates and null or empty texts."""
    matches_col = unique_column_name(documents, "matches")
    return (
        find_contamination(documents, benchmark, tolerance, column=matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of benchmark items found in each document, and the closest match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "get(matches, 0).item_id AS closest_item",
        "get(matches, 0).edit_distance AS edit_distance",
    )
