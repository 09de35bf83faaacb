"""Exact substring deduplication with suffix arrays (based on Lee et al., ACL 2022).

A corpus-wide suffix array would not fit on one machine, and merging every pair of shards would be quadratic.
Anchors (see `anchors`) avoid both problems, because identical windows have identical anchors:

1. Count anchors across the corpus. A window with a unique anchor has no duplicate; the rest form candidate *regions*.
2. Partition regions into shards, co-locating similar ones. Each shard's suffix and LCP arrays reveal its duplicates.
3. If an anchor also occurs outside the shard, shuffle its remaining suffixes as sorted runs to that anchor's task,
   which merges the runs from all shards by binary search to find cross-shard duplicates. To limit skew, the runs of a
   very frequent anchor are salted with a hash of the whole window.

The texts are shuffled into blocks once, and all three passes over them reuse that shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from perplake.llm import parcels
from perplake.llm.anchors import (
    CHUNK_WINDOWS,
    MAX_WINDOW,
    find_anchor_runs,
    window_hashes,
)
from perplake.llm.corpus import (
    Batches,
    document_key,
    map_batches,
    read_table,
    text_or_empty,
)
from perplake.llm.parcels import Parcel
from perplake.llm.suffix_arrays import (
    compute_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)
from perplake.llm.texts import (
    HashIndex,
    Texts,
    sizes_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts_to_offsets,
    flag_run_starts,
    slice_text_column,
)
from perplake.workspace import ship_package

WINDOW_BYTES = 100
BLOCK_BYTES = 8 * 2**20
SHARD_BYTES = 2**18
MAX_RUNS = 2_048
BLOCKS_PER_ANCHOR_BUCKET = 4

# A position in the corpus: document key and byte offset. Sorting by these fields defines which occurrence is earlier.
ORIGIN_FIELDS = {"id": pa.int64(), "digest": pa.int64(), "start": pa.int64()}
REGION_SCHEMA = pa.schema(
    ORIGIN_FIELDS
    | {"home": pa.int64(), "text": pa.binary()}
    | {
        "anchors": pa.list_(pa.int64()),
        "occurrences": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int16()),
    }
)
# Each row is either a span to remove (`stop` is set) or a run to merge (`text` and suffix-sorted `offsets` are set).
SHARD_RESULT_SCHEMA = pa.schema(
    ORIGIN_FIELDS
    | {
        "group": pa.int64(),
        "stop": pa.int64(),
        "text": pa.binary(),
        "offsets": pa.list_(pa.int16()),
    }
)
SPAN_SCHEMA = pa.schema(ORIGIN_FIELDS | {"stop": pa.int64()})
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary, copies long"


def _sort_by_origin[Rows: (pa.Table, pa.RecordBatch)](rows: Rows) -> Rows:
    return rows.sort_by(
        [(name, "ascending") for name in ORIGIN_FIELDS if name in rows.column_names]
    )


def _build_batch_with_doc_keys(
    source: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    schema: pa.Schema,
    **columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    """Build a batch from `columns` and the document keys of `source` at `row_indices`. Other fields are null."""
    columns |= {name: source[name].to_numpy()[row_indices] for name in ("id", "digest")}
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(row_indices), field.type))
            for field in schema
        ],
        schema,
    )


def _count_block_anchors(window: int, num_buckets: int, block: pa.Table) -> pa.Table:
    anchor_runs = find_anchor_runs(
        Texts.of(_sort_by_origin(block)["text"].combine_chunks()), window
    )
    anchors, counts = np.unique(anchor_runs.anchors, return_counts=True)
    block_id = block["block"][0].as_py()
    return parcels.to_table(
        [Parcel(anchors % num_buckets, block_id, [anchors, counts.astype(np.uint32)])]
    )


def _find_duplicate_anchors(bucket: int, listed: Parcel) -> Iterator[Parcel]:
    anchors, occurrences = parcels.sum_by_key(*listed.arrays)
    duplicate_index = HashIndex(anchors[occurrences > 1])
    occurrences = occurrences[occurrences > 1]
    matches, key_indices = duplicate_index.find(listed.arrays[0])
    yield Parcel(
        listed.sender[matches],
        bucket,
        [duplicate_index.keys[key_indices], occurrences[key_indices]],
    )


def _extract_candidate_regions(
    window: int, block: pa.Table, anchor_counts: pa.Table
) -> pa.Table:
    """Extract the block's regions of consecutive windows with duplicate anchors.

    A region's minimum anchor is its partition key, `home`, which duplicate regions tend to share.
    """
    if not len(anchor_counts):
        return REGION_SCHEMA.empty_table()
    block = _sort_by_origin(block)
    texts = Texts.of(block["text"].combine_chunks())
    duplicate_anchors, occurrences = parcels.sum_by_key(
        *parcels.from_table(anchor_counts).arrays
    )
    anchor_runs = find_anchor_runs(texts, window)
    matches, key_indices = HashIndex(duplicate_anchors).find(anchor_runs.anchors)
    starts, sizes, anchors = (column[matches] for column in anchor_runs)

    doc_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    bounds = run_starts_to_offsets(
        flag_run_starts(
            starts - sizes_to_offsets(sizes)[:-1], starts // CHUNK_WINDOWS, doc_indices
        )
    )
    region_starts = starts[bounds[:-1]]
    doc_indices = doc_indices[bounds[:-1]]
    region_stops = (starts + sizes)[bounds[1:] - 1] + window - 1
    regions = _build_batch_with_doc_keys(
        block,
        doc_indices,
        REGION_SCHEMA,
        start=region_starts - texts.bounds[doc_indices],
        home=np.minimum.reduceat(anchors.view(np.int64), bounds[:-1]),
        text=texts.cut(region_starts, region_stops - region_starts),
        anchors=build_list_array(bounds, anchors.view(np.int64)),
        occurrences=build_list_array(bounds, occurrences[key_indices]),
        sizes=build_list_array(bounds, sizes.astype(np.int16)),
    )
    return pa.Table.from_batches([regions])


def _build_duplicate_spans(
    batch: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge the duplicate windows at `positions` in the batch's concatenated texts into document-relative spans."""
    positions = np.sort(positions)
    rows = np.searchsorted(bounds, positions, "right") - 1
    span_bounds = run_starts_to_offsets(
        flag_run_starts(rows) | (np.diff(positions, prepend=0) > window)
    )
    starts = positions - bounds[rows] + batch["start"].to_numpy()[rows]
    rows = rows[span_bounds[:-1]]
    stops = starts[span_bounds[1:] - 1] + window
    starts = starts[span_bounds[:-1]]
    return _build_batch_with_doc_keys(
        batch,
        rows,
        SHARD_RESULT_SCHEMA,
        start=starts,
        stop=stops,
        group=batch["id"].to_numpy()[rows] ^ rows,
    )


def _search_shard(
    window: int,
    max_runs: int,
    seen_regions: pa.RecordBatch,
    new_regions: pa.RecordBatch,
) -> Batches:
    """Yield the duplicate spans within a shard, then the sorted runs to merge with those of other shards.

    `seen_regions` come from an earlier shard and are used only for matching; their runs have already been emitted.
    """
    is_new = pa.array(np.repeat([False, True], [len(seen_regions), len(new_regions)]))
    shard = _sort_by_origin(
        pa.concat_batches([seen_regions, new_regions]).append_column("is_new", is_new)
    )
    texts = Texts.of(shard["text"])
    anchors, occurrences, sizes = (
        shard[name].flatten().to_numpy() for name in ("anchors", "occurrences", "sizes")
    )
    window_starts = concat_ranges(texts.bounds[:-1], np.diff(texts.bounds) - window + 1)
    segment_bounds = sizes_to_offsets(sizes)
    segment_by_position = np.full(len(texts.data), -1, np.int32)
    segment_by_position[window_starts] = offsets_to_segment_ids(segment_bounds)

    suffixes = build_suffix_array(texts.data, window)
    content_ids = np.cumsum(compute_lcp_array(texts.data, suffixes, window) < window)
    is_full_window = segment_by_position[suffixes] >= 0
    suffixes = suffixes[is_full_window]
    is_first = flag_run_starts(content_ids[is_full_window])
    yield _build_duplicate_spans(shard, texts.bounds, suffixes[~is_first], window)

    _, anchor_ids, local_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    region_by_segment = shard["sizes"].value_parent_indices().to_numpy()
    needs_merge = (local_counts[anchor_ids] < occurrences) & shard["is_new"].to_numpy(
        zero_copy_only=False
    )[region_by_segment]
    suffixes = suffixes[is_first & needs_merge[segment_by_position[suffixes]]]
    segment_ids = segment_by_position[suffixes].astype(np.int64)
    salts = np.zeros(len(suffixes), np.int64)
    skewed = np.flatnonzero(occurrences[segment_ids] > max_runs)
    num_salts = occurrences[segment_ids[skewed]] // max_runs + 1
    salts[skewed] = (
        window_hashes(texts.data, suffixes[skewed], window).view(np.int64) % num_salts
    )
    order = np.argsort(segment_ids << 32 | salts, kind="stable")
    suffixes = suffixes[order]
    segment_ids = segment_ids[order]
    salts = salts[order]

    segment_starts = window_starts[segment_bounds[:-1]]
    offsets = (suffixes - segment_starts[segment_ids]).astype(np.int16)
    run_bounds = run_starts_to_offsets(flag_run_starts(segment_ids, salts))
    segment_ids = segment_ids[run_bounds[:-1]]
    salts = salts[run_bounds[:-1]]
    region_ids = region_by_segment[segment_ids]
    yield _build_batch_with_doc_keys(
        shard,
        region_ids,
        SHARD_RESULT_SCHEMA,
        start=segment_starts[segment_ids]
        - texts.bounds[region_ids]
        + shard["start"].to_numpy()[region_ids],
        group=anchors[segment_ids] ^ salts,
        text=texts.cut(
            segment_starts[segment_ids],
            np.diff(segment_bounds)[segment_ids] + window - 1,
        ),
        offsets=build_list_array(run_bounds, offsets),
    )


def _search_shards(
    window: int, shard_bytes: int, max_runs: int, batches: Batches
) -> Batches:
    """Split a partition into shards and search each for duplicates.

    When a `home` key spans several shards, its first region is carried over, so a task emits the runs for a group of
    duplicates only once.
    """
    carryover = None
    for batch in batches:
        for shard_slice in slice_text_column(batch["text"], shard_bytes):
            new_regions = batch[shard_slice]
            last_key = batch["home"][shard_slice.stop - 1]
            yield from _search_shard(
                window,
                max_runs,
                new_regions[:0] if carryover is None else carryover,
                new_regions,
            )
            if carryover is None or carryover["home"][0] != last_key:
                carryover = new_regions.take(
                    [new_regions["home"].index(last_key).as_py()]
                )


def _merge_runs(
    window: int, runs: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Merge the runs within each group, returning the duplicate spans and the last group's deduplicated runs."""
    texts = Texts.of(runs["text"])
    groups = runs["group"].to_numpy()
    offsets = runs["offsets"].flatten().to_numpy()
    run_ids = offsets_to_segment_ids(
        sizes_to_offsets(runs["offsets"].value_lengths().to_numpy())
    )
    positions = texts.bounds[run_ids] + offsets
    duplicates = find_duplicates_across_runs(
        texts.data, positions, run_ids, flag_run_starts(groups), window
    )

    last_group = np.flatnonzero(groups[run_ids] == groups[-1])
    last_group = last_group[~np.isin(positions[last_group], duplicates)]
    bounds = run_starts_to_offsets(flag_run_starts(run_ids[last_group]))
    carryover = runs.take(run_ids[last_group[bounds[:-1]]])
    carryover = pa.record_batch(
        [*carryover.columns[:-1], build_list_array(bounds, offsets[last_group])],
        runs.schema,
    )
    return (
        _build_duplicate_spans(runs, texts.bounds, duplicates, window).select(
            SPAN_SCHEMA.names
        ),
        carryover,
    )


def _merge_shards(window: int, batches: Batches) -> Batches:
    """Pass spans through and merge runs. A group that continues in the next batch keeps only its distinct windows."""
    carryover = []
    for batch in batches:
        yield batch.filter(batch["stop"].is_valid()).select(SPAN_SCHEMA.names)
        runs = pa.concat_batches([*carryover, batch.filter(batch["stop"].is_null())])
        if len(runs):
            spans, *carryover = _merge_runs(window, runs)
            yield spans


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    texts = Texts.of(block["text"].combine_chunks())
    row_lookup = block.select(["id", "digest"]).append_column(
        "row", pa.array(np.arange(len(block)))
    )
    spans = spans.join(
        row_lookup, ["id", "digest"], join_type="inner", use_threads=False
    )
    spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
    rows, starts, stops = (spans[name].to_numpy() for name in ("row", "start", "stop"))
    starts = starts + texts.bounds[rows]
    max_stops = np.maximum.accumulate(stops + texts.bounds[rows])
    merged_bounds = run_starts_to_offsets(
        flag_run_starts(rows) | (starts > np.roll(max_stops, 1))
    )
    rows = rows[merged_bounds[:-1]]
    starts = starts[merged_bounds[:-1]]
    stops = max_stops[merged_bounds[1:] - 1]

    endpoints = np.column_stack([starts, stops]).ravel()
    keep_mask = np.repeat(
        np.arange(len(endpoints) + 1) % 2 == 0,
        np.diff(endpoints, prepend=0, append=len(texts.data)),
    )
    span_bounds = np.searchsorted(rows, np.arange(len(block) + 1))
    kept_texts = Texts(
        texts.data[keep_mask],
        texts.bounds - sizes_to_offsets(stops - starts)[span_bounds],
    )
    span_structs = pa.StructArray.from_arrays(
        [starts - texts.bounds[rows], stops - texts.bounds[rows]], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": build_list_array(span_bounds, span_structs),
            "kept": kept_texts.to_arrow(),
            "copies": block["copies"],
        }
    )


def _block_number(num_blocks: int) -> Column:
    return pmod(xxhash64("id", "digest"), num_blocks)


def remove_duplicate_substrings(
    documents_df: DataFrame,
    *,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    max_runs: int = MAX_RUNS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that also starts earlier in the corpus.

    "Earlier" means in a document with a lower id, or at a lower offset in the same document. Matches never cross
    document boundaries and are all evaluated against the original input. Returns one row per input row, with `doc_id`,
    `n_bytes`, the maximal removed `spans` (`start`, `stop`) and the `kept` bytes. A span boundary may split a
    character, so use `to_deduplicated_documents` to decode them. Null texts are treated as empty, null ids sort last,
    and rows with the same id and text do not count as earlier than one another. Other columns are dropped.

    The remaining parameters limit per-task memory use and never affect the result.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"window must be from 1 to {MAX_WINDOW}")
    ship_package(documents_df.sparkSession)
    num_blocks = parcels.compute_num_buckets(documents_df, block_bytes)
    key = document_key()
    keyed_df = documents_df.select(
        col("doc_id").cast("long"), key["id"], key["digest"], text_or_empty()
    )
    partitioned_df = (
        keyed_df.toDF("doc_id", "id", "digest", "text")
        .withColumn("block", _block_number(num_blocks))
        .repartition("block")
    )
    docs_by_block = (
        partitioned_df.groupBy(*partitioned_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy("block")
    )

    num_buckets = num_blocks // BLOCKS_PER_ANCHOR_BUCKET + 1
    anchors_df = docs_by_block.applyInArrow(
        lambda block: _count_block_anchors(window, num_buckets, block), parcels.SCHEMA
    )
    duplicate_anchors_by_block = parcels.cogroup_by_bucket(
        [anchors_df], _find_duplicate_anchors
    ).groupBy("bucket")
    regions_df = docs_by_block.cogroup(duplicate_anchors_by_block).applyInArrow(
        lambda block, anchor_counts: _extract_candidate_regions(
            window, block, anchor_counts
        ),
        from_arrow_schema(REGION_SCHEMA),
    )

    # The result does not depend on which regions share a shard, so Spark may split a skewed `home` key. The sort
    # is a total order, so a retried task produces the same shards.
    shards_df = regions_df.hint("rebalance", "home").sortWithinPartitions(
        "home", *ORIGIN_FIELDS
    )
    shard_results_df = map_batches(
        shards_df,
        partial(_search_shards, window, shard_bytes, max_runs),
        from_arrow_schema(SHARD_RESULT_SCHEMA),
    )
    merge_groups_df = shard_results_df.repartition("group").sortWithinPartitions(
        "group", *ORIGIN_FIELDS
    )
    spans_df = map_batches(
        merge_groups_df, partial(_merge_shards, window), from_arrow_schema(SPAN_SCHEMA)
    )

    spans_by_block = spans_df.withColumn("block", _block_number(num_blocks)).groupBy(
        "block"
    )
    results_df = docs_by_block.cogroup(spans_by_block).applyInArrow(
        _remove_spans, RESULT_SCHEMA
    )
    return results_df.withColumn(
        "copies", explode_outer(sequence(lit(1), "copies"))
    ).drop("copies")


def _decode_kept_text(kept: bytes, spans: list[dict]) -> str:
    """Decode each kept segment separately, so partial characters around a removed span cannot form a new character."""
    removed_before = accumulate(
        (span["stop"] - span["start"] for span in spans), initial=0
    )
    split_points = (
        span["start"] - removed
        for span, removed in zip(spans, removed_before, strict=False)
    )
    return "".join(
        kept[start:stop].decode(errors="ignore")
        for start, stop in pairwise([0, *split_points, len(kept)])
    )


def to_deduplicated_documents(results_df: DataFrame) -> DataFrame:
    """Convert `remove_duplicate_substrings` output to `doc_id` and remaining `text`, dropping partial characters."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = map(
                _decode_kept_text, batch["kept"].to_pylist(), batch["spans"].to_pylist()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    return map_batches(
        results_df.select("doc_id", "kept", "spans"),
        decode_batches,
        "doc_id long, text string",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, removed byte and span counts, and the SHA-256 digest of its remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
