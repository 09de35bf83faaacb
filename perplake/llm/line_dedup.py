"""Removes blocks of lines that a document duplicates from an earlier document.

Two documents are a candidate pair if they share a rare line. Each document is paired with every earlier document that
contains such a line, of which there are few. A run of frequent lines pairs a document only with the first document
containing that run, which also covers large groups of duplicates. A line's document frequency therefore affects how
candidates are found, but not which lines are removed.

Each pair is aligned with patience diff, and only aligned blocks are removed. A single alignment cannot capture moved or
repeated blocks, so the unmatched ranges are realigned. All of this operates on line hashes, so no text is shuffled to
determine what to remove.

The shorter document of each pair (`guest`) is shuffled to the longer one (`host`). The cost of a pair is thus
proportional to its shorter side, and an anthology that overlaps a million short documents is not shuffled or scanned a
million times.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from perplake.llm.corpus import (
    Batches,
    WorkingTable,
    join_lookup,
    document_key,
    map_batches,
    read_table,
    text_or_empty,
)
from perplake.llm.line_runs import hash_minimal_runs
from perplake.llm.patience import Indexed, Span, find_matching_blocks
from perplake.operators.joins import (
    salted_lookup_join,
    adaptive_lookup_join,
    unique_column_name,
)

MAX_RARE_DOC_FREQ = 32
MIN_BLOCK_BYTES = 50
BATCH_ROWS = 1_000
ALIGNMENT_GROUP_LINES = 2**14
DOCUMENT_KEY_TYPE = pa.struct({"id": pa.int64(), "digest": pa.int64()})
DUPLICATE_LINES_SCHEMA = pa.schema(
    {"document": DOCUMENT_KEY_TYPE, "lines": pa.list_(pa.int64())}
)
RUN_HASHES_SCHEMA = pa.schema(
    {
        "document": pa.struct([*DOCUMENT_KEY_TYPE, ("length", pa.int32())]),
        "hash": pa.int64(),
    }
)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_document_lines(documents: DataFrame) -> DataFrame:
    """Return the `hashes` and byte `sizes` of each distinct document's trimmed lines.

    The `document` key is extended with `length`, the number of lines.
    """
    trimmed_lines = transform(
        _split_lines(), lambda line: btrim(line, lit(" \t\r\v\f"))
    )
    lines_df = documents.select(
        document_key().alias("document"), trimmed_lines.alias("lines")
    )
    return lines_df.selectExpr(
        "struct(document.id, document.digest, size(lines) AS length) AS document",
        "transform(lines, line -> xxhash64(line)) AS hashes",
        "transform(lines, line -> octet_length(line)) AS sizes",
    ).distinct()


def _explode_distinct_lines(hashed_docs: DataFrame) -> DataFrame:
    """Return one row per distinct non-blank line of each `document`, with the line's `hash` and `size`."""
    # Deduplicate by sorting, since array_distinct on structs is quadratic in the number of lines.
    sorted_df = hashed_docs.selectExpr(
        "document", "sort_array(arrays_zip(hashes, sizes)) AS lines"
    )
    distinct_expr = "filter(lines, (line, place) -> NOT line <=> get(lines, place - 1))"
    return sorted_df.selectExpr(
        "document", f"inline_outer({distinct_expr}) AS (hash, size)"
    ).where("size > 0")


def _find_shared_hashes(doc_hashes: DataFrame, name: str) -> WorkingTable:
    """Return each repeated `hash` with its occurrence count (`holders`) and first document (`earlier`)."""
    hash_counts = doc_hashes.groupBy("hash").agg(
        F.min("document").alias("earlier"), count("*").alias("holders")
    )
    return WorkingTable(hash_counts.where("holders > 1"), name)


def _hash_runs(min_block_bytes: int, batches: Batches) -> Batches:
    """Emit the distinct hashes of the minimal blocks in each row, a segment of a document's consecutive lines."""

    def hash_segment(segment: dict) -> Iterator[dict]:
        offsets = list(accumulate(segment["sizes"], initial=0))
        runs = hash_minimal_runs(
            segment["hashes"],
            lambda start, stop: offsets[stop] - offsets[start] >= min_block_bytes,
        )
        return (
            {"document": segment["document"], "hash": key}
            for key in {key for key, _, _ in runs}
        )

    run_hashes = (
        run
        for batch in batches
        for segment in batch.to_pylist()
        for run in hash_segment(segment)
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), RUN_HASHES_SCHEMA)
        for rows in batched(run_hashes, BATCH_ROWS)
    )


def _find_frequent_runs(
    hashed_docs: DataFrame, frequent_lines: DataFrame, min_block_bytes: int
) -> WorkingTable:
    """Return each `document` with the `hash` of every minimal block made up only of frequent and blank lines."""
    exploded = hashed_docs.selectExpr(
        "document", "posexplode(arrays_zip(hashes, sizes)) AS (place, line)"
    )
    lines = exploded.selectExpr(
        "document", "place", "line.hashes AS hash", "line.sizes AS size"
    )
    common = adaptive_lookup_join(
        lines, frequent_lines, ["hash"], spread_by=["document"]
    ).where("holders > 1 OR size = 0")
    numbered = common.withColumn(
        "stretch",
        expr("place - row_number() OVER (PARTITION BY document ORDER BY place)"),
    )
    segments = numbered.groupBy("document", "stretch").agg(
        sort_array(collect_list(struct("place", "hash", "size"))).alias("lines"),
        F.sum("size").alias("size"),
    )
    long_segments = segments.where(col("size") >= min_block_bytes)
    segment_lines = long_segments.selectExpr(
        "document", "lines.hash AS hashes", "lines.size AS sizes"
    )
    run_hashes = map_batches(
        segment_lines,
        partial(_hash_runs, min_block_bytes),
        from_arrow_schema(RUN_HASHES_SCHEMA),
    )
    return WorkingTable(run_hashes, "frequent-runs")


def _find_candidate_pairs(
    doc_lines: DataFrame, rare_lines: DataFrame, runs: DataFrame
) -> WorkingTable:
    """Pair each `document` with every `earlier` one sharing a rare line, and the first to contain each of its runs."""
    with_counts = adaptive_lookup_join(
        doc_lines, rare_lines, ["hash"], spread_by=["document"]
    )
    postings = WorkingTable(
        with_counts.where("holders > 1").select("hash", "document"), "held-lines"
    )
    line_pairs = postings.rows.join(postings.rows.toDF("hash", "earlier"), "hash").drop(
        "hash"
    )
    shared_runs = _find_shared_hashes(runs, "shared-runs")
    run_pairs = adaptive_lookup_join(
        runs, shared_runs.rows, ["hash"], spread_by=["document"]
    ).select("document", "earlier")
    distinct_pairs = (
        line_pairs.unionByName(run_pairs).where("earlier < document").distinct()
    )
    pairs = WorkingTable(distinct_pairs, "overlapping-documents", replaces=postings)
    shared_runs.drop()
    return pairs


def _assign_alignment_groups(pairs: DataFrame, meeting_lines: int) -> WorkingTable:
    """Return one row per `document` in each alignment group, keyed by (`host`, `meeting`), including the host itself.

    A host's guests are salted into groups of about `meeting_lines` lines, or the host's own line count if that is
    larger. Replicating the host therefore costs no more than shuffling its guests, and group size does not grow with
    the corpus.
    """
    longer_first = "if(earlier.length > document.length, array(earlier, document), array(document, earlier))"
    oriented_pairs = pairs.selectExpr(
        f"{longer_first}[0] AS host", f"{longer_first}[1] AS guest"
    )
    num_groups = ceil(
        F.sum("guest.length") / greatest("host.length", lit(meeting_lines))
    )
    skewed_hosts = WorkingTable(
        oriented_pairs.groupBy("host")
        .agg(num_groups.alias("meetings"))
        .where("meetings > 1"),
        "busy-hosts",
    )
    with_counts = adaptive_lookup_join(
        oriented_pairs, skewed_hosts.rows, ["host"], spread_by=["guest"]
    )
    salt_expr = "pmod(xxhash64(guest), coalesce(meetings, 1)) AS meeting"
    members = with_counts.selectExpr(
        "host", salt_expr, "explode(array(host, guest)) AS document"
    ).distinct()
    return WorkingTable(members, "meetings", replaces=skewed_hosts)


def _bounding_span(spans: Sequence[Span]) -> Span:
    return min(start for start, _ in spans), max(stop for _, stop in spans)


class _Outline:
    """A document's line hashes, indexed once per alignment group so that a pair's cost depends on its shorter side."""

    def __init__(self, row: dict, min_block_bytes: int):
        self.document = row["document"]
        self._hashes = Indexed(row["hashes"])
        self._offsets = list(accumulate(row["sizes"], initial=0))
        self._min_block_bytes = min_block_bytes
        self._is_copy = bytearray(len(self._hashes))
        self._settled_runs: set[int] = set()

    def _is_block(self, start: int, stop: int) -> bool:
        return self._offsets[stop] - self._offsets[start] >= self._min_block_bytes

    @cached_property
    def _runs(self) -> dict[int, list[Span]]:
        """Mapping from each minimal block's hash to the spans where it occurs."""
        runs = defaultdict(list)
        for key, start, stop in hash_minimal_runs(self._hashes, self._is_block):
            runs[key].append((start, stop))
        return runs

    def _align(
        self, earlier: "_Outline", spans: tuple[Span, Span] | None = None
    ) -> list[int]:
        """Mark the lines of aligned blocks as duplicates and return the newly marked line numbers."""
        matching_blocks = find_matching_blocks(earlier._hashes, self._hashes, spans)
        blocks = (
            block
            for block in matching_blocks
            if self._is_block(block[0], block[-1] + 1)
        )
        lines = [line for block in blocks for line in block if not self._is_copy[line]]
        for line in lines:
            self._is_copy[line] = True
        return lines

    def lines_copied_from(self, earlier: "_Outline") -> list[int]:
        """Return the line numbers of all blocks that align with `earlier`, excluding those returned by previous calls.

        Shared runs left unmatched by the first alignment determine where to realign. Any remaining runs are repeatedly
        split in half and realigned, so each line is aligned only O(log n) times, even if the line order is reversed.
        """
        lines = self._align(earlier)
        if len(lines) == self._hashes.count_shared(earlier._hashes):
            return lines
        shared_runs = (self._runs.keys() & earlier._runs.keys()) - self._settled_runs
        self._settled_runs |= shared_runs
        stack = [
            sorted(
                (span, earlier._runs[key][0])
                for key in shared_runs
                for span in self._runs[key]
            )
        ]
        while stack:
            if unmatched := [
                run for run in stack.pop() if self._is_copy.find(False, *run[0]) >= 0
            ]:
                span, earlier_span = map(_bounding_span, zip(*unmatched, strict=True))
                lines += self._align(earlier, (earlier_span, span))
                if mid := len(unmatched) // 2:
                    stack += [unmatched[:mid], unmatched[mid:]]
        return lines


def _align_partition(min_block_bytes: int, batches: Batches) -> Batches:
    """Align each guest with its host and emit the duplicate line numbers.

    Rows must be sorted by alignment group, host first. Only two documents are needed at a time.
    """

    def iter_duplicates() -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, group_rows in groupby(rows, key=itemgetter("host", "meeting")):
            docs = (_Outline(row, min_block_bytes) for row in group_rows)
            host = next(docs)
            for guest in docs:
                earlier, later = sorted(
                    [host, guest], key=lambda doc: tuple(doc.document.values())
                )
                if lines := later.lines_copied_from(earlier):
                    yield {"document": later.document, "lines": lines}

    return (
        pa.RecordBatch.from_pylist(list(rows), DUPLICATE_LINES_SCHEMA)
        for rows in batched(iter_duplicates(), BATCH_ROWS)
    )


def find_duplicate_lines(
    documents: DataFrame,
    *,
    max_rare_holders: int = MAX_RARE_DOC_FREQ,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    meeting_lines: int = ALIGNMENT_GROUP_LINES,
) -> DataFrame:
    """Return the zero-based numbers of the `lines` to delete for each affected `document` (see `document_key`).

    Lines are split on LF and compared without surrounding whitespace. A block of consecutive lines is a duplicate if
    it has at least `min_block_bytes` and appears in any earlier document, even if it was moved or repeated.

    Blank lines take part in alignment but do not generate candidate pairs. All comparisons use the original input, so
    the first document containing a line always keeps it. A line is rare if it appears in at most `max_rare_holders`
    documents, and `meeting_lines` limits how many lines one task aligns against a single document. Neither setting
    affects the result.
    """
    hashed_docs = WorkingTable(_hash_document_lines(documents), "line-outlines")
    doc_lines = _explode_distinct_lines(hashed_docs.rows)
    shared_lines = _find_shared_hashes(doc_lines, "shared-lines")
    frequent_lines = shared_lines.rows.where(col("holders") > max_rare_holders).drop(
        "earlier"
    )
    rare_lines = shared_lines.rows.where(col("holders") <= max_rare_holders).drop(
        "earlier"
    )
    runs = _find_frequent_runs(hashed_docs.rows, frequent_lines, min_block_bytes)
    pairs = _find_candidate_pairs(doc_lines, rare_lines, runs.rows)
    groups = _assign_alignment_groups(pairs.rows, meeting_lines)
    members = salted_lookup_join(
        groups.rows, hashed_docs.rows, ["document"], spread_by=["host", "meeting"]
    )
    host_first = ["host.id", "host.digest", "meeting", expr("document != host")]
    partitioned = members.repartition("host", "meeting").sortWithinPartitions(
        *host_first
    )
    blocks = map_batches(
        partitioned,
        partial(_align_partition, min_block_bytes),
        from_arrow_schema(DUPLICATE_LINES_SCHEMA),
    )
    lines_by_doc = blocks.selectExpr("document", "explode(lines) AS line").groupBy(
        "document"
    )
    duplicates = WorkingTable(
        lines_by_doc.agg(sort_array(collect_set("line")).alias("lines")), "copied-lines"
    )
    for table in (hashed_docs, shared_lines, runs, pairs, groups):
        table.drop()
    return duplicates.rows


def delete_lines(
    documents: DataFrame, duplicates: DataFrame, record_as: str | None = None
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines`, optionally recording their numbers in the column `record_as`.

    Text with no lines to remove is unchanged, even if null. Text with every line removed becomes an empty string.
    """
    removed_col = unique_column_name(documents, "doomed")

    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(
            sequence(lit(0), size(lines) - 1), col(removed_col).cast("array<int>")
        )
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    # A single-element array binds the lines to a lambda variable, so the text is not re-split for each remaining line.
    deduplicated_text = transform(array(_split_lines()), join_remaining_lines)[0]
    joined = join_lookup(documents, document_key(), duplicates, removed_col)
    updates = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(
            deduplicated_text
        )
    }
    if record_as:
        updates[record_as] = coalesce(removed_col, array().cast("array<long>"))
    return joined.withColumns(updates).drop(removed_col)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks it shares with earlier ones, plus the removed line numbers."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = delete_lines(
        documents, find_duplicate_lines(documents), record_as="removed_lines"
    )
    return deduplicated.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    )
