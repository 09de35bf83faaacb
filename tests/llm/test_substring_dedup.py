import re
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from perplake.crosscheck import get_job_sql
from perplake.llm.anchors import find_anchor_runs
from perplake.llm.packing import pack_documents
from perplake.llm.substring_dedup import (
    deduplicated_substrings,
    to_deduplicated_documents,
    remove_duplicate_substrings,
)
from perplake.llm.suffix_arrays import (
    compute_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)
from perplake.llm.texts import Texts
from tests.builders import collect_sorted_rows
from tests.comparison import assert_table_equal, run_sql
from tests.llm.corpora import (
    Document,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
)

FRAGMENTS = st.sampled_from([b"a", b"b", b"\xff", b"ab" * 9, b"a" * 30])


@settings(deadline=None, database=None)
@given(st.lists(FRAGMENTS, min_size=1, max_size=30), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(fragments, depth):
    text = b"".join(fragments)
    prefixes, positions = zip(
        *sorted((text[start : start + depth], start) for start in range(len(text))),
        strict=True,
    )
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    assert tuple(suffix_array) == positions
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip((b"", *prefixes), prefixes, strict=False)
    ]
    assert (
        compute_lcp_array(np.frombuffer(text, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


def test_merge_finds_duplicates_from_earlier_runs_in_same_group():
    rng, depth = Random(5), 4
    text = bytes(rng.choices(b"\0 \xff", k=600))
    group_start_flags = [True, True, False, False, False, False, True, False]
    positions = []
    run_ids = []
    expected = []
    for run_id, is_group_start in enumerate(group_start_flags):
        seen = set() if is_group_start else seen
        windows = {
            text[start : start + depth]: start
            for start in range(70 * run_id, 70 * run_id + 40)
        }
        positions += [windows[window] for window in sorted(windows)]
        run_ids += [run_id] * len(windows)
        expected += [windows[window] for window in windows.keys() & seen]
        seen |= windows.keys()
    duplicates = find_duplicates_across_runs(
        np.frombuffer(text, np.uint8),
        *map(np.array, (positions, run_ids, group_start_flags)),
        depth,
    )
    assert sorted(duplicates) == sorted(expected) != []


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 14))
def test_every_window_has_a_content_defined_anchor(strings, window):
    texts = Texts.of(pa.array(strings, pa.string()))
    anchor_by_content = {}
    covered_positions = []
    for start, size, anchor in zip(*find_anchor_runs(texts, window), strict=True):
        run_windows = [
            texts.data[position : position + window].tobytes()
            for position in range(start, start + size)
        ]
        assert len(set(run_windows)) == len(run_windows)
        assert all(
            anchor_by_content.setdefault(content, anchor) == anchor
            for content in run_windows
        )
        covered_positions += range(start, start + size)
    text_ranges = zip(texts.bounds, texts.bounds[1:], strict=False)
    assert covered_positions == [
        position
        for text_start, text_end in text_ranges
        for position in range(text_start, text_end - window + 1)
    ]


def reference_substring_dedup(documents: list[Document], window: int) -> list[tuple]:
    def sort_key(document: tuple[int | None, bytes]) -> tuple:
        return (
            document[0] is None,
            document[0],
            xxh64_intdigest(document[1], 42) ^ 2**63,
        )

    rows = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    seen = set()
    results = {}
    for doc_id, data in sorted(set(rows), key=sort_key):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id, data] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("window", [12, 100])
def test_matches_brute_force_with_many_shards_and_skewed_passages(unmerged, window):
    unmerged.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    rng = Random(window)
    source_text = generate_text(rng, 900)
    frequent_line = generate_text(rng, 20)[: window - 3]

    def generate_fragment() -> str:
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + window + rng.choice((-9, -2, 0, 1, 150))]
        return rng.choice(
            (
                excerpt,
                excerpt,
                frequent_line,
                generate_text(rng, 9),
                "\0" * rng.randint(90, 130),
                "ab" * 70,
            )
        )

    documents = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(0, 5))))
        for doc_id in rng.sample(range(999), 300)
    ]
    documents += [(1_000 + i, documents[0][1] + source_text[:300]) for i in range(150)]
    documents_df = make_documents_df(unmerged, documents)
    result_df = remove_duplicate_substrings(
        documents_df, window=window, block_bytes=20_000, shard_bytes=3_000, max_runs=8
    )
    assert collect_sorted_rows(result_df) == reference_substring_dedup(
        documents, window
    )


def test_handles_edge_case_documents_and_empty_input(spark):
    long_duplicate = (9_500, dict(make_edge_case_documents())[9_006][5:])
    for documents in (
        [*make_edge_case_documents(), long_duplicate],
        [(1, "too short"), (2, "too short")],
        [],
    ):
        assert collect_sorted_rows(
            remove_duplicate_substrings(make_documents_df(spark, documents))
        ) == reference_substring_dedup(documents, 100)


def test_deduplicated_text_respects_utf8_boundaries_and_can_be_packed(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    passage = "a shared passage"
    documents = [
        (1, f"é{passage}ü"),
        (2, f"x©{passage}ö漢{passage}z"),
        (3, passage),
        (4, None),
    ]
    deduplicated_df = to_deduplicated_documents(
        remove_duplicate_substrings(make_documents_df(spark, documents), window=12)
    )
    assert collect_sorted_rows(deduplicated_df) == [
        documents[0],
        (2, "x漢z"),
        (3, ""),
        (4, ""),
    ]
    assert collect_sorted_rows(pack_documents(deduplicated_df), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert to_deduplicated_documents(
        remove_duplicate_substrings(make_documents_df(spark, []))
    ).isEmpty()


def test_sample_corpus_matches_reference_sql_and_brute_force(spark, sample_dir):
    documents = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    result_df = deduplicated_substrings(spark, sample_dir)
    assert_table_equal(
        result_df, run_sql(get_job_sql(deduplicated_substrings), sample_dir)
    )
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(
            documents, 100
        )
    ]
