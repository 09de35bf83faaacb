from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perplake.llm import patience
from perplake.llm.line_dedup import (
    _Outline,
    deduplicated_lines,
    delete_lines,
    find_duplicate_lines,
)
from perplake.llm.patience import Indexed, align, find_matching_blocks
from perplake.operators import joins
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
)


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_align_matches_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(
        left[left_index] == right[right_index] for left_index, right_index in matches
    )
    assert all(
        before[0] < after[0] and before[1] < after[1]
        for before, after in pairwise(matches)
    )
    assert align(left, left) == [(i, i) for i in range(len(left))]


@settings(deadline=None, database=None)
@given(st.permutations(range(9)))
def test_align_finds_longest_common_subsequence_of_unique_items(shuffled):
    lcs_lengths = []
    for i, item in enumerate(shuffled):
        lcs_lengths.append(
            1 + max((lcs_lengths[j] for j in range(i) if shuffled[j] < item), default=0)
        )
    assert len(align(shuffled, range(9))) == max(lcs_lengths)


def reference_patience_diff(
    left: list[tuple], right: list[tuple]
) -> list[tuple[int, int]]:
    """Align two lists of (position, item) pairs with the standard recursive patience diff."""
    if not left or not right:
        return []
    if left[0][1] == right[0][1]:
        return [
            (left[0][0], right[0][0]),
            *reference_patience_diff(left[1:], right[1:]),
        ]
    if left[-1][1] == right[-1][1]:
        return [
            *reference_patience_diff(left[:-1], right[:-1]),
            (left[-1][0], right[-1][0]),
        ]
    left_items = [item for _, item in left]
    right_items = [item for _, item in right]
    chains = [[]]
    for item in (
        item
        for item in left_items
        if left_items.count(item) == right_items.count(item) == 1
    ):
        candidates = (
            chain
            for chain in reversed(chains)
            if not chain or chain[-1][1] < right_items.index(item)
        )
        chains.append(
            [
                *max(candidates, key=len),
                (left_items.index(item), right_items.index(item)),
            ]
        )
    if not (anchors := max(reversed(chains), key=len)):
        return []
    matches = [
        (left[left_index][0], right[right_index][0])
        for left_index, right_index in anchors
    ]
    for before, after in pairwise([(-1, -1), *anchors, (len(left), len(right))]):
        matches += reference_patience_diff(
            left[before[0] + 1 : after[0]], right[before[1] + 1 : after[1]]
        )
    return sorted(matches)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abcdefghij", max_size=20), st.text("abcdefghij", max_size=20))
def test_align_matches_reference_patience_diff(left, right):
    assert align(left, right) == reference_patience_diff(
        list(enumerate(left)), list(enumerate(right))
    )


def test_flags_only_aligned_lines_and_aligns_reversed_input_efficiently(monkeypatch):
    def find_copied_lines() -> list[int]:
        line_hashes = (range(1_024), [*reversed(range(1_024)), 7])
        earlier, later = (
            _Outline({"document": 0, "hashes": hashes, "sizes": [60] * len(hashes)}, 50)
            for hashes in line_hashes
        )
        return sorted(later.lines_copied_from(earlier))

    def count_and_align(left, right, within):
        lines_read.append(len(range(*within[1])) if within else len(right))
        return align(left, right, within)

    lines_read = []
    monkeypatch.setattr(patience, "align", count_and_align)
    assert find_copied_lines() == list(range(1_025))
    assert sum(lines_read) < 12 * 1_025
    monkeypatch.setattr(patience, "align", lambda *args: [])
    assert find_copied_lines() == []


def test_unique_items_anchor_alignment_and_repeated_items_extend_it():
    assert list(find_matching_blocks("p..A..Bq", "r..A..xBs.")) == [
        [1, 2, 3, 4, 5],
        [7],
    ]
    assert list(find_matching_blocks("...A", "A...")) == [[0]]


def test_indexed_sequence_is_not_rescanned_for_each_comparison():
    class HashCountingInt(int):
        reads = 0

        def __hash__(self) -> int:
            HashCountingInt.reads += 1
            return int.__hash__(self)

    indexed = Indexed(map(HashCountingInt, range(1_000)))
    HashCountingInt.reads = 0
    assert list(find_matching_blocks(indexed, [-1, 500, 501, -2])) == [[1, 2]]
    assert list(find_matching_blocks([-1, 500, 501, -2], indexed)) == [[500, 501]]
    assert HashCountingInt.reads < 10


def reference_line_dedup(texts: dict[int, str], min_block_bytes: int) -> dict[int, str]:
    """Deduplicate lines by brute force, extending a match from each occurrence of a line in every earlier document."""
    lines_by_doc = {
        doc_id: [line.strip() for line in text.encode().split(b"\n")]
        for doc_id, text in sorted(texts.items())
    }
    occurrences, result = defaultdict(list), {}
    for doc_id, lines in lines_by_doc.items():
        duplicate_positions = set()
        for start, line in enumerate(lines):
            for earlier_id, pos in occurrences[line]:
                earlier_lines = lines_by_doc[earlier_id]
                stop = start
                size = 0
                while (
                    stop < len(lines)
                    and pos < len(earlier_lines)
                    and lines[stop] == earlier_lines[pos]
                ):
                    stop, pos, size = stop + 1, pos + 1, size + len(lines[stop])
                if size >= min_block_bytes:
                    duplicate_positions.update(range(start, stop))
        for pos, line in enumerate(lines):
            occurrences[line].append((doc_id, pos))
        result[doc_id] = "\n".join(
            line
            for pos, line in enumerate(texts[doc_id].split("\n"))
            if pos not in duplicate_positions
        )
    return result


def run_line_dedup(spark, texts: dict[int, str], **options: int) -> dict[int, str]:
    documents_df = make_documents_df(spark, texts.items())
    return dict(
        collect_sorted_rows(
            delete_lines(documents_df, find_duplicate_lines(documents_df, **options)),
            "doc_id",
            "text",
        )
    )


def test_removes_lines_aligned_by_reference_diff_from_edited_copies(spark):
    rng, texts, expected = Random(19), {}, {}
    for doc_id in range(0, 60, 2):
        original = [
            f"{doc_id} {pos} {generate_text(rng, 25)}"
            for pos in range(rng.randint(1, 20))
        ]
        copy = [
            line
            for source in original
            for line in rng.choice(
                [[source], [source], [], [generate_text(rng, 25), source]]
            )
        ]
        aligned = {
            pos
            for _, pos in reference_patience_diff(
                list(enumerate(original)), list(enumerate(copy))
            )
        }
        texts |= {doc_id: "\n".join(original), doc_id + 1: "\n".join(copy)}
        expected[doc_id + 1] = "\n".join(
            line for pos, line in enumerate(copy) if pos not in aligned
        )
    assert run_line_dedup(spark, texts) == texts | expected


def test_removes_block_whose_first_occurrence_is_repeated_reordered_or_split(spark):
    rng = Random(16)
    repeated, first, second = (generate_text(rng, 60) for _ in range(3))
    upper, lower = "u" * 30, "l" * 30
    originals = {
        1: f"a\n{repeated}\nb\n{repeated}\nc",
        2: f"{first}\n{second}",
        3: upper,
        4: lower,
    }
    originals[5] = f"{upper}\n{lower}"
    blocks = dict.fromkeys(range(10, 60), repeated) | dict.fromkeys(
        range(60, 63), f"{second}\n{first}"
    )
    blocks |= {70: f"{upper}\n{lower}", 71: f"{first}\n{first}"}
    copies = {
        doc_id: f"above {doc_id}\n{block}\nbelow {doc_id}"
        for doc_id, block in blocks.items()
    }
    assert run_line_dedup(spark, originals | copies) == originals | {
        doc_id: f"above {doc_id}\nbelow {doc_id}" for doc_id in copies
    }


def test_removes_duplicate_documents_and_blocks_for_any_group_size(spark):
    documents = []
    for copies in (32, 33, 5_000):
        notice = f"notice {copies}".ljust(50, ".")
        two_line_block = f"upper line of the couplet\n\nlower line of couplet {copies}."
        block_parts = [f"third {i} of {copies}".ljust(110, ".") for i in range(3)]
        documents += [(text, text) for text in (*block_parts, notice)] + [
            (f" {notice}", "")
        ] * (copies - 1)
        for block in (
            two_line_block,
            "\n".join(block_parts),
            f"single line of {copies}".ljust(120, "."),
        ):
            for copy_index in range(copies):
                title = f"page {len(documents)}"
                is_first = copy_index == 0 and block_parts[0] not in block
                documents.append(
                    (f"{title}\n{block}", f"{title}\n{block}" if is_first else title)
                )
    before, after = (dict(enumerate(texts)) for texts in zip(*documents, strict=True))
    assert run_line_dedup(spark, before) == after


@pytest.mark.parametrize("rare", [1, 12, 1_000])
def test_shuffled_and_repeated_lines_match_brute_force(spark, rare):
    rng = Random(17)
    pool = ["", *(generate_text(rng, rng.randint(1, 14)) for _ in range(60))]
    weights = [1 / rank for rank in range(1, len(pool) + 1)]
    texts = {
        doc_id: "\n".join(rng.choices(pool, weights, k=rng.randint(1, 12)))
        for doc_id in range(300)
    }
    deduplicated = run_line_dedup(
        spark, texts, max_rare_holders=rare, min_block_bytes=40
    )
    assert deduplicated == reference_line_dedup(texts, 40) != texts


def test_deduplicates_handwritten_examples(spark):
    rng = Random(3)
    first, second, unique_line, footer = (generate_text(rng, 15) for _ in range(4))
    passage = generate_text(rng, 60)
    documents = {
        1: (f"{first}\n\nshort\n{second}", f"{first}\n\nshort\n{second}"),
        2: (f"{unique_line}\n  {first}\r\n\nshort\nend", f"{unique_line}\nend"),
        3: ("short\nunrelated", "short\nunrelated"),
        4: (f"{first}\n\nshort\n{second}", ""),
        10: (f"page\n{footer}", f"page\n{footer}"),
        **{
            doc_id: (f"page {doc_id}\n{footer}", f"page {doc_id}")
            for doc_id in range(11, 60)
        },
        100: (f"copy\n{passage}", f"copy\n{passage}"),
        **{
            doc_id: (f"copy {doc_id}\n{passage}", f"copy {doc_id}")
            for doc_id in range(101, 400)
        },
    }
    documents_df = make_documents_df(
        spark, [(doc_id, before) for doc_id, (before, _) in documents.items()]
    )
    deduplicated_df = delete_lines(documents_df, find_duplicate_lines(documents_df))
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, after) for doc_id, (_, after) in documents.items()
    ]


def test_random_overlaps_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    rng = Random(4)
    pool = ["", *(generate_text(rng, rng.randint(1, 6)) for _ in range(150))]

    def sample_lines() -> list[str]:
        return (
            pool[rng.randrange(150) :][: rng.randint(0, 5)] + pool[: rng.randint(0, 3)]
        )

    texts = {
        doc_id: "\n".join(sample_lines() + sample_lines() + sample_lines())
        for doc_id in range(120)
    }
    documents_df = make_documents_df(spark, texts.items())
    duplicates_df = find_duplicate_lines(
        documents_df, max_rare_holders=5, min_block_bytes=30
    )
    expected = reference_line_dedup(texts, 30)
    assert (
        collect_sorted_rows(delete_lines(documents_df, duplicates_df), "doc_id", "text")
        == sorted(expected.items())
        != sorted(texts.items())
    )


@pytest.mark.parametrize("anthology_id", [-1, 2_001, 10**6])
def test_keeps_first_occurrences_when_comparisons_with_a_large_document_are_split(
    spark, anthology_id
):
    rng = Random(5)
    shared_lines = [f"{generate_text(rng, 20)} {i}" for i in range(700)]
    texts = {
        2 * i: f"reprint {i}\n{shared_lines[i % 700]}\nthe end"
        for i in range(600, 2_100)
    }
    texts[anthology_id] = "\n".join(shared_lines)
    first_doc_by_line = {
        line: doc_id
        for doc_id in sorted(texts, reverse=True)
        for line in texts[doc_id].split("\n")
    }
    documents_df = make_documents_df(spark, texts.items())
    deduplicated = dict(
        collect_sorted_rows(
            delete_lines(
                documents_df, find_duplicate_lines(documents_df, meeting_lines=1)
            ),
            "doc_id",
            "text",
        )
    )
    assert deduplicated == reference_line_dedup(texts, 50)
    retained = [
        (line, doc_id)
        for doc_id, text in deduplicated.items()
        for line in text.split("\n")
        if line in shared_lines
    ]
    assert sorted(retained) == sorted(
        (line, first_doc_by_line[line]) for line in shared_lines
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicate_text = dict(make_edge_case_documents())[-5]
    for documents in (make_edge_case_documents(), []):
        documents_df = make_documents_df(spark, documents)
        assert collect_sorted_rows(
            delete_lines(documents_df, find_duplicate_lines(documents_df), "lines"),
            "doc_id",
            "text",
            "lines",
        ) == sort_rows(
            (
                (doc_id, "", [0])
                if text == duplicate_text and doc_id != -5
                else (doc_id, text, [])
            )
            for doc_id, text in documents
        )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    result = collect_sorted_rows(
        deduplicated_lines(spark, sample_dir), "doc_id", "text"
    )
    assert dict(result) == reference_line_dedup(texts, 50)
