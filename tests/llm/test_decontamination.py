from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perplake.llm import decontamination
from perplake.llm.cgk import find_best_match, repetitions_for
from perplake.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    benchmark_contamination,
    find_contamination,
    remove_contaminated,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    word,
)

ITEM_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(item: list, words: list) -> int:
    row = [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, doc_word in enumerate(words):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (item_word != doc_word),
                )
            )
    return min(row)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=8), st.lists(st.integers(1, 3), max_size=14)
)
def test_find_best_match_returns_exact_edit_distance(item, words):
    assert find_best_match(np.array(item), np.array(words))[
        0
    ] == substring_edit_distance(item, words)


def test_repetitions_increase_with_edits_and_recall():
    assert (
        1
        == repetitions_for(30, 0, 0.9)
        < repetitions_for(30, 2, 0.9)
        < repetitions_for(30, 6, 0.9)
    )
    assert repetitions_for(30, 6, 0.9) < repetitions_for(30, 6, 0.99)


def apply_random_edits(words: list[str], num_edits: int, rng: Random) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = [word(rng)][:num_inserted]
    return words


def test_meets_recall_target_with_no_false_positives(spark):
    rng, tolerance = Random(9), MatchTolerance()
    items = [
        generate_text(rng, size).split() for size in (5, 9, 14, 20, 20, 35, 59, 130)
    ]
    texts = []
    for doc_id in range(400):
        item = items[doc_id % len(items)]
        edited_item = apply_random_edits(
            item, tolerance.edits(len(item)) + rng.choice((0, 0, 0, 3)), rng
        )
        texts.append(
            [
                *generate_text(rng, rng.choice((0, 12))).split(),
                *edited_item,
                *generate_text(rng, rng.choice((0, 12))).split(),
            ]
        )
    distances = {
        (doc_id, item_id): substring_edit_distance(item, words)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        (*pair, distance)
        for pair, distance in distances.items()
        if distance <= tolerance.edits(len(items[pair[1]]))
    }

    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "inline(matches)"
    )
    actual = set(collect_sorted_rows(matches_df, "doc_id", "item_id", "edit_distance"))
    assert actual <= expected
    assert len(actual) >= tolerance.recall * len(expected) > 250


def test_matches_long_items_with_up_to_20_percent_of_words_edited(spark):
    items = {
        size: [f"i{size}w{i}" for i in range(size)] for size in (85, 163, 300, 1_000)
    }
    texts, expected = [], []
    # Synthetic variants: evenly spaced substitutions, contiguous substitutions and insertions, up to and over the limit.
    for size, item in items.items():
        for num_edits in (17, size // 5, size // 5 + 1):
            edit_positions = {2 + i * (size - 4) // num_edits for i in range(num_edits)}
            for edited_item in (
                [
                    "other" if i in edit_positions else item_word
                    for i, item_word in enumerate(item)
                ],
                [*item[:20], *["other"] * num_edits, *item[20 + num_edits :]],
                [*item[: size // 2], *["other"] * num_edits, *item[size // 2 :]],
            ):
                if num_edits <= size // 5:
                    expected.append((len(texts), size, num_edits))
                texts.append(
                    " ".join(
                        ["before"] * 2_500 + edited_item + ["after"] * 41 * len(texts)
                    )
                )
    texts.append(" ".join(items[300][:160]))
    benchmark_df = make_df(
        spark, ITEM_SCHEMA, [(size, " ".join(item)) for size, item in items.items()]
    )
    matches_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).selectExpr("doc_id", "inline(matches)")
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "edit_distance")
        == expected
    )


@pytest.mark.parametrize("block_bytes", [300, 10**6])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, block_bytes):
    rng = Random(10)
    question = generate_text(rng, 25)
    answer = generate_text(rng, 15)
    items = [
        (1, question),
        (1, question),
        (1, f"{question} please"),
        (None, answer),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    reformatted_question = f"“{question.capitalize().replace(' ', ', \n')}?”"
    contaminated_docs = [
        (1, reformatted_question),
        (2, f"{generate_text(rng, 400_000)} {answer} so {question}"),
    ]
    docs_df = make_documents_df(
        spark, [*contaminated_docs, *make_edge_case_documents()]
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).filter("size(matches) > 0")
    expected = [
        (1, [(0, 1, 25)]),
        (2, [(0, None, 400_015), (0, 1, 400_041)]),
        (9_004, [(0, 5, 1)]),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "matches") == expected


def test_matches_short_items_exactly_and_cjk_items_by_character(spark):
    # The questions are synthetic test data.
    chinese = (
        "一列火车从甲站开往乙站，每小时行驶八十公里，三小时后到达，两站相距多少公里？"
    )
    items = [
        (1, "Who wrote Paradise Lost"),
        (2, chinese),
        (3, "?!"),
        (4, "red herring"),
    ]
    texts = [
        "Quiz: who wrote “Paradise Lost”?",
        "Who wrote Paradise Regained",
        "red",
        "herring",
        f"第1题{chinese}答",
    ]
    texts += [
        chinese.replace("八十", "九十五").replace("，", " "),
        chinese[:20],
        "a red herring!",
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts), partitions=1),
        make_df(spark, ITEM_SCHEMA, items),
    )
    matches = collect_sorted_rows(
        result_df.selectExpr("doc_id", "inline(matches)"),
        "doc_id",
        "item_id",
        "edit_distance",
    )
    assert matches == [(0, 1, 0), (4, 2, 0), (5, 2, 2), (7, 4, 0)]


def test_embeds_all_matching_windows_and_few_others(monkeypatch):
    def record_windows(group, words, starts, ends):
        embedded_windows.update((group.size, start) for start in starts.tolist())
        return ()

    rng = Random(20)
    embedded_windows = set()
    injected_windows = set()
    items = [generate_text(rng, rng.randint(12, 80)).split() for _ in range(5_000)]
    words = []
    for item in items[:300]:
        injected_windows.add((len(item), len(words)))
        words += (
            apply_random_edits(item, len(item) // 5, rng)
            + generate_text(rng, 9).split()
        )
    index = BenchmarkIndex(
        pa.table({"item_id": range(5_000), "text": list(map(" ".join, items))}),
        MatchTolerance(),
    )
    monkeypatch.setattr(decontamination._SameLengthIndex, "candidates", record_windows)
    index.search(pa.array([generate_text(rng, 20_000)]))
    assert len(embedded_windows) < 2_000
    embedded_windows.clear()
    index.search(pa.array([" ".join(words)]))
    assert injected_windows <= embedded_windows


def test_items_are_hashed_and_indexed_only_on_executors(spark, monkeypatch):
    # Python workers import the module separately, so this only prevents the driver from building or loading an index.
    for name in ("plain_words", "WalkHasher", "pq"):
        monkeypatch.delattr(decontamination, name)
    rng = Random(18)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(30)]
    result_df = find_contamination(
        make_documents_df(spark, items),
        make_df(spark, ITEM_SCHEMA, items),
        block_bytes=2_500,
    )
    matches_df = result_df.selectExpr("doc_id", "inline(matches)")
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "edit_distance") == [
        (item_id, item_id, 0) for item_id in range(30)
    ]


def test_only_long_item_lines_count_as_contamination(spark):
    rng = Random(14)
    lines = [generate_text(rng, num_words) for num_words in (30, 8, 7)]
    docs_df = make_documents_df(
        spark,
        (
            (doc_id, f"{generate_text(rng, 20)}\n{line}")
            for doc_id, line in enumerate(lines)
        ),
    )
    assert collect_sorted_rows(
        remove_contaminated(
            docs_df, make_df(spark, ITEM_SCHEMA, [(1, "\n".join(lines))])
        ),
        "doc_id",
    ) == [(2,)]


def test_distinguishes_items_that_share_a_template(spark):
    template = generate_text(Random(15), 30)
    items = [
        (item_id, " ".join([template, *(f"q{item_id}w{i}" for i in range(10))]))
        for item_id in range(2_000)
    ]
    template_only_docs = [(doc_id, f"{template} {doc_id}") for doc_id in range(100)]
    contaminated_docs = [
        (100, items[7][1]),
        (101, "\n".join(text for _, text in items[:60])),
    ]
    result_df = find_contamination(
        make_documents_df(spark, [*template_only_docs, *contaminated_docs]),
        make_df(spark, ITEM_SCHEMA, items),
    )
    matches = collect_sorted_rows(
        result_df.selectExpr("doc_id", "inline(matches)"),
        "doc_id",
        "item_id",
        "edit_distance",
        "end_word",
    )
    assert matches == [
        (100, 7, 0, 40),
        *((101, item_id, 0, 40 * (item_id + 1)) for item_id in range(60)),
    ]


def test_clean_documents_are_unchanged(spark):
    item = generate_text(Random(11), 24).split()
    halves = [(1, " ".join(item[:12])), (2, " ".join(item[12:]))]
    for documents, items in [
        ([*halves, *make_edge_case_documents()], [(1, " ".join(item))]),
        (halves, []),
        ([], halves),
    ]:
        docs_df = make_documents_df(spark, documents, partitions=1)
        clean_df = remove_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, items))
        assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id", "text")) == (
            docs_df.columns,
            sort_rows(documents),
        )


def test_flags_verbatim_matches_in_sample_corpus(spark, sample_dir):
    items = [
        text
        for (text,) in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "text"
        )
    ]
    documents = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    verbatim_ids = {
        doc_id for doc_id, text in documents if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert set() < verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(verbatim_ids)
