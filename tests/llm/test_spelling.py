import re
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest

from perplake.llm import pivotal
from perplake.llm.pivotal import choose_pivots, find_one_edit_pairs
from perplake.llm.spelling import group_variants, normalize_spelling, extract_words
from perplake.operators import joins
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import sort_rows, make_edge_case_documents, make_documents_df


def edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [
        (word[:position], word[position + num_deleted :])
        for position in range(len(word) + 1)
        for num_deleted in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    } - {word}


def reference_spelling_groups(counts: Counter) -> list[tuple]:
    """Compute the expected spelling groups by enumerating every single-character edit of each word."""
    vocabulary = {
        word: count for word, count in counts.items() if len(word) >= 5 and count >= 3
    }
    alphabet = set("".join(vocabulary))
    neighbours = {
        word: sorted(
            edits(word, alphabet) & vocabulary.keys(),
            key=lambda candidate: (-vocabulary[candidate], candidate),
        )
        for word in vocabulary
    }
    corrections = {
        word: candidates[0]
        for word, candidates in neighbours.items()
        if candidates and vocabulary[candidates[0]] >= 2 * vocabulary[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            vocabulary[word],
            len(neighbours[word]),
            vocabulary.get(corrections.get(word)),
        )
        for word in sorted(vocabulary)
    ]


def test_pivots_are_minimum_weight_disjoint_bigrams():
    rng = np.random.default_rng(1)
    positions = rng.random((300, 6)).argsort()[:, :3]
    weights = rng.integers(1, 9, (300, 3))
    for row_positions, row_weights, (first, second) in zip(
        positions, weights, choose_pivots(positions, weights), strict=True
    ):
        disjoint_pair_weights = [
            row_weights[i] + row_weights[j]
            for i, j in permutations(range(3), 2)
            if row_positions[i] + 2 <= row_positions[j]
        ]
        assert row_positions[first] + 2 <= row_positions[second] and row_weights[
            first
        ] + row_weights[second] == min(disjoint_pair_weights)


@pytest.mark.parametrize("max_bucket_entries", [40, pivotal.MAX_BUCKET_ENTRIES])
def test_finds_each_one_edit_pair_once_regardless_of_bucket_splits(
    unmerged, max_bucket_entries
):
    rng = Random(2)
    words = {
        "".join(rng.choices("aaabbéšɡ", k=rng.randint(4, 9))) for _ in range(3_000)
    }
    words |= {
        "xqzw" + "".join(rng.choices("abc", k=rng.randint(4, 6))) for _ in range(1_500)
    }
    words_df = make_df(
        unmerged, "word string, n long", ((word, 1) for word in words)
    ).repartition(3)
    actual = sorted(
        tuple(sorted(pair))
        for pair in collect_sorted_rows(
            find_one_edit_pairs(words_df, max_bucket_entries), "word", "other"
        )
    )
    alphabet = set("".join(words))
    assert actual == sorted(
        (word, other)
        for word in words
        for other in edits(word, alphabet) & words
        if word < other
    )


def test_group_variants_matches_hand_computed_example(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colon": 12,
        "colos": 6,
        "Solos": 3,
        "ÉCOLE": 3,
        "école": 5,
        "colo": 99,
    }
    text = ",".join(
        word for word, count in (counts | {"colors": 2}).items() for _ in range(count)
    )
    assert collect_sorted_rows(
        group_variants(extract_words(make_documents_df(spark, [(1, text)])))
    ) == [
        ("colon", None, "colon", 12, 2, None),
        ("color", "colour", "colour", 12, 3, 24),
        ("colos", "colon", "colon", 6, 3, 12),
        ("colour", None, "colour", 24, 1, None),
        ("solos", "colos", "colon", 3, 1, 6),
        ("École", None, "École", 3, 1, None),
        ("école", None, "école", 5, 1, None),
    ]


def test_handles_edge_case_documents_and_long_correction_chain(spark):
    chain_documents = [
        (length, " ".join(["z" * length] * 3 * 2 ** (length - 5)))
        for length in range(5, 16)
    ]
    documents = [*make_edge_case_documents(), *chain_documents]
    tokens = (
        token
        for _, text in documents
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    expected = reference_spelling_groups(
        Counter(token.encode().lower().decode() for token in tokens)
    )
    assert ("z" * 5, "z" * 6, "z" * 15, 3, 1, 6) in expected
    assert (
        collect_sorted_rows(
            group_variants(extract_words(make_documents_df(spark, documents)))
        )
        == expected
    )


def test_words_longer_than_batch_size_are_compared_in_full(spark):
    half_word = "ab" * 600_000
    documents = [
        *[(1, half_word * 2)] * 2,
        (2, f"{half_word}c{half_word}"),
        (3, f"c{half_word}{half_word}c"),
    ]
    groups_df = group_variants(
        extract_words(make_documents_df(spark, documents)), min_count=1
    )
    assert collect_sorted_rows(
        groups_df.selectExpr("length(word) - length(root)", "n_near")
    ) == [(0, 0), (0, 1), (1, 1)]


@pytest.mark.parametrize("max_lookup_bytes", [0, joins.MAX_LOOKUP_BYTES])
def test_normalize_spelling_replaces_only_whole_words_and_preserves_case(
    spark, monkeypatch, max_lookup_bytes
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    word_roots = [
        ("colur", "colour"),
        ("colur", "dolur"),
        ("écle", "école"),
        ("colour", "colour"),
        (None, "x"),
        ("y", None),
    ]
    # The typos are intentional test data.
    input_text = "Colur,\tCOLUR7colur colurs cOLour écle ǩy\n"
    expected_text = "Colour,\tCOLOUR7colour colurs cOLour école ǩy\n"

    def make_corpus(text: str) -> list:
        return [
            *make_edge_case_documents(),
            (1, text),
            (1, text),
            (None, text),
            (-5, text * 60_000),
        ]

    documents_df = make_documents_df(spark, make_corpus(input_text))
    groups_df = make_df(spark, "word string, root string", word_roots)
    documents_df = documents_df.select("doc_id", "text").selectExpr(
        "*", *(f"1 AS {name}" for name in ("word", "root", "_roots"))
    )
    normalized_df = normalize_spelling(documents_df, groups_df)
    assert normalized_df.columns == documents_df.columns
    assert collect_sorted_rows(normalized_df, "doc_id", "text") == sort_rows(
        make_corpus(expected_text)
    )
    assert normalize_spelling(documents_df.limit(0), groups_df).isEmpty()


def test_normalized_corpus_contains_only_roots_with_merged_counts(spark):
    documents_df = make_documents_df(
        spark,
        list(
            enumerate(["colour"] * 12 + ["Color"] * 6 + ["colon."] * 3 + ["other"] * 3)
        ),
    )
    normalized_df = normalize_spelling(
        documents_df, group_variants(extract_words(documents_df))
    )
    assert collect_sorted_rows(
        extract_words(normalized_df).groupBy("word").count()
    ) == [("colour", 21), ("other", 3)]


def test_group_variants_handles_empty_input_and_rejects_small_min_length(spark):
    occurrences_df = extract_words(make_documents_df(spark, []))
    assert group_variants(occurrences_df).isEmpty()
    with pytest.raises(ValueError, match="two disjoint bigrams"):
        group_variants(occurrences_df, min_length=3)
