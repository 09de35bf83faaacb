"""All chat turns in these tests are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from perplake.llm import prefix_trie
from perplake.llm.corpus import MAX_ID
from perplake.llm.prefix_trie import (
    build_prefix_trie,
    drop_prefix_duplicates,
    with_last_turns,
)
from perplake.operators import joins
from perplake.workspace import materialize
from tests.builders import make_df, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def hash_ids(ids) -> str:
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        saved_words = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode().split())
            for node in subtree
            if node
        )
        parent_id = min(ids_by_prefix[prefix[:-1]]) if prefix else None
        n_leaves = sum(not child_counts[node] for node in subtree)
        ends_hash = hash_ids(
            conv_id
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        nodes.append(
            (
                min(conv_ids),
                len(prefix),
                parent_id,
                len(conv_ids),
                child_counts[prefix],
                n_leaves,
                saved_words,
                ends_hash,
            )
        )
    return sorted(nodes)


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_trie_matches_reference_for_any_block_size(unmerged, monkeypatch, block_turns):
    if block_turns == 3:
        monkeypatch.setattr(prefix_trie, "SPAN", 2)
        monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 0)
    rng = Random(block_turns)
    conversations = {-70: []}
    turn_pool = [
        ("user", "hi there"),
        ("bot", "hi there"),
        ("", ""),
        ("use", "rhi there"),
        ("bot", " a\x0bb c\n"),
    ]
    for conv_id in rng.sample(range(-60, 60), 90):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(30)]
        conversations[conv_id] = prefix + rng.choices(
            turn_pool, k=rng.choice((0, 0, 1, 2, 8))
        )
    rows = [
        (conv_id, 3 * pos - 9 if pos else None, role or None, text or None)
        for conv_id, turns in conversations.items()
        for pos, (role, text) in enumerate(turns)
    ]
    turns_df = make_df(unmerged, TURN_SCHEMA, rng.sample(rows, len(rows))).repartition(
        3
    )
    trie_df = build_prefix_trie(
        turns_df,
        make_df(unmerged, "conv_id bigint", zip(conversations)),
        block_turns=block_turns,
    )
    assert collect_sorted_rows(trie_df) == build_reference_trie(conversations)


def test_handles_duplicate_rows_ties_null_ids_long_texts_and_conflicting_columns(spark):
    long_turn = ("user", "word " * 500_000)
    rows = [
        (1, 0, *long_turn),
        (1, 0, *long_turn),
        (None, None, *long_turn),
        (MAX_ID - 1, 5, *long_turn),
    ]
    conflicting_columns = (
        "depth",
        "_place",
        "_span",
        "block",
        "level",
        "node",
        "words",
        "high",
        "id",
        "turn_1",
    )
    turns_df = make_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", *(f"'extra' AS {name}" for name in conflicting_columns)
    )
    assert collect_sorted_rows(build_prefix_trie(turns_df)) == build_reference_trie(
        {1: [long_turn, long_turn], MAX_ID: [long_turn], MAX_ID - 1: [long_turn]}
    )

    tied_df = make_df(
        spark,
        TURN_SCHEMA,
        [
            (1, 0, "user", "a"),
            (1, 0, "user", "b"),
            (2, 4, "user", "b"),
            (2, 4, "user", "a"),
        ],
    )
    assert collect_sorted_rows(build_prefix_trie(tied_df), "depth", "n_convs") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_handles_long_conversation_with_heavily_duplicated_prefix(spark):
    length = 3 * prefix_trie.SPAN
    turns_df = spark.range(length).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    trie_df = build_prefix_trie(
        turns_df.union(turns_df.selectExpr("turn + 1", "0", "role", "text"))
    )
    assert collect_sorted_rows(trie_df) == [
        (0, 0, None, length + 1, 1, 1, 2 * length, hash_ids([])),
        (0, 1, 0, length + 1, 1, 1, 2 * length, hash_ids(range(1, length + 1))),
        *((0, depth, 0, 1, 1, 1, 0, hash_ids([])) for depth in range(2, length)),
        (0, length, 0, 1, 0, 1, 0, hash_ids([0])),
    ]


def test_nodes_represent_each_prefix_once_and_dedup_keeps_maximal_conversations(spark):
    rng, conversations = Random(7), {}
    turn_pool = [("user", "hi"), ("bot", "hi"), ("", ""), ("bot", "go on " * 2_000)]
    for conv_id in [*rng.sample(range(100), 40), None]:
        prefix = rng.choice([(), *conversations.values()])[: rng.randrange(14)]
        conversations[conv_id] = (
            *prefix,
            *rng.choices(turn_pool, k=rng.choice((0, 1, 6)) or not prefix),
        )
    conversations[None] += (("user", "without an id"),)
    rows = [
        (conv_id, pos, role or None, text or None)
        for conv_id, turns in conversations.items()
        for pos, (role, text) in enumerate(turns)
    ]
    turns_df = make_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "'extra' AS depth", "'extra' AS _length"
    )
    trie_df = materialize(build_prefix_trie(turns_df))

    prefix_by_node = {}
    for node in with_last_turns(trie_df, turns_df).orderBy("depth").collect():
        parent_prefix = prefix_by_node.get((node.parent_conv_id, node.depth - 1))
        prefix_by_node[node.conv_id, node.depth] = (
            () if node.role is None else (*parent_prefix, (node.role, node.text))
        )
    proper_prefixes = {
        turns[:depth] for turns in conversations.values() for depth in range(len(turns))
    }
    assert sorted(prefix_by_node.values()) == sorted(
        proper_prefixes | set(conversations.values())
    )

    descending_ids = sorted(
        conversations,
        key=lambda conv_id: MAX_ID if conv_id is None else conv_id,
        reverse=True,
    )
    maximal_ids = {
        conversations[conv_id]: conv_id
        for conv_id in descending_ids
        if conversations[conv_id] not in proper_prefixes
    }
    assert 1 < len(maximal_ids) < len(set(conversations.values())) < len(conversations)
    assert collect_sorted_rows(drop_prefix_duplicates(turns_df, trie_df)) == [
        row for row in collect_sorted_rows(turns_df) if row[0] in maximal_ids.values()
    ]


def test_empty_input_produces_empty_trie(spark):
    trie_df = build_prefix_trie(turns_df := make_df(spark, TURN_SCHEMA, []))
    assert (
        trie_df.isEmpty()
        and with_last_turns(trie_df, turns_df).isEmpty()
        and drop_prefix_duplicates(turns_df, trie_df).isEmpty()
    )
    assert {dtype for name, dtype in trie_df.dtypes if name != "ends_sha256"} == {
        "bigint"
    }
