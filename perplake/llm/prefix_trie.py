"""Build a prefix trie over conversation turns to measure the savings from caching or training each prefix once.

Each conversation is pivoted into a row with one turn id per column. A ROLLUP over these columns aggregates all prefixes
at once, and `grouping_id` gives their lengths. Longer conversations are split into multiple rows (*blocks*), each keyed
by the node at which the previous block ends.

A turn id is a 27-digit hash of the turn's depth, role and text, and a node id is the sum of the turn ids on its path.
A block's key is therefore a running sum, and all blocks go through the same ROLLUP regardless of conversation length.
No text is shuffled, and the conversations that share a hot node are only ever aggregated.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    grouping_id,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    xxhash64,
)

from perplake.llm.corpus import (
    Batches,
    WorkingTable,
    join_lookup,
    id_or_max,
    map_batches,
    read_table,
    text_or_empty,
)
from perplake.operators.joins import (
    union_by_name,
    adaptive_lookup_join,
    unique_column_name,
)
from perplake.operators.running import with_running_aggregates

BLOCK_TURNS = 8
# Approximate chunk size per task: consecutive turns or blocks of one conversation, or conversation ids of one node.
SPAN = 4_096
BATCH_ROWS = 10_000
NODE_TYPE = "decimal(38,0)"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_KEY = ["conv_id", "block"]
SUBTREE_SUMS = ("n_leaves", "saved_tokens")


def with_depth(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add each turn's 1-based `depth` in its conversation, ordered by `turn` (nulls first), then `tie_breakers`."""
    keyed = turns.withColumns(
        {
            "_place": struct("turn", *tie_breakers, monotonically_increasing_id()),
            "depth": lit(1),
        }
    )
    span = expr(f"turn DIV {SPAN}")
    return with_running_aggregates(
        keyed, ["conv_id"], "_place", sums={"depth": "depth"}, span=span
    ).drop("_place")


def _number_and_hash_turns(turns: DataFrame, *columns: Column) -> DataFrame:
    """Return each turn's `conv_id`, `depth`, the `high` and `low` hashes of its role and text, and any `columns`."""
    hashes = (
        xxhash64(lit(half), text_or_empty("role"), text_or_empty()).alias(half)
        for half in ("high", "low")
    )
    return with_depth(
        turns.select(id_or_max("conv_id").alias("conv_id"), "turn", *hashes, *columns),
        "high",
        "low",
    )


def _with_running_sums(
    blocks: DataFrame, order_expr: str, sums: dict[str, str]
) -> DataFrame:
    """Add running `sums` over each conversation's blocks, ordered by the SQL expression `order_expr`."""
    ordered = blocks.withColumn("_order", expr(order_expr))
    return with_running_aggregates(
        ordered, ["conv_id"], "_order", sums=sums, span=expr(f"_order DIV {SPAN}")
    ).drop("_order")


def _blocks(
    turns: DataFrame, conversations: DataFrame | None, columns: Sequence[str]
) -> WorkingTable:
    """Pivot turns into one row per conversation `block`, with turn ids, `words` counts and the preceding node `prior`.

    `length` counts the block's turns plus the first turn of the next block, to show that the conversation continues.
    """
    width = len(columns)
    hashed = _number_and_hash_turns(
        turns,
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    high = "pmod(xxhash64(high, depth), 1000000000)"
    low = "pmod(xxhash64(low, depth), 1000000000000000000)"
    positioned = hashed.selectExpr(
        "conv_id",
        "words",
        f"CAST({high} * 1000000000000000000BD + {low} AS decimal(27,0)) AS id",
        f"explode(array_distinct(array((depth - 1) DIV {width}, greatest(depth - 2, 0) DIV {width}))) AS block",
        "depth",
    ).withColumn("level", expr(f"depth - block * {width}"))
    if conversations is not None:
        positioned = union_by_name(
            [
                positioned,
                conversations.select(
                    id_or_max("conv_id").alias("conv_id"), expr("0L AS block")
                ),
            ]
        )

    def pivot_by_level(name: str) -> list[Column]:
        return [
            expr(f"max({name}) FILTER (WHERE level = {level})")
            for level in range(1, width + 1)
        ]

    pivoted = positioned.groupBy(*BLOCK_KEY).agg(
        *(
            turn_id.alias(name)
            for turn_id, name in zip(pivot_by_level("id"), columns, strict=True)
        ),
        array(lit(0), *pivot_by_level("words")).alias("words"),
        count("id").alias("length"),
        expr(
            f"CAST(coalesce(sum(id) FILTER (WHERE level <= {width}), 0) AS {NODE_TYPE}) AS ids"
        ),
    )
    unkeyed = WorkingTable(pivoted, "turn-blocks")
    keyed = _with_running_sums(unkeyed.rows, "block", {"prior": "ids"}).withColumn(
        "prior", col("prior") - col("ids")
    )
    return WorkingTable(keyed, "keyed-turn-blocks", replaces=unkeyed)


def _aggregate_by_node(
    blocks: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` over each `node`'s conversations, with its `block`, `level` in the block and `last` turn."""
    rolled_up = blocks.rollup("block", "prior", *columns).agg(
        grouping_id().alias("level"), *aggregates
    )
    with_level = rolled_up.withColumn("level", len(columns) - bit_count("level"))
    node_id = sum((coalesce(name, lit(0)) for name in columns), col("prior"))
    nodes = with_level.withColumns(
        {"node": node_id, "last": get(array(*columns), col("level") - 1)}
    )
    # Level 0 of a later block duplicates the previous block's last node, and a null turn is past the conversation's end.
    return nodes.filter("last IS NOT NULL OR (level = 0 AND block = 0)").drop(
        "prior", *columns
    )


def _build_nodes(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each node with its `parent`, its lowest `conv_id` and its own contribution to the subtree sums."""
    aggregates = (
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        "max(length) AS length",
    )
    word_counts = array(
        *(F.max(col("words")[level]) for level in range(len(columns) + 1))
    ).alias("words")
    return _aggregate_by_node(
        blocks, columns, *map(expr, aggregates), word_counts
    ).selectExpr(
        "node",
        "node - last AS parent",
        *BLOCK_KEY,
        "level",
        "n_convs",
        "bigint(length = level) AS n_leaves",
        "(n_convs - 1) * words[level] AS saved_tokens",
    )


def _subtree_sums(
    blocks: DataFrame, nodes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the `SUBTREE_SUMS` for each node.

    Each node's contribution is attributed to its lowest `conv_id`. A subtree's sum is then the total attributed to its
    root's conversations at that depth or deeper. This is again a sum over conversations, so a second ROLLUP computes it.
    """
    levels = range(len(columns) + 1)
    prefix_sums = (
        f"sum({name}) FILTER (WHERE level < {level}) AS {name}_{level}"
        for name in SUBTREE_SUMS
        for level in levels
    )
    block_totals = nodes.groupBy(*BLOCK_KEY).agg(
        *(F.sum(name).alias(name) for name in SUBTREE_SUMS), *map(expr, prefix_sums)
    )
    suffix_sums = _with_running_sums(
        blocks.join(block_totals, BLOCK_KEY, "left"),
        "-block",
        {name: name for name in SUBTREE_SUMS},
    )
    sums = (
        array(
            *(expr(f"sum({name} - coalesce({name}_{level}, 0))") for level in levels)
        ).alias(name)
        for name in SUBTREE_SUMS
    )
    return _aggregate_by_node(suffix_sums, columns, *sums).selectExpr(
        "node", *(f"{name}[level] AS {name}" for name in SUBTREE_SUMS)
    )


def _hash_terminal_batches(batches: Batches) -> Batches:
    """Hash each node's id list incrementally, one chunk at a time. Rows must be sorted by node and then by chunk."""

    def iter_digests() -> Iterator[tuple]:
        columns = (
            (batch["node"].to_pylist(), batch["ids"].to_pylist()) for batch in batches
        )
        rows = (row for nodes, ids in columns for row in zip(nodes, ids, strict=True))
        for node, chunks in groupby(rows, key=itemgetter(0)):
            digest = sha256(next(chunks)[1].encode())
            for _, ids in chunks:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    schema = pa.schema({"node": pa.decimal128(38), "ends_sha256": pa.string()})
    return (
        pa.record_batch([*zip(*rows, strict=True)], schema)
        for rows in batched(iter_digests(), BATCH_ROWS)
    )


def _terminal_node_hashes(blocks: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each node at which a conversation ends."""
    terminal_nodes = blocks.groupBy("conv_id").agg(F.sum("ids").alias("node"))
    id_list = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    chunks = terminal_nodes.groupBy("node", expr(f"conv_id DIV {SPAN} AS stretch")).agg(
        id_list.alias("ids")
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "stretch")
    return map_batches(
        sorted_chunks, _hash_terminal_batches, f"node {NODE_TYPE}, ends_sha256 string"
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Return one row per distinct conversation prefix (a sequence of role and text), including the empty prefix.

    `turns` has `conv_id`, `turn`, `role` and `text`; `conversations` may add the `conv_id` of conversations without
    turns. A node is identified by its `depth` and the lowest `conv_id` among the conversations that share its prefix;
    `parent_conv_id` identifies its parent the same way. Each row counts the node's conversations, its children and the
    leaves of its subtree. `saved_tokens` is the number of words that prefix sharing saves in the subtree: the words of
    each node's last turn, for all but one of its conversations. `ends_sha256` hashes the ascending, comma-separated ids
    of the conversations that end at the node.

    A null role or text is treated as empty, and a null id as the maximum id. Rows with the same `turn`, including
    duplicates, are separate turns, ordered by content hash. Other columns are ignored, and the result is empty if there
    are no conversations. `block_turns` does not affect the result.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be positive")
    columns = [f"turn_{level}" for level in range(1, block_turns + 1)]
    blocks = _blocks(turns, conversations, columns).rows
    nodes = WorkingTable(_build_nodes(blocks, columns), "trie-nodes").rows

    # A parent's lowest conv_id can only differ from its child's if several conversations share the parent.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    trie = adaptive_lookup_join(
        nodes, shared_parents, ["parent"], spread_by=["node"]
    ).selectExpr(
        "node",
        "conv_id",
        f"block * {block_turns} + level AS depth",
        "nvl2(parent, coalesce(parent_conv_id, conv_id), NULL) AS parent_conv_id",
        "n_convs",
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    for node_stats in (
        child_counts,
        _subtree_sums(blocks, nodes, columns),
        _terminal_node_hashes(blocks),
    ):
        trie = trie.join(node_stats, "node", "left")
    return trie.fillna({"n_children": 0, "ends_sha256": sha256().hexdigest()}).drop(
        "node"
    )


def with_last_turns(trie: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn to a trie built from `turns`. Both are null for the root.

    The full trie then stores each shared turn once, and a node's prefix can be reconstructed from its ancestors. A
    turn's null role or text becomes an empty string.
    """
    texts = _number_and_hash_turns(
        turns, *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )
    return trie.drop("role", "text").join(
        texts.drop("turn", "high", "low"), ["conv_id", "depth"], "left"
    )


def drop_prefix_duplicates(turns: DataFrame, trie: DataFrame) -> DataFrame:
    """Keep the turns of one conversation per leaf of `trie`, with all columns unchanged.

    A conversation is dropped if another one extends it, or has the same turns and a lower id. Every prefix is therefore
    preserved, and a chat that was logged again after each turn is kept once. Rows with a null id form one conversation.
    """
    leaves = WorkingTable(
        trie.filter("n_children = 0").select("conv_id", "depth"), "trie-leaves"
    )
    length_col = unique_column_name(turns, "length")
    joined = join_lookup(
        turns, id_or_max("conv_id"), leaves.rows, length_col, spread_by=["turn"]
    )
    return joined.dropna(subset=length_col).drop(length_col)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix trie of the conversations table, with conversation counts and token savings per node."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations"))
