"""Select among the versions of an entity: latest-record deduplication, point-in-time snapshots and upserts."""

from collections.abc import Iterable, Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    get,
    lead,
    lit,
    sort_array,
    when,
)

from perplake.operators.joins import adaptive_lookup_join
from perplake.operators.running import with_running_aggregates, with_range_buckets
from perplake.workspace import materialize


def get_latest_records(
    versions_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's row with the highest `order_cols`. Its nulls are never filled from other rows.

    Spark runs a filter on the first row number as a partial top-1 before the shuffle, so each task emits one row per
    key however many duplicates or versions it reads. On wide rows this is twice as fast as aggregating each column.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    )
    return (
        versions_df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
    )


def snapshot_at(versions_df: DataFrame, block: int, key: str = "id") -> DataFrame:
    """Return each entity as of `block`. Filter on state afterwards; filtering first can select a stale version."""
    return get_latest_records(
        versions_df.filter(col("block") <= block), [key], ["block"]
    )


def snapshots_at(
    versions_df: DataFrame, blocks: Iterable[int], key: str = "id"
) -> DataFrame:
    """Return the union of the snapshots at `blocks`, tagged with `snapshot_block`, in one pass over the versions.

    Only an entity's last version between two snapshots matters, so the window sees at most one row per snapshot.
    """
    sorted_blocks = sorted(set(blocks))
    if not sorted_blocks:
        return versions_df.limit(0).withColumn("snapshot_block", col("block"))
    when_clauses = " ".join(
        f"WHEN block <= {block} THEN {slot}"
        for slot, block in enumerate(sorted_blocks, start=1)
    )
    indexed_df = versions_df.filter(col("block") <= sorted_blocks[-1]).withColumn(
        "from_slot", expr(f"CASE {when_clauses} END")
    )
    all_blocks = expr(f"array({', '.join(f'{block}L' for block in sorted_blocks)})")
    effective_blocks = F.slice(
        all_blocks, col("from_slot"), col("until_slot") - col("from_slot")
    )
    effective_df = _with_until_slot(indexed_df, key, len(sorted_blocks))
    return effective_df.withColumn("snapshot_block", explode(effective_blocks)).drop(
        "from_slot", "until_slot"
    )


def _with_until_slot(indexed_df: DataFrame, key: str, snapshot_count: int) -> DataFrame:
    """Keep the versions that appear in a snapshot, and add `until_slot`, the exclusive end of their snapshot range."""
    next_slot = lead("from_slot", default=snapshot_count + 1).over(
        Window.partitionBy(key).orderBy("from_slot")
    )
    return get_latest_records(indexed_df, [key, "from_slot"], ["block"]).withColumn(
        "until_slot", next_slot
    )


def bucket_blocks(blocks_df: DataFrame, bucket_size: int) -> DataFrame:
    """Group distinct blocks by rank, `bucket_size` at a time, into a 0-based `_bucket` and its sorted `_blocks`."""
    partitioned_df = with_range_buckets(blocks_df, ["block"], "_part").withColumn(
        "_rank", lit(1)
    )
    ranked_df = with_running_aggregates(
        partitioned_df, [], "block", sums={"_rank": "_rank"}, span=col("_part")
    )
    by_bucket = ranked_df.groupBy(expr(f"(_rank - 1) DIV {bucket_size} AS _bucket"))
    return by_bucket.agg(sort_array(collect_list("block")).alias("_blocks"))


def _with_block_search_index(
    df: DataFrame, sorted_array: Column, max_length: int, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of values in `sorted_array` less than the row's block, using a binary search.

    Each step is a separate projection, which Spark compiles; a higher-order array function would be interpreted.
    """
    df = df.withColumn(output_col, lit(0))
    index = col(output_col)
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        should_advance = get(sorted_array, index + (step - 1)) < col("block")
        df = df.withColumn(
            output_col, when(should_advance, index + step).otherwise(index)
        )
    return df


def snapshots_at_block_table(
    versions_df: DataFrame, blocks_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Like `snapshots_at`, but for every `block` in a table of any size, still in one pass over the versions.

    The n blocks are grouped into buckets of about sqrt(n). Two binary searches find each version's first snapshot:
    one over the buckets' last blocks to locate its bucket, and one within that bucket.
    """
    blocks_df = materialize(blocks_df.select("block").dropna().distinct())
    snapshot_count, max_block = blocks_df.agg(count("*"), F.max("block")).first()
    if not snapshot_count:
        return snapshots_at(versions_df, [], key)
    bucket_size = isqrt(snapshot_count - 1) + 1
    buckets_df = materialize(bucket_blocks(blocks_df, bucket_size))
    upper_bounds = buckets_df.agg(
        sort_array(collect_list(element_at("_blocks", -1)))
    ).scalar()

    bucketed_df = _with_block_search_index(
        versions_df.filter(col("block") <= max_block),
        upper_bounds,
        bucket_size,
        "_bucket",
    )
    joined_df = adaptive_lookup_join(
        bucketed_df, buckets_df, ["_bucket"], spread_by=[key, "block"]
    )
    positioned_df = _with_block_search_index(
        joined_df, col("_blocks"), bucket_size, "_place"
    )
    indexed_df = positioned_df.select(
        *versions_df.columns,
        expr(f"_bucket * {bucket_size}L + _place + 1 AS from_slot"),
    )
    effective_df = _with_until_slot(indexed_df, key, snapshot_count)
    snapshots_df = effective_df.select(
        *versions_df.columns,
        expr("explode(sequence(from_slot, until_slot - 1)) AS _slot"),
    )
    block_positions_df = buckets_df.selectExpr(
        "_bucket", "posexplode(_blocks) AS (_place, snapshot_block)"
    )
    block_lookup_df = block_positions_df.selectExpr(
        f"_bucket * {bucket_size} + _place + 1 AS _slot", "snapshot_block"
    )
    return adaptive_lookup_join(snapshots_df, block_lookup_df, ["_slot"]).drop("_slot")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df` by `keys`, replacing matched rows entirely."""
    return target_df.join(updates_df, list(keys), "left_anti").unionByName(updates_df)


def snapshot_diff(
    snapshots_df: DataFrame,
    periods: Mapping[int, tuple[int, int]],
    key: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` per `key` at the start and end of each period; `periods` maps a number to those two blocks.

    Each measure becomes `start_<measure>` and `end_<measure>`, 0 where the key is absent; `in_both` flags keys present
    in both snapshots. This takes one aggregation, whereas comparing two separate snapshots would take two and a join.
    """
    bounds = ", ".join(
        f"{period}, {start}L, {end}L" for period, (start, end) in periods.items()
    )
    sums = [
        expr(
            f"coalesce(sum({measure}) FILTER (WHERE snapshot_block = {boundary}_block), 0) AS {boundary}_{measure}"
        )
        for measure in measures
        for boundary in ("start", "end")
    ]
    in_both = expr(
        "any(snapshot_block = start_block) AND any(snapshot_block = end_block) AS in_both"
    )
    return (
        snapshots_df.selectExpr(
            "*", f"stack({len(periods)}, {bounds}) AS (period, start_block, end_block)"
        )
        .filter(f"{key} IS NOT NULL AND snapshot_block IN (start_block, end_block)")
        .groupBy("period", key)
        .agg(*sums, in_both)
    )
