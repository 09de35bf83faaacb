"""Assign rows to shards with guaranteed balance and little data movement when shards are added.

Uses consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018). Each shard owns many virtual
nodes on a hash ring. A row goes to the first virtual node clockwise of its key's hash whose shard is not yet full.

Inserting rows one at a time would be serial. However, all rows on one arc of the ring share a probe sequence, so they
are inserted in *cells* (random subsets of an arc), and the allocation needs only the row count of each cell.
All row-level work uses built-in functions.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    crc32,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from perplake.llm.corpus import collection_literal, read_table, text_or_empty
from perplake.operators.joins import unique_column_name
from perplake.sinks.reports import publish_folder

# There is at most one cell per ring point plus EXTRA_CELLS, so these two limits bound the data collected and broadcast.
EXTRA_CELLS = 2**13
MAX_RING_POINTS = 2**19


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (signed 64-bit position, shard) per virtual node in ring order. Positions do not depend on `shards`."""
    if not (shards > 0 and 0 < shards * virtual_nodes <= MAX_RING_POINTS):
        raise ValueError(
            f"shards times virtual_nodes must be between 1 and {MAX_RING_POINTS}"
        )
    nodes = ((shard, node) for shard in range(shards) for node in range(virtual_nodes))
    return sorted(
        (xxh64_intdigest(f"{shard}:{node}".encode()) - 2**63, shard)
        for shard, node in nodes
    )


def shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    """Split a total capacity of `(1 + slack) * num_rows` across shards so that capacities differ by at most one."""
    base_capacity, remainder = divmod(num_rows + math.ceil(num_rows * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _arc(position: Column, points: Sequence[int]) -> Column:
    """Find the index of the first ring point at or clockwise of `position` by binary search."""
    bits = len(points).bit_length()
    padded_points = collection_literal(
        [*points, *[2**63 - 1] * (2**bits - len(points))], "array<long>"
    )

    def advance(state: Column, step: Column) -> Column:
        next_index = state["passed"] + step
        return when(
            padded_points[next_index - 1] < state["position"],
            state.withField("passed", next_index),
        ).otherwise(state)

    initial_state = struct(position.alias("position"), lit(0).alias("passed"))
    steps = lit([2**bit for bit in reversed(range(bits))])
    return aggregate(
        steps, initial_state, advance, lambda state: state["passed"] % len(points)
    )


def _allocate_slots(
    cells: Sequence[tuple[int, int, int]],
    owners: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[dict]:
    """Allocate (cell, arc, row count) entries in order, yielding the shard and slots for each range of cell ranks."""
    loads = [0] * len(capacities)
    for cell, arc, num_rows in cells:
        allocated, probe_sequence = 0, count(arc)
        while allocated < num_rows:
            shard = owners[next(probe_sequence) % len(owners)]
            if num_slots := min(num_rows - allocated, capacities[shard] - loads[shard]):
                yield {
                    "cell": cell,
                    "rank": allocated,
                    "rows": num_slots,
                    "shard": shard,
                    "slot": loads[shard],
                }
                allocated += num_slots
                loads[shard] += num_slots


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    tie_break: Sequence[str] = ("text",),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard`, its `slot` in that shard (contiguous from 0) and the `home_shard` its key hashes to.

    No shard gets more than `1 + slack` times the mean row count, rounded up; with no slack, counts differ by at most
    one. More slack keeps more rows in their home shard, so fewer move when rows or shards are added.

    Null is treated like any other key. Rows that share a key are distinguished by the `tie_break` columns, so a hot key
    is spread across tasks and overflows clockwise. Duplicate rows each get their own slot.
    The result does not depend on how the input is partitioned.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    points, owners = zip(*build_hash_ring(shards, virtual_nodes), strict=True)
    arc_col, salt_col, cell_col, rank_col, allocation_col = (
        unique_column_name(df, name)
        for name in ("arc", "draw", "cell", "rank", "place")
    )
    with_arcs = df.withColumns(
        {
            arc_col: _arc(xxhash64(key), points),
            salt_col: xxhash64(lit(1), key, *tie_break),
        }
    )

    arc_counts = dict(with_arcs.groupBy(arc_col).count().collect())
    total_rows = sum(arc_counts.values())
    cells_per_arc = [
        1 + arc_counts.get(arc, 0) * EXTRA_CELLS // max(total_rows, EXTRA_CELLS)
        for arc in range(len(points))
    ]
    cell_offsets = [0, *accumulate(cells_per_arc)]
    cell_in_arc = pmod(
        salt_col, collection_literal(cells_per_arc, "array<int>")[col(arc_col)]
    )
    with_cells = with_arcs.withColumn(
        cell_col,
        collection_literal(cell_offsets, "array<int>")[col(arc_col)] + cell_in_arc,
    )

    # Allocate cells in pseudorandom order to spread the overflow around the ring.
    cells = sorted(
        with_cells.groupBy(cell_col, arc_col).count().collect(),
        key=lambda row: xxh64_intdigest(b"%d" % row[0]),
    )
    allocations = list(
        _allocate_slots(cells, owners, shard_capacities(total_rows, shards, slack))
    )
    allocation_array = collection_literal(
        allocations,
        "array<struct<cell: long, rank: long, rows: long, shard: int, slot: long>>",
    )
    allocations_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(allocation_array).alias(allocation_col)
    )

    ranked = with_cells.withColumn(
        rank_col, row_number().over(Window.partitionBy(cell_col).orderBy(salt_col)) - 1
    )
    allocation = col(allocation_col)
    offset = col(rank_col) - allocation["rank"]
    joined = ranked.join(
        broadcast(allocations_df),
        [col(cell_col) == allocation["cell"], offset >= 0, offset < allocation["rows"]],
    )
    home_shard = collection_literal(owners, "array<int>")[col(arc_col)]
    assigned = joined.withColumns(
        {
            "shard": allocation["shard"],
            "slot": allocation["slot"] + offset,
            "home_shard": home_shard,
        }
    )
    return assigned.drop(arc_col, salt_col, cell_col, rank_col, allocation_col)


def write_shards(
    assigned: DataFrame, uri: str, *, rows_per_file: int = 100_000
) -> DataFrame:
    """Publish the output of `assign_shards` as Parquet, partitioned as `shard=S/first_slot=N` and sorted by slot.

    Each shard is split into files of `rows_per_file` rows, written by separate tasks, so it can be any size. Return a
    manifest read back from the files, with `shard`, `first_slot`, `rows`, `path` and `bytes`. Empty shards have no files.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    spark = assigned.sparkSession
    partition_cols = ["shard", "first_slot"]
    chunked = assigned.withColumn(
        "first_slot", col("slot") - col("slot") % rows_per_file
    )
    writer = (
        chunked.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "slot")
        .write.partitionBy(*partition_cols)
    )
    publish_folder(spark, uri, partial(writer.parquet, mode="append"))
    written = spark.read.schema(chunked.select(*partition_cols, "slot").schema).parquet(
        uri
    )
    file_metadata = written.selectExpr(
        *partition_cols, "_metadata.file_path AS path", "_metadata.file_size AS bytes"
    )
    return (
        file_metadata.groupBy(*file_metadata.columns)
        .agg(F.count("*").alias("rows"))
        .select(*partition_cols, "rows", "path", "bytes")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, with its size (bytes plus a separator) and checksum for verifying copies.

    `law` names the balance guarantee: `rows` means that shard row counts differ by at most one. Since this depends on
    all rows, a document's shard after adding one more shard cannot be derived from its id, so `grown_shard` is null.
    """
    size = octet_length(text_or_empty()).cast("long") + 1
    documents = read_table(spark, data_dir, "documents")
    metadata = documents.select(
        "doc_id", size.alias("size"), crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(metadata, shards, tie_break=("size", "text_crc32")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )
