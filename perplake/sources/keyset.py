"""Read a remote collection with keyset pagination, in parallel across key ranges.

No prior knowledge of the ID distribution is needed. The scan runs in rounds (waves). In each round, a task paginates
one range until it is exhausted or the row limit is reached, and the unfinished ranges are split for the next round.
Split points are found with single-row requests that locate the character at which a range's IDs diverge.
"""

import logging
import sys
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perplake.functions.decoding import raw_schema
from perplake.sources.feeds import Feed
from perplake.workspace import resolve_run_folder

logger = logging.getLogger(__name__)

PAGE_SIZE = 1_000
RANGES_PER_TASK = 2
# Double the step size after every this many branch points, to limit requests for high fan-out IDs such as Chinese text.
MAX_SINGLE_STEPS = 64
SURROGATES = range(0xD800, 0xE000)
# Column of the status row that each task emits for its range. `resume_after` is null once the range is exhausted.
OUTCOME_COLUMN = "_outcome"
OUTCOME_TYPE = "struct<place: int, rows: bigint, resume_after: string>"

# This module runs on executors. Pickle it by value so they do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PageRequest:
    """A request for the first `limit` rows, ordered by ID, that satisfy all bounds. Bounds set to None are ignored.

    `from_cursor` and `through_cursor` are inclusive bounds on the field named by `cursor`.
    """

    fields: tuple[str, ...]
    limit: int
    from_id: str | None = None
    before_id: str | None = None
    after_id: str | None = None
    cursor: str | None = None
    from_cursor: int | None = None
    through_cursor: int | None = None

    def cut_at(self, boundaries: Sequence[str]) -> list["PageRequest"]:
        """Split this request into subranges at `boundaries`, which must be ascending IDs within its range."""
        edges = [self.from_id, *boundaries, self.before_id]
        return [
            replace(self, from_id=start, before_id=stop)
            for start, stop in pairwise(edges)
        ]


Page = pa.Table | Sequence[Mapping[str, Any]]
PageFetcher = Callable[[PageRequest], Page]


def make_hash_boundaries(num_ranges: int) -> list[str]:
    """Return boundaries that split IDs starting with a `0x` hash into `num_ranges` roughly equal ranges."""
    return [f"0x{index * 16**8 // num_ranges:08x}" for index in range(1, num_ranges)]


def _fetch_first_id(fetch_page: PageFetcher, request: PageRequest) -> str | None:
    if not len(page := fetch_page(replace(request, limit=1))):
        return None
    return page["id"][0].as_py() if isinstance(page, pa.Table) else page[0]["id"]


def _fetch_first_id_after_prefix(
    fetch_page: PageFetcher, request: PageRequest, prefix: str, step: int = 1
) -> str | None:
    """Fetch the range's first ID after all IDs starting with `prefix` or any of the next `step` - 1 prefixes."""
    prefix = prefix.rstrip(chr(sys.maxunicode))
    if not prefix:
        return None
    next_code_point = min(ord(prefix[-1]) + step, sys.maxunicode)
    start = prefix[:-1] + chr(
        SURROGATES.stop if next_code_point in SURROGATES else next_code_point
    )
    if request.before_id is not None and start >= request.before_id:
        return None
    next_id = _fetch_first_id(fetch_page, replace(request, from_id=start))
    if next_id is not None and next_id < start:
        raise RuntimeError(f"the source did not advance to id {start!r}")
    return next_id


def _find_branch_points(fetch_page: PageFetcher, request: PageRequest) -> list[str]:
    """Return the IDs at which the character after the range's longest common prefix changes."""
    if (first_id := _fetch_first_id(fetch_page, request)) is None:
        return []
    prefix_lengths = range(len(first_id) + 1)
    prefix_length = bisect_left(
        prefix_lengths,
        True,
        key=lambda n: _fetch_first_id_after_prefix(fetch_page, request, first_id[:n])
        is not None,
    )
    if prefix_length not in prefix_lengths:
        # The first ID is a prefix of all the others, so split it into its own range.
        second_id = _fetch_first_id(fetch_page, replace(request, after_id=first_id))
        return [] if second_id is None else [second_id]
    branch_points, last_id = [], first_id
    while last_id := _fetch_first_id_after_prefix(
        fetch_page,
        request,
        last_id[:prefix_length],
        step=2 ** (len(branch_points) // MAX_SINGLE_STEPS),
    ):
        branch_points.append(last_id)
    return branch_points


def find_boundaries(
    fetch_page: PageFetcher, request: PageRequest, num_splits: int
) -> list[str]:
    """Return IDs that split the request's range into `num_splits` non-empty ranges, or fewer if it has too few rows.

    Expands the ID prefix tree breadth-first until it has enough branches, then distributes them evenly.
    """
    split_points, queue = [], deque([request])
    while queue and len(split_points) + 1 < num_splits:
        current_range = queue.popleft()
        if branch_points := _find_branch_points(fetch_page, current_range):
            split_points += branch_points
            queue += current_range.cut_at(branch_points)
    split_points.sort()
    num_branches, num_splits = len(split_points) + 1, min(
        num_splits, len(split_points) + 1
    )
    return [
        split_points[index * num_branches // num_splits - 1]
        for index in range(1, num_splits)
    ]


def _iter_pages(
    fetch_page: PageFetcher, request: PageRequest, schema: pa.Schema
) -> Iterator[pa.Table]:
    # Stop only on an empty page, since the server may truncate pages. Paginate by ID, since paginating by timestamp
    # would stall when one second has more than a page of rows.
    while len(page := fetch_page(request)):
        table = (
            page
            if isinstance(page, pa.Table)
            else pa.Table.from_pylist(list(page), schema)
        )
        last_id = table["id"][-1].as_py()
        if request.after_id is not None and last_id <= request.after_id:
            raise RuntimeError(
                f"the source did not advance past id {request.after_id!r}"
            )
        yield table.select(schema.names).cast(schema)
        request = replace(request, after_id=last_id)


def _run_parallel_tasks(
    spark: SparkSession,
    num_tasks: int,
    task_fn: Callable[[int], Iterator[pa.Table]],
    schema: StructType | str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_index in batch.column(0).to_pylist():
                for table in task_fn(task_index):
                    yield from table.to_batches()

    return spark.range(0, num_tasks, numPartitions=num_tasks).mapInArrow(
        process_partition, schema
    )


def _fetch_range_batch(
    spark: SparkSession,
    fetch_page: PageFetcher,
    ranges: Sequence[PageRequest],
    max_rows: int,
    schema: StructType,
) -> DataFrame:
    """Fetch up to `max_rows` rows from the start of each range, plus one status row per range."""
    arrow_schema = to_arrow_schema(schema)
    outcome_field = arrow_schema.field(OUTCOME_COLUMN)
    row_schema = arrow_schema.remove(arrow_schema.get_field_index(OUTCOME_COLUMN))

    def read_range(index: int) -> Iterator[pa.Table]:
        row_count, resume_after = 0, None
        for page in _iter_pages(fetch_page, ranges[index], row_schema):
            yield page.append_column(
                outcome_field, pa.nulls(len(page), outcome_field.type)
            )
            row_count += len(page)
            if row_count + ranges[index].limit > max_rows:
                resume_after = page["id"][-1].as_py()
                break
        yield pa.Table.from_pylist(
            [{OUTCOME_COLUMN: (index, row_count, resume_after)}], arrow_schema
        )

    return _run_parallel_tasks(spark, len(ranges), read_range, schema)


def _split_ranges(
    spark: SparkSession,
    fetch_page: PageFetcher,
    ranges: list[PageRequest],
    target_count: int,
) -> list[PageRequest]:
    """Split `ranges` into about `target_count` ranges covering the same IDs, unless there are already enough."""
    if not 0 < len(ranges) < target_count:
        return ranges

    def find_split_points(index: int) -> Iterator[pa.Table]:
        split_points = find_boundaries(
            fetch_page, ranges[index], ceil(target_count / len(ranges))
        )
        yield pa.table(
            {
                "place": [index],
                "boundaries": pa.array([split_points], pa.list_(pa.string())),
            }
        )

    splits = _run_parallel_tasks(
        spark, len(ranges), find_split_points, "place bigint, boundaries array<string>"
    ).collect()
    return [
        subrange
        for index, boundaries in splits
        for subrange in ranges[index].cut_at(boundaries)
    ]


def keyset_scan(
    spark: SparkSession,
    feed: Feed,
    fetch_page: PageFetcher,
    fields: Sequence[str] = (),
    *,
    cursor: str | None = "ts",
    from_cursor: int | None = None,
    through_cursor: int | None = None,
    boundaries: Sequence[str] | None = None,
    page_size: int = PAGE_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch the feed's raw rows whose `cursor` is within the bounds, selecting `id` and `fields` (all by default).

    Rows are eagerly staged in shared storage, so re-reading the result does not query the source, and a retried task
    refetches only its own pages. `fetch_page` runs on executors and must be picklable.

    `tasks` sets the parallelism and defaults to one per core. Each task is limited to twice its share of the rows
    fetched so far, or one page if that is larger, so no task reads more than twice its share of the collection.
    Passing known `boundaries` only saves the initial rounds.
    """
    tasks = spark.sparkContext.defaultParallelism if tasks is None else tasks
    if page_size < 1 or tasks < 1:
        raise ValueError("page_size and tasks must be positive")
    columns = {name: feed.columns[name] for name in ("id", *(fields or feed.columns))}
    schema = StructType.fromDDL(
        f"{raw_schema(columns)}, {OUTCOME_COLUMN} {OUTCOME_TYPE}"
    )
    cursor_bounds = {
        "cursor": cursor,
        "from_cursor": from_cursor,
        "through_cursor": through_cursor,
    }
    ranges = PageRequest(tuple(columns), page_size, **cursor_bounds).cut_at(
        sorted(set(boundaries or ()))
    )

    staging_dir = resolve_run_folder(spark, f"{feed.name}-scan")
    round_paths = []
    fetched_count = 0
    while ranges:
        round_paths.append(f"{staging_dir}/wave-{len(round_paths) + 1}")
        _fetch_range_batch(
            spark,
            fetch_page,
            ranges,
            max(2 * fetched_count // tasks, page_size),
            schema,
        ).write.parquet(round_paths[-1])
        staged_df = spark.read.schema(schema).parquet(round_paths[-1])
        outcomes = (
            staged_df.where(f"{OUTCOME_COLUMN}.place IS NOT NULL")
            .select(f"{OUTCOME_COLUMN}.*")
            .collect()
        )
        fetched_count += sum(outcome.rows for outcome in outcomes)
        pending_ranges = [
            replace(ranges[index], after_id=last_id)
            for index, _, last_id in outcomes
            if last_id is not None
        ]
        logger.info(
            "%s: %d rows after wave %d, with %d ranges unfinished",
            feed.name,
            fetched_count,
            len(round_paths),
            len(pending_ranges),
        )
        ranges = _split_ranges(
            spark, fetch_page, pending_ranges, RANGES_PER_TASK * tasks
        )
    return (
        spark.read.schema(schema)
        .parquet(*round_paths)
        .where(f"{OUTCOME_COLUMN}.place IS NULL")
        .drop(OUTCOME_COLUMN)
    )
