"""Look up a batch in a large table at a cost that scales with the batch rather than the table.

A batch usually holds the last few minutes of data plus a few rows that arrive weeks late. A single min/max range would
cover all the weeks in between, so ranges are computed per day instead.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, count, lit

from perplake.functions.periods import DAY
from perplake.operators.joins import MAX_BROADCAST_BYTES, estimate_row_bytes

# An inclusive (min, max) range.
type Stretch = tuple[int, int]

# A batch with more buckets (days by default) than this is regrouped into wider buckets.
MAX_CELLS = 10_000
# A filter with more ranges than this costs a scan more than it saves, so the closest ranges are merged.
MAX_FILTER_RANGES = 32


def _collect_cells(
    batch: DataFrame, keys: Sequence[str], range_col: str | None, bucket_width: int
) -> list[Row]:
    range_value = col(range_col) if range_col else lit(None).cast("bigint")
    aggregates = (
        F.min(range_value).alias("low"),
        F.max(range_value).alias("high"),
        F.sum(estimate_row_bytes(keys)).alias("bytes"),
    )
    by_bucket = batch.groupBy(call_function("div", range_value, lit(bucket_width)))
    buckets = by_bucket.agg(*aggregates, count("*").alias("rows")).take(MAX_CELLS + 1)
    return (
        buckets
        if len(buckets) <= MAX_CELLS
        else _collect_cells(batch, keys, range_col, bucket_width * MAX_CELLS)
    )


def _merge_ranges(ranges: Iterable[Stretch], max_gap: int = 1) -> list[Stretch]:
    """Sort the ranges and merge those that are at most `max_gap` apart."""
    merged: list[Stretch] = []
    for low, high in sorted(ranges):
        if merged and low - merged[-1][1] <= max_gap:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


@dataclass(frozen=True)
class Probe:
    """A batch's distinct `keys`, whether they fit in a broadcast, and the ranges (`stretches`) that can hold matches.

    If `stretches` is None, matches can be anywhere. `rows` is the batch's row count, including duplicates.
    """

    keys: DataFrame
    is_small: bool
    stretches: Sequence[Stretch] | None
    rows: int

    @classmethod
    def of(
        cls,
        batch: DataFrame,
        keys: Sequence[str],
        range_col: str | None = None,
        *,
        before: int = 0,
        after: int = 0,
        cell: int = DAY,
    ) -> "Probe":
        """Profile `batch` in one job. A row's matches lie between `range_col - before` and `range_col + after`.

        Each non-empty bucket of width `cell` contributes a range. A null could match anywhere, so it disables pruning.
        """
        buckets = _collect_cells(batch, keys, range_col, cell)
        has_bounds = all(bucket.low is not None for bucket in buckets)
        ranges = (
            _merge_ranges(
                (bucket.low - before, bucket.high + after) for bucket in buckets
            )
            if has_bounds
            else None
        )
        is_small = sum(bucket.bytes for bucket in buckets) <= MAX_BROADCAST_BYTES
        return cls(
            batch.select(*keys).distinct(),
            is_small,
            ranges,
            sum(bucket.rows for bucket in buckets),
        )

    def touches(self, low: int | None, high: int | None) -> bool:
        """Return whether a file with this min and max (None if it has no values) can contain a match."""
        if self.stretches is None:
            return True
        if low is None:
            return False
        index = bisect_left(self.stretches, low, key=itemgetter(1))
        return index < len(self.stretches) and self.stretches[index][0] <= high

    def within_reach(self, stored: DataFrame, range_col: str | None) -> DataFrame:
        """Filter `stored` to the probe's ranges on `range_col`, so that predicate pushdown can skip Parquet pages."""
        if not range_col or self.stretches is None:
            return stored
        gaps = sorted(
            (
                current[0] - previous[1]
                for previous, current in pairwise(self.stretches)
            ),
            reverse=True,
        )
        ranges = _merge_ranges(
            self.stretches, max(gaps[MAX_FILTER_RANGES - 1 :], default=1)
        )
        return stored.filter(
            " OR ".join(
                f"`{range_col}` BETWEEN {low} AND {high}" for low, high in ranges
            )
            or "false"
        )

    def matches(self, stored: DataFrame, range_col: str | None = None) -> DataFrame:
        """Return the `stored` rows whose key is in the batch. If the keys fit in a broadcast, `stored` is not shuffled.

        If `range_col` is given, `stored` is first filtered with `within_reach`.
        """
        return self.within_reach(stored, range_col).join(
            self._sent(self.keys), self.keys.columns, "left_semi"
        )

    def unmatched(self, batch: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Return the `batch` rows whose key is not in `matches_df`, which must have at most one row per key."""
        return batch.join(
            self._sent(matches_df.select(*self.keys.columns)),
            self.keys.columns,
            "left_anti",
        )

    def _sent(self, keys: DataFrame) -> DataFrame:
        return broadcast(keys) if self.is_small else keys
